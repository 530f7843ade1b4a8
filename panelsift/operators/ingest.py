"""Ingest candidate uploads and energy reports: validate, quarantine, keep current rows.

Uploads are dirty: directions in any case or padded, sequences in lower case,
padded, null or with foreign letters, claimed lengths that do not match, rows
uploaded twice and keys uploaded again later.  Energy reports pack primer names
as ``target|DIRECTION|rank`` and may hold malformed names or null energies.

Every "latest row wins" choice here is an arg-max aggregate on a struct, so
Spark combines map-side before the shuffle instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsift.functions.keys import PRIMER, is_direction, norm_direction, parse_name_parts, split_name

CANDIDATE_COLUMNS = [
    "panel_id", "target", "direction", "pair_rank", "start", "len", "tm", "gc_pct",
    "any_th", "end_th", "hairpin", "rep", "seq", "loaded_at",
]
SCORE_ROW_COLUMNS = [
    "run_id", "panel_id", "target_a", "direction_a", "pair_rank_a",
    "target_b", "direction_b", "pair_rank_b", "dg", "scored_at", "ingested_at",
]


def _candidate_checks(df: DataFrame) -> DataFrame:
    seq_n = F.upper(F.trim(F.col("seq")))
    dir_n = norm_direction("direction")
    reason = (
        F.when(~is_direction(dir_n), F.lit("bad_direction"))
        .when(seq_n.isNull() | (seq_n == ""), F.lit("missing_seq"))
        .when(~seq_n.rlike("^[ACGT]+$"), F.lit("bad_bases"))
        .when(F.coalesce(F.col("len") != F.length(seq_n), F.lit(True)), F.lit("bad_len"))
    )
    return df.withColumns({"_dir": dir_n, "_seq": seq_n, "reason": reason})


def gc_percent(seq: str = "seq", length: str = "len"):
    """G+C share in %, rounded half up to two decimals, computed exactly as a decimal."""
    gc = F.length(F.col(seq)) - F.length(F.regexp_replace(F.col(seq), "[GC]", ""))
    share = (gc * 100).cast("decimal(12,0)") / F.col(length).cast("decimal(12,0)")
    return F.round(share, 2).cast("double")


def candidate_quarantine(candidates: DataFrame) -> DataFrame:
    """Every uploaded row that fails validation, with the first rule it breaks."""
    checked = _candidate_checks(candidates)
    return checked.filter(F.col("reason").isNotNull()).select(
        "panel_id", "target", "direction", "pair_rank", "len", "seq", "loaded_at", "reason"
    )


def valid_candidate_rows(candidates: DataFrame) -> DataFrame:
    """Uploaded rows that pass validation, with direction and sequence normalised."""
    checked = _candidate_checks(candidates)
    return (
        checked.filter(F.col("reason").isNull())
        .drop("direction", "seq", "reason")
        .withColumnsRenamed({"_dir": "direction", "_seq": "seq"})
    )


def latest_candidate_rows(valid: DataFrame) -> DataFrame:
    """One row per primer among valid rows: the latest upload, ties to the smallest sequence.

    The choice is an order-independent minimum, so applying it to the union of
    a stored table and new rows (an upsert) gives the same result as applying it
    to all rows at once.
    """
    payload = ["start", "len", "tm", "any_th", "end_th", "hairpin", "rep"]
    best = F.min(
        F.struct(
            (F.lit(0) - F.unix_micros("loaded_at")).alias("neg_t"),
            F.col("seq"),
            *[F.col(c) for c in payload],
            F.col("loaded_at"),
        )
    ).alias("w")
    return (
        valid.groupBy(*PRIMER)
        .agg(best)
        .select(*PRIMER, *[F.col(f"w.{c}").alias(c) for c in payload], "w.seq", "w.loaded_at")
        .withColumn("gc_pct", gc_percent())
        .select(*CANDIDATE_COLUMNS)
    )


def current_candidates(candidates: DataFrame) -> DataFrame:
    """The current candidate table: latest valid upload per primer, ties to the smallest sequence.

    ``gc_pct`` is recomputed from the sequence because a re-upload may carry a
    stale value.
    """
    return latest_candidate_rows(valid_candidate_rows(candidates))


def candidate_revisions(candidates: DataFrame) -> DataFrame:
    """Primers uploaded with two or more distinct valid sequences.

    ``gc_stale`` compares the uploaded G+C share of the current row with the
    share recomputed from its sequence.
    """
    valid = valid_candidate_rows(candidates)
    current_row = F.min(
        F.struct(
            (F.lit(0) - F.unix_micros("loaded_at")).alias("neg_t"),
            F.col("seq"),
            F.col("gc_pct"),
            F.col("len"),
        )
    )
    agg = valid.groupBy(*PRIMER).agg(
        F.count_distinct("seq").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        current_row.alias("w"),
    )
    gc_now = (
        (F.length("w.seq") - F.length(F.regexp_replace("w.seq", "[GC]", ""))) * F.lit(100.0)
        / F.length("w.seq")
    )
    return agg.filter(F.col("n_versions") >= 2).select(
        *PRIMER,
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        F.col("w.seq").alias("current_seq"),
        F.coalesce(F.abs(F.col("w.gc_pct") - gc_now) > 0.01, F.lit(True)).alias("gc_stale"),
    )


def _score_checks(scores: DataFrame) -> DataFrame:
    # Names are split and parsed inside generators.  Generator outputs are
    # opaque to the optimizer, so join-key filters that Catalyst infers and
    # pushes down later test the parsed fields instead of repeating the split,
    # regex and casts once per inferred predicate.
    split = scores.select(
        "*",
        F.inline(F.array(F.struct(split_name(F.col("name_a")).alias("_pa"), split_name(F.col("name_b")).alias("_pb")))),
    )
    parsed = split.select(
        *scores.columns,
        F.inline(F.array(F.struct(parse_name_parts(F.col("_pa")).alias("_a"), parse_name_parts(F.col("_pb")).alias("_b")))),
    )
    return parsed.withColumn(
        "reason",
        F.when(~F.col("_a.ok"), F.lit("bad_name_a"))
        .when(~F.col("_b.ok"), F.lit("bad_name_b"))
        .when(F.col("dg").isNull(), F.lit("null_dg")),
    )


def score_quarantine(scores: DataFrame) -> DataFrame:
    """Energy report rows that cannot be parsed or carry no energy, with the first rule broken."""
    return (
        _score_checks(scores)
        .filter(F.col("reason").isNotNull())
        .select("run_id", "panel_id", "name_a", "name_b", "dg", "reason")
    )


def valid_score_rows(scores: DataFrame) -> DataFrame:
    """Parsed, validated energy report rows; exact repeats count once."""
    return parsed_score_rows(scores).distinct()


def parsed_score_rows(scores: DataFrame) -> DataFrame:
    """Parsed, validated energy report rows as delivered, for uses that repeats do not change.

    End A comes from ``name_a`` and end B from ``name_b`` as written; rows that
    score a primer against itself are kept.
    """
    checked = _score_checks(scores).filter(F.col("reason").isNull())
    return checked.select(
        "run_id",
        "panel_id",
        F.col("_a.target").alias("target_a"),
        F.col("_a.direction").alias("direction_a"),
        F.col("_a.pair_rank").alias("pair_rank_a"),
        F.col("_b.target").alias("target_b"),
        F.col("_b.direction").alias("direction_b"),
        F.col("_b.pair_rank").alias("pair_rank_b"),
        F.col("dg").cast("decimal(9,4)").alias("dg"),
        "scored_at",
        "ingested_at",
    )


_CANDIDATE_NORM_CTE = """
cand_checked AS (
  SELECT *, upper(trim(direction)) AS dir_n, upper(trim(seq)) AS seq_n,
    CASE
      WHEN upper(trim(direction)) IS NULL OR upper(trim(direction)) NOT IN ('LEFT', 'RIGHT') THEN 'bad_direction'
      WHEN seq IS NULL OR trim(seq) = '' THEN 'missing_seq'
      WHEN NOT regexp_full_match(upper(trim(seq)), '[ACGT]+') THEN 'bad_bases'
      WHEN len IS NULL OR len <> length(upper(trim(seq))) THEN 'bad_len'
    END AS reason
  FROM primer_candidates)"""

# DuckDB statement of the current candidate table, used to test current_candidates.
CURRENT_CANDIDATES_CTE = _CANDIDATE_NORM_CTE + """,
current_candidates AS (
  SELECT panel_id, target, dir_n AS direction, pair_rank, start, len, tm,
         round(100.0 * (length(seq_n) - length(replace(replace(seq_n, 'G', ''), 'C', ''))) / len, 2) AS gc_pct,
         any_th, end_th, hairpin, rep, seq_n AS seq, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY panel_id, target, dir_n, pair_rank
                                     ORDER BY loaded_at DESC, seq_n) AS rn
        FROM cand_checked WHERE reason IS NULL)
  WHERE rn = 1)"""

CURRENT_CANDIDATES_SQL = f"WITH {CURRENT_CANDIDATES_CTE} SELECT * FROM current_candidates"

# DuckDB statement of the candidate quarantine.
CANDIDATE_QUARANTINE_SQL = f"""WITH {_CANDIDATE_NORM_CTE}
SELECT panel_id, target, direction, pair_rank, len, seq, loaded_at, reason
FROM cand_checked WHERE reason IS NOT NULL"""

# DuckDB statement of the primers with several valid sequence versions.
CANDIDATE_REVISIONS_SQL = f"""WITH {_CANDIDATE_NORM_CTE},
v AS (SELECT panel_id, target, dir_n AS direction, pair_rank, seq_n, gc_pct, loaded_at,
             row_number() OVER (PARTITION BY panel_id, target, dir_n, pair_rank ORDER BY loaded_at DESC, seq_n) AS rn
      FROM cand_checked WHERE reason IS NULL)
SELECT panel_id, target, direction, pair_rank,
       count(DISTINCT seq_n) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(CASE WHEN rn = 1 THEN seq_n END) AS current_seq,
       bool_or(rn = 1 AND abs(gc_pct - 100.0 * (length(seq_n) - length(replace(replace(seq_n, 'G', ''), 'C', ''))) / length(seq_n)) > 0.01) AS gc_stale
FROM v GROUP BY ALL HAVING count(DISTINCT seq_n) >= 2"""

_SCORE_PARSE_CTE = """
score_parsed AS (
  SELECT *,
    string_split(trim(name_a), '|') AS pa, string_split(trim(name_b), '|') AS pb
  FROM dimer_scores),
score_checked AS (
  SELECT *,
    (len(pa) = 3 AND regexp_full_match(pa[1], '[0-9]+') AND regexp_full_match(pa[3], '[0-9]+')
       AND upper(trim(pa[2])) IN ('LEFT', 'RIGHT')) AS ok_a,
    (len(pb) = 3 AND regexp_full_match(pb[1], '[0-9]+') AND regexp_full_match(pb[3], '[0-9]+')
       AND upper(trim(pb[2])) IN ('LEFT', 'RIGHT')) AS ok_b
  FROM score_parsed)"""

# DuckDB statement of the parsed, validated score rows (valid_score_rows).
VALID_SCORE_ROWS_CTE = _SCORE_PARSE_CTE + """,
valid_score_rows AS (
  SELECT DISTINCT run_id, panel_id,
    CAST(pa[1] AS INTEGER) AS target_a, upper(trim(pa[2])) AS direction_a, CAST(pa[3] AS INTEGER) AS pair_rank_a,
    CAST(pb[1] AS INTEGER) AS target_b, upper(trim(pb[2])) AS direction_b, CAST(pb[3] AS INTEGER) AS pair_rank_b,
    dg, scored_at, ingested_at
  FROM score_checked WHERE coalesce(ok_a, false) AND coalesce(ok_b, false) AND dg IS NOT NULL)"""

VALID_SCORE_ROWS_SQL = f"WITH {VALID_SCORE_ROWS_CTE} SELECT * FROM valid_score_rows"

# DuckDB statement of the score quarantine.
SCORE_QUARANTINE_SQL = f"""WITH {_SCORE_PARSE_CTE}
SELECT run_id, panel_id, name_a, name_b, dg,
  CASE WHEN NOT coalesce(ok_a, false) THEN 'bad_name_a'
       WHEN NOT coalesce(ok_b, false) THEN 'bad_name_b'
       ELSE 'null_dg' END AS reason
FROM score_checked
WHERE NOT coalesce(ok_a, false) OR NOT coalesce(ok_b, false) OR dg IS NULL"""
