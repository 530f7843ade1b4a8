"""Current pair energies and everything derived from the report history.

A pair is unordered; end A is the smaller primer by (target, direction, rank)
with LEFT before RIGHT.  The current energy of a pair is the row with the
latest ``scored_at`` (ties: lower dg, then smaller run_id), so a late report
that is older never overrides a newer score whatever the arrival order.

Winners are chosen with arg-max aggregates before the candidate joins, so
repeated re-scores of a hot panel collapse map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsift.functions.keys import EDGE, END_A, END_B, KEY, PRIMER, key_struct, orient_pair, pack_primer, unpack_primer
from panelsift.operators.ingest import CURRENT_CANDIDATES_CTE, VALID_SCORE_ROWS_CTE
from panelsift.session import spread, store

ENERGY_COLUMNS = [*EDGE, "dg", "scored_at", "run_id"]


def _end_keys(df: DataFrame, suffix: str) -> DataFrame:
    return df.select("panel_id", *[F.col(c).alias(f"{c}_{suffix}") for c in KEY])


def keep_known_ends(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs whose two ends are both current candidates of the pair's panel."""
    return pairs.join(_end_keys(candidates, "a"), ["panel_id", *END_A], "left_semi").join(
        _end_keys(candidates, "b"), ["panel_id", *END_B], "left_semi"
    ).select(*pairs.columns)


def pair_rows(score_rows: DataFrame) -> DataFrame:
    """Valid score rows of two different primers, oriented so end A is the smaller."""
    distinct_ends = key_struct("a") != key_struct("b")
    return orient_pair(score_rows.filter(distinct_ends))


def _latest(rows: DataFrame, *pair: str, n_rows: int = 0) -> DataFrame:
    """The latest row of each ``pair``; its first two columns decide which task gets a row."""
    w = F.min(
        F.struct(
            (F.lit(0) - F.unix_micros("scored_at")).alias("neg_t"),
            F.col("dg"),
            F.col("run_id"),
            F.col("scored_at"),
        )
    ).alias("w")
    # Few pairs are scored twice, so sorting the rows before the shuffle would save nothing.
    # Over all partitions, each sort stays in memory.  A panel's pairs stay together, so that sums over
    # its primers, which occur in many pairs, are small before they are moved.
    return spread(rows, *pair[:2], n_rows=n_rows, near=True).groupBy(*pair).agg(w).select(*pair, "w.dg", "w.scored_at", "w.run_id")


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per pair: latest scored_at, then lower dg, then smaller run_id."""
    return _latest(rows, *EDGE)


def ends_outside(pairs: DataFrame, primers: DataFrame) -> DataFrame:
    """The distinct primers at the ends of ``pairs`` that are not in ``primers``.

    An outer join, unlike an anti join, stays behind the aggregation, so only
    distinct primers are joined and not both ends of every pair.
    """
    ends = F.inline(F.array(*(F.struct(*(F.col(f"{c}_{end}").alias(c) for c in KEY)) for end in ("a", "b"))))
    known = primers.select(*PRIMER, F.lit(True).alias("known"))
    return pairs.select("panel_id", ends).distinct().join(known, PRIMER, "left").where("known IS NULL").select(*PRIMER)


def remove_primers(pairs: DataFrame, primers: DataFrame) -> DataFrame:
    """Pairs with neither end in ``primers`` (two anti joins); repeated keys are harmless."""
    return pairs.join(_end_keys(primers, "a"), ["panel_id", *END_A], "left_anti").join(
        _end_keys(primers, "b"), ["panel_id", *END_B], "left_anti"
    ).select(*pairs.columns)


def current_pair_energies(
    score_rows: DataFrame, candidates: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = store, n_rows: int = 0
) -> DataFrame:
    """The current energy of every unordered pair of two current candidates.

    Reports name few primers that are no candidates.  These are looked up first,
    so leaving out their pairs moves no energies.  ``keep`` stores a table under
    a name and returns it.  ``n_rows`` tells about how many score rows there are,
    so that each sort stays in memory.
    """
    rows = pair_rows(score_rows.where("panel_id IS NOT NULL"))
    # Parsed names are never null or negative, so a number can stand for each end while rows are moved and sorted.
    packed = rows.select("panel_id", pack_primer("_a").alias("a"), pack_primer("_b").alias("b"), "dg", "scored_at", "run_id")
    latest = _latest(packed, "panel_id", "a", "b", n_rows=n_rows)
    ends = [*unpack_primer("a", suffix="_a"), *unpack_primer("b", suffix="_b")]
    latest = keep(latest.select("panel_id", *ends, "dg", "scored_at", "run_id"), "latest-energies")
    return remove_primers(latest, keep(ends_outside(latest, candidates), "unknown-primers"))


def self_energies(score_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Latest self-binding energy of each current candidate, ties to the lower dg."""
    rows = score_rows.filter(key_struct("a") == key_struct("b")).select(
        "panel_id", *[F.col(f"{c}_a").alias(c) for c in KEY], "dg", "scored_at"
    )
    w = F.min(F.struct((F.lit(0) - F.unix_micros("scored_at")).alias("neg_t"), "dg", "scored_at")).alias("w")
    best = rows.groupBy(*PRIMER).agg(w).select(*PRIMER, F.col("w.dg").alias("self_dg"), "w.scored_at")
    return best.join(candidates.select(*PRIMER), PRIMER, "left_semi")


def symmetric_edges(energies: DataFrame) -> DataFrame:
    """Each current pair in both orientations; one scan, no union of two plans."""
    a = F.struct(*[F.col(c).alias(c) for c in END_A], *[F.col(c).alias(c) for c in END_B], F.col("dg"))
    b = F.struct(
        *[F.col(f"{k}_b").alias(f"{k}_a") for k in KEY],
        *[F.col(f"{k}_a").alias(f"{k}_b") for k in KEY],
        F.col("dg"),
    )
    return energies.select("panel_id", F.inline(F.array(a, b)))


def lookup_pair(edges: DataFrame, panel_id: int, first: tuple, second: tuple) -> DataFrame:
    """The rows of one pair in both orientations; ``first``/``second`` are (target, direction, rank)."""

    def is_end(suffix, key):
        t, d, r = key
        return (F.col(f"target_{suffix}") == t) & (F.col(f"direction_{suffix}") == d) & (F.col(f"pair_rank_{suffix}") == r)

    cond = (is_end("a", first) & is_end("b", second)) | (is_end("a", second) & is_end("b", first))
    return edges.filter((F.col("panel_id") == panel_id) & cond)


def parse_name_literal(name: str) -> tuple[int, str, int]:
    """``'12|RIGHT|3'`` as ``(12, 'RIGHT', 3)``."""
    t, d, r = [p.strip() for p in name.split("|")]
    return int(t), d.upper(), int(r)


def score_revisions(score_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs scored at two or more times: first and latest score and the change.

    The score at one time is the lowest dg among the rows of that time.
    """
    rows = keep_known_ends(pair_rows(score_rows), candidates)
    per_time = rows.groupBy(*EDGE, "scored_at").agg(F.min("dg").alias("dg"))
    agg = per_time.groupBy(*EDGE).agg(
        F.count("*").alias("n_times"),
        F.min(F.struct("scored_at", "dg")).alias("first"),
        F.max(F.struct("scored_at", "dg")).alias("last"),
    )
    return agg.filter(F.col("n_times") >= 2).select(
        *EDGE,
        "n_times",
        F.col("first.dg").alias("first_dg"),
        F.col("last.dg").alias("latest_dg"),
        (F.col("last.dg") - F.col("first.dg")).cast("decimal(10,4)").alias("change"),
    )


def _pairs_per_run(score_rows: DataFrame) -> DataFrame:
    """Every pair or primer a run scores once, with its distinct rows and their times, stored.

    One shuffle serves the repeats of rows and of pairs.
    """
    written = score_rows.withColumn("turned", key_struct("a") > key_struct("b"))
    rows = spread(orient_pair(written), "panel_id", "target_a").distinct()
    times = F.max("scored_at").alias("scored_at"), F.min("ingested_at").alias("ingested_at")
    return store(rows.groupBy("run_id", *EDGE).agg(F.count("*").alias("n_rows"), *times), "run-pairs")


def _count_known(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per run and panel the pairs of two different current candidates."""
    pairs = pairs.where(key_struct("a") != key_struct("b"))
    known = remove_primers(pairs, store(ends_outside(pairs, candidates), "unknown-primers"))
    return known.groupBy("run_id", "panel_id").agg(F.count("*").alias("n_pairs"))


def late_runs(score_rows: DataFrame, candidates: DataFrame, energies: DataFrame) -> DataFrame:
    """Runs that arrived after a newer run of the same panel, and how many pairs they still win."""
    runs = score_rows.groupBy("run_id", "panel_id").agg(
        F.max("scored_at").alias("scored_at"), F.min("ingested_at").alias("ingested_at")
    )
    newer = Window.partitionBy("panel_id").orderBy(F.unix_micros("scored_at")).rangeBetween(1, Window.unboundedFollowing)
    late = runs.withColumn("overtaken", F.min("ingested_at").over(newer)).where("overtaken < ingested_at").drop("overtaken")
    # Only rows of late runs matter from here on.
    late = store(late, "late-runs")
    pairs = _pairs_per_run(score_rows.join(F.broadcast(late.select("run_id").distinct()), "run_id", "left_semi"))
    counts = _count_known(pairs, candidates).groupBy("run_id").agg(F.sum("n_pairs").alias("n_pairs"))
    # A run scored every pair that it wins, so the energies alone tell how many these are.
    won = energies.groupBy("run_id").agg(F.count("*").alias("n_won"))
    return (
        late.join(counts, "run_id", "left")
        .join(won, "run_id", "left")
        .select(
            "run_id", "panel_id", "scored_at", "ingested_at",
            F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
            F.coalesce("n_won", F.lit(0)).cast("bigint").alias("n_won"),
        )
    )


def run_completeness(score_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per run: rows, distinct candidate pairs and self rows covered, against the panel's k(k-1)/2."""
    scored = _pairs_per_run(score_rows)
    base = scored.groupBy("run_id", "panel_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("scored_at").alias("scored_at"),
        F.min("ingested_at").alias("ingested_at"),
        F.count_if(key_struct("a") == key_struct("b")).alias("n_self"),
    )
    pairs = _count_known(scored, candidates)
    k = candidates.groupBy("panel_id").agg(F.count("*").alias("k"))
    n_expected = F.coalesce(F.col("k") * (F.col("k") - 1) / 2, F.lit(0)).cast("bigint")
    out = (
        base.join(pairs, ["run_id", "panel_id"], "left")
        .join(k, "panel_id", "left")
        .select(
            "run_id", "panel_id", "n_rows",
            F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
            "n_self",
            n_expected.alias("n_expected"),
            "scored_at", "ingested_at",
        )
    )
    return out.select(
        "run_id", "panel_id", "n_rows", "n_pairs", "n_self", "n_expected",
        F.when(F.col("n_expected") > 0, F.col("n_pairs") / F.col("n_expected")).alias("coverage"),
        (F.col("n_pairs") == F.col("n_expected")).alias("full"),
        "scored_at", "ingested_at",
    )


def unknown_primer_scores(score_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Primers named in valid score rows that are not current candidates, with row counts.

    A row naming the same primer at both ends counts once.
    """
    named = score_rows.select(
        F.inline(
            F.array(
                F.struct(F.col("panel_id"), *[F.col(f"{c}_a").alias(c) for c in KEY]),
                F.struct(F.col("panel_id"), *[F.col(f"{c}_b").alias(c) for c in KEY]),
            )
        ),
    )
    unknown = named.join(candidates.select(*PRIMER), PRIMER, "left_anti")
    # Rows that name the same unknown primer twice are self rows; count them once.
    counted = unknown.groupBy(*PRIMER).agg(F.count("*").alias("n_named"))
    selfs = (
        score_rows.filter(key_struct("a") == key_struct("b"))
        .select("panel_id", *[F.col(f"{c}_a").alias(c) for c in KEY])
        .groupBy(*PRIMER)
        .agg(F.count("*").alias("n_self"))
    )
    return counted.join(selfs, PRIMER, "left").select(
        *PRIMER, (F.col("n_named") - F.coalesce("n_self", F.lit(0))).alias("n_rows")
    )


def stale_scores(energies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Current energies scored before either primer's current row was uploaded."""
    # Only primers uploaded after their panel's first score can make an energy stale; these are looked up first.
    first = energies.groupBy("panel_id").agg(F.min("scored_at").alias("first"))
    renewed = store(candidates.join(first, "panel_id").where("loaded_at > first").select(*PRIMER, "loaded_at"), "renewed-primers")

    def upload(rows: DataFrame, end: str) -> DataFrame:
        return rows.select("panel_id", *[F.col(c).alias(f"{c}_{end}") for c in KEY], F.col("loaded_at").alias(f"l{end}"))

    dated = energies.join(upload(renewed, "a"), ["panel_id", *END_A], "left").join(upload(renewed, "b"), ["panel_id", *END_B], "left")
    return dated.where("scored_at < la OR scored_at < lb").select(*EDGE, "dg", "scored_at", F.greatest("la", "lb").alias("loaded_at"))


#: Candidates of a panel that meet in one task, about; a larger panel is dealt to blocks of this size.
PAIR_BLOCK = 512


def candidate_pairs(candidates: DataFrame, block: int = PAIR_BLOCK, payload: Sequence[str] = ()) -> DataFrame:
    """Every unordered pair of two different current candidates of one panel.

    The output is quadratic per panel by definition.  Candidates are dealt to
    blocks and every two blocks meet once, so each join key gives at most about
    ``block`` squared pairs, however large the panel.  ``payload`` names columns
    that both ends bring along.
    """
    primer = F.struct(*KEY, *payload)
    sizes = candidates.groupBy("panel_id").agg(F.ceil(F.count("*") / block).alias("n_blocks"))
    dealt = candidates.select(*PRIMER, *payload).join(sizes, "panel_id").withColumn("block", F.pmod(F.xxhash64(*KEY), "n_blocks"))
    first = dealt.select("panel_id", F.col("block").alias("lo"), F.explode(F.sequence("block", F.col("n_blocks") - 1)).alias("hi"), primer.alias("p"))
    second = dealt.select("panel_id", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("lo"), F.col("block").alias("hi"), primer.alias("q"))
    # The blocks are small beside their pairs, so their size must not decide how many tasks there are.
    met = spread(first, "panel_id", "lo", "hi").join(second, ["panel_id", "lo", "hi"]).where((F.col("lo") < F.col("hi")) | (F.col("p") < F.col("q")))
    ends = met.select("panel_id", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
    return ends.select("panel_id", *(F.col(f"{end}.{c}").alias(f"{c}_{end}") for names in (KEY, payload) for end in ("a", "b") for c in names))


def unscored_pairs(candidates: DataFrame, energies: DataFrame) -> DataFrame:
    """Pairs of current candidates that have no current energy yet."""
    # Files of energies are small beside their rows in memory, so Spark must not broadcast them.
    return candidate_pairs(candidates).join(energies.select(*EDGE).hint("merge"), EDGE, "left_anti")


def approx_distinct_pairs(score_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per panel: exact count of valid two-primer rows and a HyperLogLog++ estimate of distinct pairs."""
    rows = pair_rows(score_rows)
    pair_hash = F.xxhash64(*END_A, *END_B)
    return rows.groupBy("panel_id").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(pair_hash, rsd).cast("bigint").alias("est_pairs"),
    )


_PAIR_ROWS_CTE = """
pair_rows AS (
  SELECT run_id, panel_id,
    CASE WHEN swap THEN target_b ELSE target_a END AS target_a,
    CASE WHEN swap THEN direction_b ELSE direction_a END AS direction_a,
    CASE WHEN swap THEN pair_rank_b ELSE pair_rank_a END AS pair_rank_a,
    CASE WHEN swap THEN target_a ELSE target_b END AS target_b,
    CASE WHEN swap THEN direction_a ELSE direction_b END AS direction_b,
    CASE WHEN swap THEN pair_rank_a ELSE pair_rank_b END AS pair_rank_b,
    dg, scored_at, ingested_at
  FROM (SELECT *, (target_b, direction_b, pair_rank_b) < (target_a, direction_a, pair_rank_a) AS swap
        FROM valid_score_rows
        WHERE (target_a, direction_a, pair_rank_a) <> (target_b, direction_b, pair_rank_b))),
known_pair_rows AS (
  SELECT r.* FROM pair_rows r
  WHERE EXISTS (SELECT 1 FROM current_candidates c WHERE c.panel_id = r.panel_id AND c.target = r.target_a
                AND c.direction = r.direction_a AND c.pair_rank = r.pair_rank_a)
    AND EXISTS (SELECT 1 FROM current_candidates c WHERE c.panel_id = r.panel_id AND c.target = r.target_b
                AND c.direction = r.direction_b AND c.pair_rank = r.pair_rank_b))"""

# DuckDB statement of the current energy per unordered pair (current_pair_energies).
CURRENT_ENERGIES_CTE = f"""{CURRENT_CANDIDATES_CTE},
{VALID_SCORE_ROWS_CTE},
{_PAIR_ROWS_CTE},
current_energies AS (
  SELECT panel_id, target_a, direction_a, pair_rank_a, target_b, direction_b, pair_rank_b, dg, scored_at, run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY panel_id, target_a, direction_a, pair_rank_a,
                                                  target_b, direction_b, pair_rank_b
                                     ORDER BY scored_at DESC, dg, run_id) AS rn
        FROM known_pair_rows) WHERE rn = 1)"""

CURRENT_ENERGIES_SQL = f"WITH {CURRENT_ENERGIES_CTE} SELECT * FROM current_energies"

# DuckDB statement of the symmetric edge table.
EDGES_CTE = f"""{CURRENT_ENERGIES_CTE},
edges AS (
  SELECT panel_id, target_a, direction_a, pair_rank_a, target_b, direction_b, pair_rank_b, dg FROM current_energies
  UNION ALL
  SELECT panel_id, target_b, direction_b, pair_rank_b, target_a, direction_a, pair_rank_a, dg FROM current_energies)"""

SYMMETRIC_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"

LOOKUP_PAIR_SQL = f"""WITH {EDGES_CTE}
SELECT * FROM edges WHERE panel_id = 10000007 AND (
  (target_a = 1 AND direction_a = 'LEFT' AND pair_rank_a = 0 AND target_b = 1 AND direction_b = 'RIGHT' AND pair_rank_b = 1)
  OR (target_b = 1 AND direction_b = 'LEFT' AND pair_rank_b = 0 AND target_a = 1 AND direction_a = 'RIGHT' AND pair_rank_a = 1))"""

# DuckDB statement of the latest self energy per current candidate.
SELF_ENERGIES_SQL = f"""WITH {CURRENT_CANDIDATES_CTE},
{VALID_SCORE_ROWS_CTE}
SELECT panel_id, target, direction, pair_rank, self_dg, scored_at FROM (
  SELECT v.panel_id, v.target_a AS target, v.direction_a AS direction, v.pair_rank_a AS pair_rank,
         v.dg AS self_dg, v.scored_at,
         row_number() OVER (PARTITION BY v.panel_id, v.target_a, v.direction_a, v.pair_rank_a
                            ORDER BY v.scored_at DESC, v.dg) AS rn
  FROM valid_score_rows v
  JOIN current_candidates c ON c.panel_id = v.panel_id AND c.target = v.target_a
       AND c.direction = v.direction_a AND c.pair_rank = v.pair_rank_a
  WHERE (v.target_a, v.direction_a, v.pair_rank_a) = (v.target_b, v.direction_b, v.pair_rank_b))
WHERE rn = 1"""

# DuckDB statement of pairs scored at several times.
SCORE_REVISIONS_SQL = f"""WITH {CURRENT_ENERGIES_CTE},
per_time AS (SELECT panel_id, target_a, direction_a, pair_rank_a, target_b, direction_b, pair_rank_b,
                    scored_at, min(dg) AS dg FROM known_pair_rows GROUP BY ALL)
SELECT panel_id, target_a, direction_a, pair_rank_a, target_b, direction_b, pair_rank_b,
       count(*) AS n_times, arg_min(dg, scored_at) AS first_dg, arg_max(dg, scored_at) AS latest_dg,
       arg_max(dg, scored_at) - arg_min(dg, scored_at) AS change
FROM per_time GROUP BY ALL HAVING count(*) >= 2"""

# DuckDB statement of runs that arrived after a newer run.
LATE_RUNS_SQL = f"""WITH {CURRENT_ENERGIES_CTE},
runs AS (SELECT run_id, panel_id, max(scored_at) AS scored_at, min(ingested_at) AS ingested_at
         FROM valid_score_rows GROUP BY ALL),
late AS (SELECT * FROM runs r WHERE EXISTS (SELECT 1 FROM runs o WHERE o.panel_id = r.panel_id
                                            AND o.scored_at > r.scored_at AND o.ingested_at < r.ingested_at)),
run_pairs AS (SELECT DISTINCT run_id, panel_id, target_a, direction_a, pair_rank_a, target_b, direction_b, pair_rank_b
              FROM known_pair_rows)
SELECT l.run_id, l.panel_id, l.scored_at, l.ingested_at,
       count(p.run_id) AS n_pairs, count(CASE WHEN e.run_id = l.run_id THEN 1 END) AS n_won
FROM late l
LEFT JOIN run_pairs p ON p.run_id = l.run_id
LEFT JOIN current_energies e ON e.panel_id = p.panel_id AND e.target_a = p.target_a AND e.direction_a = p.direction_a
  AND e.pair_rank_a = p.pair_rank_a AND e.target_b = p.target_b AND e.direction_b = p.direction_b AND e.pair_rank_b = p.pair_rank_b
GROUP BY ALL"""

# DuckDB statement of the per-run completeness check.
RUN_COMPLETENESS_SQL = f"""WITH {CURRENT_ENERGIES_CTE},
k AS (SELECT panel_id, count(*) AS k FROM current_candidates GROUP BY ALL),
base AS (SELECT run_id, panel_id, count(*) AS n_rows, max(scored_at) AS scored_at, min(ingested_at) AS ingested_at
         FROM valid_score_rows GROUP BY ALL),
pairs AS (SELECT run_id, panel_id, count(*) AS n_pairs FROM (SELECT DISTINCT run_id, panel_id, target_a, direction_a,
          pair_rank_a, target_b, direction_b, pair_rank_b FROM known_pair_rows) GROUP BY ALL),
selfs AS (SELECT run_id, panel_id, count(*) AS n_self FROM (SELECT DISTINCT run_id, panel_id, target_a, direction_a,
          pair_rank_a FROM valid_score_rows
          WHERE (target_a, direction_a, pair_rank_a) = (target_b, direction_b, pair_rank_b)) GROUP BY ALL)
SELECT b.run_id, b.panel_id, b.n_rows, coalesce(p.n_pairs, 0) AS n_pairs, coalesce(s.n_self, 0) AS n_self,
       coalesce(k.k * (k.k - 1) // 2, 0) AS n_expected,
       CASE WHEN coalesce(k.k * (k.k - 1) // 2, 0) > 0 THEN coalesce(p.n_pairs, 0) / (k.k * (k.k - 1) // 2) END AS coverage,
       coalesce(p.n_pairs, 0) = coalesce(k.k * (k.k - 1) // 2, 0) AS "full", b.scored_at, b.ingested_at
FROM base b LEFT JOIN pairs p USING (run_id, panel_id) LEFT JOIN selfs s USING (run_id, panel_id)
LEFT JOIN k USING (panel_id)"""

# DuckDB statement of primers named in reports without a current candidate.
UNKNOWN_PRIMER_SCORES_SQL = f"""WITH {CURRENT_CANDIDATES_CTE},
{VALID_SCORE_ROWS_CTE},
named AS (
  SELECT DISTINCT r.*, e.target, e.direction, e.pair_rank
  FROM (SELECT row_number() OVER () AS rid, * FROM valid_score_rows) r,
       LATERAL (VALUES (r.target_a, r.direction_a, r.pair_rank_a), (r.target_b, r.direction_b, r.pair_rank_b))
         AS e(target, direction, pair_rank))
SELECT n.panel_id, n.target, n.direction, n.pair_rank, count(*) AS n_rows
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM current_candidates c WHERE c.panel_id = n.panel_id AND c.target = n.target
                  AND c.direction = n.direction AND c.pair_rank = n.pair_rank)
GROUP BY ALL"""

# DuckDB statement of current energies scored before a primer's latest upload.
STALE_SCORES_SQL = f"""WITH {CURRENT_ENERGIES_CTE}
SELECT e.panel_id, e.target_a, e.direction_a, e.pair_rank_a, e.target_b, e.direction_b, e.pair_rank_b,
       e.dg, e.scored_at, greatest(a.loaded_at, b.loaded_at) AS loaded_at
FROM current_energies e
JOIN current_candidates a ON a.panel_id = e.panel_id AND a.target = e.target_a AND a.direction = e.direction_a AND a.pair_rank = e.pair_rank_a
JOIN current_candidates b ON b.panel_id = e.panel_id AND b.target = e.target_b AND b.direction = e.direction_b AND b.pair_rank = e.pair_rank_b
WHERE e.scored_at < a.loaded_at OR e.scored_at < b.loaded_at"""

# DuckDB statement of candidate pairs without a current energy.
UNSCORED_PAIRS_SQL = f"""WITH {CURRENT_ENERGIES_CTE}
SELECT a.panel_id, a.target AS target_a, a.direction AS direction_a, a.pair_rank AS pair_rank_a,
       b.target AS target_b, b.direction AS direction_b, b.pair_rank AS pair_rank_b
FROM current_candidates a JOIN current_candidates b
  ON a.panel_id = b.panel_id AND (a.target, a.direction, a.pair_rank) < (b.target, b.direction, b.pair_rank)
WHERE NOT EXISTS (SELECT 1 FROM current_energies e WHERE e.panel_id = a.panel_id
  AND e.target_a = a.target AND e.direction_a = a.direction AND e.pair_rank_a = a.pair_rank
  AND e.target_b = b.target AND e.direction_b = b.direction AND e.pair_rank_b = b.pair_rank)"""
