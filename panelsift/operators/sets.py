"""Saved primer sets: normalise, validate, find gaps, apply hand edits, one primer per slot.

Sets are stored one row per member, keyed by ``set_id``.  Every operator is
keyed by set and slot, so many sets of many panels are handled in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsift.functions.keys import KEY, PRIMER, SLOT, is_direction, norm_direction
from panelsift.operators.edges import VALID_EDGES_CTE
from panelsift.operators.ingest import CURRENT_CANDIDATES_CTE

MEMBER = ["set_id", *PRIMER]
SET_SLOT = ["set_id", *SLOT]
FILL_DEGREE = 10


def clean_directions(sets: DataFrame) -> DataFrame:
    """Saved rows with their direction normalised, without those that have none."""
    return sets.withColumn("direction", norm_direction("direction")).filter(is_direction(F.col("direction")))


def normalize_set_rows(sets: DataFrame) -> DataFrame:
    """One clean row per set member: direction normalised, ``n`` the largest, ``retain`` any-true."""
    return clean_directions(sets).groupBy(*MEMBER).agg(F.max("n").alias("n"), F.max("retain").alias("retain"))


def set_diff(sets: DataFrame) -> DataFrame:
    """Changes from the earlier to the later saved set, for every two sets of a panel.

    A set is as old as its latest row; of equally old ones the smaller
    ``set_id`` comes first.  Within a slot, ranks that only one of the sets has
    are matched in ascending order: a match is ``swapped``, the rest is
    ``removed`` or ``added``.
    """
    rows = sets.withColumn("direction", norm_direction("direction")).filter(is_direction(F.col("direction")))
    slots = rows.groupBy("set_id", *SLOT).agg(F.collect_set("pair_rank").alias("ranks"))
    saved = rows.groupBy("panel_id", "set_id").agg(F.max("saved_at").alias("at"))
    earlier = saved.select("panel_id", F.struct("at", "set_id").alias("old"))
    later = saved.select("panel_id", F.struct("at", "set_id").alias("new"))
    pairs = earlier.join(later, "panel_id").filter(F.col("old") < F.col("new"))
    pairs = pairs.select("panel_id", F.col("old.set_id").alias("from_set"), F.col("new.set_id").alias("to_set"))

    def side(end: str, column: str) -> DataFrame:
        own = pairs.join(slots.withColumnRenamed("set_id", end), ["panel_id", end])
        return own.select("panel_id", "from_set", "to_set", "target", "direction", F.col("ranks").alias(column))

    keys = ["panel_id", "from_set", "to_set", "target", "direction"]
    none = F.array().cast("array<int>")
    both = side("from_set", "old").join(side("to_set", "new"), keys, "full").select(
        *keys, F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new")
    )
    changes = F.arrays_zip(
        F.array_sort(F.array_except("old", "new")).alias("old_rank"), F.array_sort(F.array_except("new", "old")).alias("new_rank")
    )
    change = F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "removed").otherwise("swapped")
    return both.select(*keys, F.inline(changes).alias("old_rank", "new_rank")).select(*keys, change.alias("change"), "old_rank", "new_rank")


def expected_slots(candidates: DataFrame) -> DataFrame:
    """Distinct slots of each panel's current candidates."""
    return candidates.select(*SLOT).distinct()


def set_panels(members: DataFrame) -> DataFrame:
    return members.select("set_id", "panel_id").distinct()


def missing_slots(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Empty slots of each set, with ``gap`` BOTH when the target lacks both sides."""
    wanted = set_panels(members).join(expected_slots(candidates), "panel_id")
    missing = wanted.join(members.select(*SET_SLOT).distinct(), SET_SLOT, "left_anti")
    w = Window.partitionBy("set_id", "panel_id", "target")
    return missing.withColumn(
        "gap", F.when(F.count("*").over(w) == 2, F.lit("BOTH")).otherwise(F.col("direction"))
    ).select("set_id", "panel_id", "target", "direction", "gap")


def set_validation(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per set: members, covered, missing and doubly filled slots, unknown members, completeness."""
    per_slot = members.groupBy(*SET_SLOT).agg(F.count("*").alias("k"))
    slot_stats = per_slot.groupBy("set_id", "panel_id").agg(
        F.count("*").alias("n_slots_covered"), F.count_if(F.col("k") >= 2).alias("n_double")
    )
    unknown = (
        members.join(candidates.select(*PRIMER), PRIMER, "left_anti")
        .groupBy("set_id", "panel_id")
        .agg(F.count("*").alias("n_unknown"))
    )
    n_missing = (
        missing_slots(members, candidates).groupBy("set_id", "panel_id").agg(F.count("*").alias("n_missing"))
    )
    base = members.groupBy("set_id", "panel_id").agg(F.count("*").alias("n_members"))
    out = (
        base.join(slot_stats, ["set_id", "panel_id"], "left")
        .join(n_missing, ["set_id", "panel_id"], "left")
        .join(unknown, ["set_id", "panel_id"], "left")
        .select(
            "set_id", "panel_id", "n_members",
            F.coalesce("n_slots_covered", F.lit(0)).cast("bigint").alias("n_slots_covered"),
            F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
            F.coalesce("n_double", F.lit(0)).cast("bigint").alias("n_double"),
            F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
        )
    )
    return out.withColumn("complete", (F.col("n_missing") + F.col("n_double") + F.col("n_unknown")) == 0)


def single_primer_targets(members: DataFrame) -> DataFrame:
    """Targets of a set left with exactly one member, with that member."""
    per_target = members.groupBy("set_id", "panel_id", "target").agg(
        F.count("*").alias("k"), F.min(F.struct("direction", "pair_rank")).alias("m")
    )
    return per_target.filter("k = 1").select("set_id", "panel_id", "target", "m.direction", "m.pair_rank")


def gap_options(missing: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid primers that could fill each missing slot; a null row when none can."""
    return missing.join(valid.select(*SLOT, "pair_rank", "avg_dg"), SLOT, "left").select(
        "set_id", "panel_id", "target", "direction", "pair_rank", "avg_dg"
    )


def normalize_edits(edits: DataFrame) -> DataFrame:
    """Edits with action trimmed and lower-cased and direction trimmed and upper-cased."""
    return edits.withColumns({"action": F.lower(F.trim("action")), "direction": norm_direction("direction")})


def apply_set_edits(members: DataFrame, edits: DataFrame) -> DataFrame:
    """Members plus additions minus removals; a removal always wins, repeats count once.

    An edit names its primer by its own ``panel_id``; edits of sets that do not
    exist are dropped by a semi join on the set ids.
    """
    ed = normalize_edits(edits).filter(F.col("action").isin("add", "remove"))
    ed = ed.select("action", *MEMBER).distinct().join(members.select("set_id").distinct(), "set_id", "left_semi")
    removed = ed.filter("action = 'remove'").select(*MEMBER)
    added = ed.filter("action = 'add'").select(*MEMBER).join(members.select(*MEMBER), MEMBER, "left_anti")
    combined = members.select(*MEMBER, "n").unionByName(added.withColumn("n", F.lit(FILL_DEGREE).cast("bigint")))
    return combined.join(removed, MEMBER, "left_anti").select(*MEMBER, "n")


def best_per_slot(members: DataFrame) -> DataFrame:
    """One member per set and slot: the lowest rank as an integer, then the larger ``n``."""
    best = F.min(F.struct(F.col("pair_rank"), (F.lit(0) - F.col("n")).alias("neg_n"), F.col("n"))).alias("w")
    return members.groupBy(*SET_SLOT).agg(best).select(*SET_SLOT, "w.pair_rank", "w.n")


def keep_home_panel(members: DataFrame) -> DataFrame:
    """Members of each set's own panel: the one with most of its members, on a tie the smaller ``panel_id``."""
    sizes = members.groupBy("set_id", "panel_id").agg((F.lit(0) - F.count("*")).alias("fewer"))
    home = sizes.groupBy("set_id").agg(F.min(F.struct("fewer", "panel_id")).alias("home")).select("set_id", "home.panel_id")
    return members.join(home, ["set_id", "panel_id"], "left_semi")


def fill_gaps(members: DataFrame, candidates: DataFrame, valid: DataFrame) -> DataFrame:
    """Members plus, for each slot that a set lacks, the slot's best-ranked valid primer with ``n`` = 10, if any."""
    options = gap_options(missing_slots(members, candidates), valid).where("pair_rank IS NOT NULL")
    fills = options.groupBy(*SET_SLOT).agg(F.min("pair_rank").alias("pair_rank"))
    return members.select(*MEMBER, "n").unionByName(fills.select(*MEMBER, F.lit(FILL_DEGREE).cast("bigint").alias("n")))


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Sets with exactly the same primers count once, under the smallest ``set_id`` of their panel.

    Sets are told apart by their size and a digest of 128 bits, so no set is gathered in one row.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), *KEY)).alias(f"mark{seed}") for seed in (1, 2)]
    digests = sets.groupBy("panel_id", "set_id").agg(F.count("*").alias("size"), *marks)
    first = digests.groupBy("panel_id", "size", "mark1", "mark2").agg(F.min("set_id").alias("set_id"))
    return sets.join(first, ["panel_id", "set_id"], "left_semi")


def ineffective_edits(edits: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Edits that change nothing or cannot apply, with the first reason that holds; one row per edit."""
    ed = normalize_edits(edits)
    known = members.select("set_id").distinct().withColumn("_known", F.lit(True))
    rep = Window.partitionBy("set_id", "action", *PRIMER).orderBy("edit_id")
    ed = ed.join(known, "set_id", "left").withColumn("_seen", F.row_number().over(rep) > 1)
    member_keys = members.select(*MEMBER).withColumn("_member", F.lit(True))
    cand_keys = candidates.select(*PRIMER).distinct().withColumn("_cand", F.lit(True))
    ed = ed.join(member_keys, MEMBER, "left").join(cand_keys, PRIMER, "left")
    is_member = F.coalesce("_member", F.lit(False))
    reason = (
        F.when(~F.col("action").isin("add", "remove"), F.lit("bad_action"))
        .when(F.col("_known").isNull(), F.lit("unknown_set"))
        .when(F.col("_seen"), F.lit("repeat"))
        .when((F.col("action") == "remove") & ~is_member, F.lit("remove_absent"))
        .when((F.col("action") == "add") & is_member, F.lit("add_present"))
        .when((F.col("action") == "add") & F.col("_cand").isNull(), F.lit("add_unknown"))
    )
    return ed.select("edit_id", "set_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def auto_fill_gaps(survivors: DataFrame, candidates: DataFrame, valid: DataFrame) -> DataFrame:
    """For each slot without a survivor, its best-ranked valid primer with ``n`` = 10 (null if none)."""
    empty = expected_slots(candidates).join(survivors.select(*SLOT).distinct(), SLOT, "left_anti")
    best = valid.groupBy(*SLOT).agg(F.min("pair_rank").alias("pair_rank"))
    return empty.join(best, SLOT, "left").select(
        *SLOT, "pair_rank",
        F.when(F.col("pair_rank").isNotNull(), F.lit(FILL_DEGREE).cast("bigint")).alias("n"),
    )


# DuckDB statements of the set operators.
SET_MEMBERS_CTE = """
set_members AS (
  SELECT set_id, panel_id, target, upper(trim(direction)) AS direction, pair_rank, max(n) AS n, bool_or(retain) AS retain
  FROM panel_sets WHERE upper(trim(direction)) IN ('LEFT', 'RIGHT') GROUP BY ALL)"""

NORMALIZE_SET_ROWS_SQL = f"WITH {SET_MEMBERS_CTE} SELECT * FROM set_members"

MISSING_SLOTS_CTE = f"""{CURRENT_CANDIDATES_CTE},
{SET_MEMBERS_CTE},
missing AS (
  SELECT s.set_id, s.panel_id, e.target, e.direction
  FROM (SELECT DISTINCT set_id, panel_id FROM set_members) s
  JOIN (SELECT DISTINCT panel_id, target, direction FROM current_candidates) e USING (panel_id)
  WHERE NOT EXISTS (SELECT 1 FROM set_members m WHERE m.set_id = s.set_id AND m.panel_id = s.panel_id
                    AND m.target = e.target AND m.direction = e.direction)),
missing_slots AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY set_id, panel_id, target) = 2 THEN 'BOTH' ELSE direction END AS gap
  FROM missing)"""

MISSING_SLOTS_SQL = f"WITH {MISSING_SLOTS_CTE} SELECT * FROM missing_slots"

SET_VALIDATION_SQL = f"""WITH {MISSING_SLOTS_CTE},
per_slot AS (SELECT set_id, panel_id, target, direction, count(*) AS k FROM set_members GROUP BY ALL),
unknown AS (SELECT set_id, panel_id, count(*) AS n_unknown FROM set_members m WHERE NOT EXISTS (
              SELECT 1 FROM current_candidates c WHERE c.panel_id = m.panel_id AND c.target = m.target
              AND c.direction = m.direction AND c.pair_rank = m.pair_rank) GROUP BY ALL),
v AS (
  SELECT b.set_id, b.panel_id, b.n_members,
         coalesce(s.n_slots_covered, 0) AS n_slots_covered, coalesce(x.n_missing, 0) AS n_missing,
         coalesce(s.n_double, 0) AS n_double, coalesce(u.n_unknown, 0) AS n_unknown
  FROM (SELECT set_id, panel_id, count(*) AS n_members FROM set_members GROUP BY ALL) b
  LEFT JOIN (SELECT set_id, panel_id, count(*) AS n_slots_covered, count(*) FILTER (WHERE k >= 2) AS n_double
             FROM per_slot GROUP BY ALL) s USING (set_id, panel_id)
  LEFT JOIN (SELECT set_id, panel_id, count(*) AS n_missing FROM missing_slots GROUP BY ALL) x USING (set_id, panel_id)
  LEFT JOIN unknown u USING (set_id, panel_id))
SELECT *, n_missing + n_double + n_unknown = 0 AS complete FROM v"""

SINGLE_PRIMER_TARGETS_SQL = f"""WITH {SET_MEMBERS_CTE}
SELECT set_id, panel_id, target, min(direction) AS direction, min(pair_rank) AS pair_rank
FROM set_members GROUP BY set_id, panel_id, target HAVING count(*) = 1"""

_EDITS_CTE = """
edits_n AS (SELECT edit_id, set_id, panel_id, lower(trim(action)) AS action, target, upper(trim(direction)) AS direction,
                   pair_rank
            FROM set_edits)"""

APPLY_SET_EDITS_CTE = f"""{SET_MEMBERS_CTE},
{_EDITS_CTE},
ed AS (SELECT DISTINCT e.set_id, e.panel_id, e.action, e.target, e.direction, e.pair_rank
       FROM edits_n e WHERE e.action IN ('add', 'remove') AND e.set_id IN (SELECT set_id FROM set_members)),
edited AS (
  SELECT * FROM (
    SELECT set_id, panel_id, target, direction, pair_rank, n FROM set_members
    UNION ALL
    SELECT set_id, panel_id, target, direction, pair_rank, 10 FROM ed a WHERE action = 'add' AND NOT EXISTS (
      SELECT 1 FROM set_members m WHERE m.set_id = a.set_id AND m.panel_id = a.panel_id AND m.target = a.target
      AND m.direction = a.direction AND m.pair_rank = a.pair_rank)) u
  WHERE NOT EXISTS (SELECT 1 FROM ed r WHERE r.action = 'remove' AND r.set_id = u.set_id AND r.panel_id = u.panel_id
                    AND r.target = u.target AND r.direction = u.direction AND r.pair_rank = u.pair_rank)),
finished_sets AS (
  SELECT set_id, panel_id, target, direction, arg_min(pair_rank, (pair_rank, -n)) AS pair_rank,
         arg_min(n, (pair_rank, -n)) AS n
  FROM edited GROUP BY set_id, panel_id, target, direction)"""

APPLY_SET_EDITS_SQL = f"WITH {APPLY_SET_EDITS_CTE} SELECT * FROM edited"
BEST_PER_SLOT_SQL = f"WITH {APPLY_SET_EDITS_CTE} SELECT * FROM finished_sets"

INEFFECTIVE_EDITS_SQL = f"""WITH {CURRENT_CANDIDATES_CTE},
{SET_MEMBERS_CTE},
{_EDITS_CTE},
e AS (SELECT e.*, e.panel_id AS set_panel, e.set_id IN (SELECT set_id FROM set_members) AS known_set,
             row_number() OVER (PARTITION BY e.set_id, e.action, e.panel_id, e.target, e.direction, e.pair_rank
                                ORDER BY e.edit_id) > 1 AS seen
      FROM edits_n e)
SELECT edit_id, set_id, reason FROM (
  SELECT edit_id, set_id, CASE
    WHEN action NOT IN ('add', 'remove') THEN 'bad_action'
    WHEN NOT known_set THEN 'unknown_set'
    WHEN seen THEN 'repeat'
    WHEN action = 'remove' AND NOT EXISTS (SELECT 1 FROM set_members m WHERE m.set_id = e.set_id AND m.panel_id = e.set_panel
         AND m.target = e.target AND m.direction = e.direction AND m.pair_rank = e.pair_rank) THEN 'remove_absent'
    WHEN action = 'add' AND EXISTS (SELECT 1 FROM set_members m WHERE m.set_id = e.set_id AND m.panel_id = e.set_panel
         AND m.target = e.target AND m.direction = e.direction AND m.pair_rank = e.pair_rank) THEN 'add_present'
    WHEN action = 'add' AND NOT EXISTS (SELECT 1 FROM current_candidates c WHERE c.panel_id = e.set_panel
         AND c.target = e.target AND c.direction = e.direction AND c.pair_rank = e.pair_rank) THEN 'add_unknown'
  END AS reason FROM e)
WHERE reason IS NOT NULL"""

# Valid primers need the edge chain, which already holds the current candidates.
GAP_OPTIONS_SQL = f"""WITH {VALID_EDGES_CTE},
{SET_MEMBERS_CTE},
missing AS (
  SELECT s.set_id, s.panel_id, e.target, e.direction
  FROM (SELECT DISTINCT set_id, panel_id FROM set_members) s
  JOIN (SELECT DISTINCT panel_id, target, direction FROM current_candidates) e USING (panel_id)
  WHERE NOT EXISTS (SELECT 1 FROM set_members m WHERE m.set_id = s.set_id AND m.panel_id = s.panel_id
                    AND m.target = e.target AND m.direction = e.direction))
SELECT m.set_id, m.panel_id, m.target, m.direction, v.pair_rank, v.avg_dg
FROM missing m LEFT JOIN valid_primers v USING (panel_id, target, direction)"""
