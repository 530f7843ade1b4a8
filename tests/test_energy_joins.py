"""Leaving out a few primers must not shuffle the pairs."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import permutations

from pyspark.sql import functions as F

from panelsift.operators import edges as E
from panelsift.operators import energies as N

PAIR = "panel_id long, target_a int, direction_a string, pair_rank_a int, target_b int, direction_b string, pair_rank_b int"
PRIMERS = "panel_id long, target int, direction string, pair_rank int"


def at(day: int) -> datetime:
    return datetime(2026, 1, day)


def plan(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def score_rows(spark):
    """Run 1 is older than run 2 but arrives later; it scores one pair twice, one unknown primer and one primer alone."""
    a, b, c, unknown = (1, "LEFT", 0), (1, "RIGHT", 0), (2, "LEFT", 0), (9, "LEFT", 0)
    rows = [(1, 7, *x, *y, dg, at(1), at(9)) for x, y, dg in ((a, b, -1), (b, a, -1), (a, b, -1), (a, c, -2), (a, unknown, -3), (a, a, -4))]
    rows.append((2, 7, *b, *a, -5, at(2), at(3)))
    scores = spark.createDataFrame(rows, f"run_id long, {PAIR}, dg int, scored_at timestamp, ingested_at timestamp")
    return scores.withColumn("dg", scores.dg.cast("decimal(9,4)")), spark.createDataFrame([(7, *x) for x in (a, b, c)], PRIMERS)


def test_edges_of_valid_primers_stay_where_they_are(spark):
    ends = [(target, side, 0) for target in (1, 2) for side in ("LEFT", "RIGHT")]
    edges = spark.createDataFrame(
        [(1, *a, *b) for a, b in permutations(ends, 2)],
        "panel_id long, target_a int, direction_a string, pair_rank_a int, target_b int, direction_b string, pair_rank_b int",
    )
    primers = spark.createDataFrame([(1, *end) for end in ends[1:]], "panel_id long, target int, direction string, pair_rank int")
    kept = E.induced_edges(edges, primers)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, kept.collect())) == sorted((1, *a, *b) for a, b in permutations(ends[1:], 2))


def test_only_distinct_primers_are_looked_up(spark):
    plans = {}

    def keep(table, name):
        plans[name] = plan(table)
        return table

    N.current_pair_energies(*score_rows(spark), keep)
    looked_up = plans["unknown-primers"]
    assert looked_up.index("Join") < looked_up.index("Aggregate")


def test_many_score_rows_are_sorted_by_many_tasks(spark):
    plans = {}

    def keep(table, name):
        plans[name] = plan(table)
        return table

    scores, candidates = score_rows(spark)
    energies = N.current_pair_energies(scores, candidates, keep, n_rows=20_500_000)
    assert "RepartitionByExpression" in plans["latest-energies"] and ", 21" in plans["latest-energies"]
    ends = [(1, "LEFT", 0, 1, "RIGHT", 0, -5), (1, "LEFT", 0, 2, "LEFT", 0, -2)]
    assert sorted(tuple(row)[1:8] for row in energies.collect()) == ends


def test_late_runs_count_pairs_without_joining_energies(spark):
    scores, candidates = score_rows(spark)
    late = N.late_runs(scores, candidates, N.current_pair_energies(scores, candidates))
    assert not re.search(r"Join.*target_b.*target_b", plan(late).replace("LeftAnti", "\n"))
    assert [tuple(row) for row in late.collect()] == [(1, 7, at(1), at(9), 2, 1)]


def test_runs_are_counted_from_rows_with_repeats(spark):
    scores, candidates = score_rows(spark)
    got = {row.run_id: (row.n_rows, row.n_pairs, row.n_self, row.n_expected) for row in N.run_completeness(scores, candidates).collect()}
    assert got == {1: (5, 2, 1, 3), 2: (1, 1, 0, 3)}


def test_only_primers_uploaded_after_a_score_are_joined(spark):
    scores, candidates = score_rows(spark)
    energies = N.current_pair_energies(scores, candidates)
    dated = spark.createDataFrame([(7, 1, "LEFT", 0, at(1)), (7, 1, "RIGHT", 0, at(1)), (7, 2, "LEFT", 0, at(5))], f"{PRIMERS}, loaded_at timestamp")
    stale = N.stale_scores(energies, dated)
    assert "panelsift-renewed-primers" in " ".join(stale.inputFiles())
    assert [(row.target_b, row.loaded_at) for row in stale.collect()] == [(2, at(5))]


def test_edges_above_all_minima_are_not_sorted(spark):
    edges = spark.createDataFrame([(1, 1, "LEFT", 0, 2, "LEFT", rank, dg) for rank, dg in enumerate((-9, -9, -3))], f"{PAIR}, dg int")
    worst = E.worst_per_slot(edges)
    assert "highest" in plan(worst)
    assert sorted(row.pair_rank_b for row in worst.collect()) == [0, 1]


def test_pairs_of_a_panel_stay_together(spark):
    ends = "id % 40 AS target_a", "'LEFT' AS direction_a", "0 AS pair_rank_a", "100 + id % 7 AS target_b", "'LEFT' AS direction_b", "0 AS pair_rank_b"
    rows = spark.range(2800).selectExpr("id % 8 AS panel_id", *ends, "-5.0 AS dg", "current_timestamp() AS scored_at", "id AS run_id")
    places = N.latest_per_pair(rows).select("panel_id", F.spark_partition_id()).distinct().count()
    # Eight panels in order have at most seven borders between partitions within them.
    assert places <= 8 + 7
