"""Edge statistics, the hard filter and worst interactions.

``edges`` are symmetric: every pair appears once per orientation, so grouping
by end A sees each primer's full neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsift.functions.keys import EDGE, END_A, END_B, KEY, PRIMER, end_name, hash32
from panelsift.operators.energies import EDGES_CTE, ends_outside, remove_primers
from panelsift.session import store

EDGE_COLUMNS = [*EDGE, "dg"]
SLOT_A = ["panel_id", "target_a", "direction_a"]
PRIMER_A = ["panel_id", *END_A]


def primer_stats(edges: DataFrame) -> DataFrame:
    """Per primer: partners, energy sum and mean, and strong bindings at -10, -7 and -6."""
    return edges.groupBy(*PRIMER_A).agg(
        F.count("*").alias("n"),
        F.sum("dg").alias("sum_dg"),
        F.count_if(F.col("dg") <= -10).alias("n_le_neg10"),
        F.count_if(F.col("dg") <= -7).alias("n_le_neg7"),
        F.count_if(F.col("dg") <= -6).alias("n_le_neg6"),
    ).select(
        "panel_id",
        *[F.col(f"{c}_a").alias(c) for c in KEY],
        "n",
        "sum_dg",
        (F.col("sum_dg").cast("double") / F.col("n")).alias("avg_dg"),
        "n_le_neg10",
        "n_le_neg7",
        "n_le_neg6",
    )


def valid_primers(stats: DataFrame, min_mean: float = -7) -> DataFrame:
    """Hard filter in one pass: keep primers whose mean energy is at least ``min_mean``.

    The test ``sum_dg >= min_mean * n`` is exact on decimals, so a mean of
    exactly the limit is kept.
    """
    limit = F.lit(min_mean).cast("decimal(9,4)") * F.col("n")
    return stats.filter(F.col("sum_dg") >= limit).select(*PRIMER, "n", "avg_dg")


def induced_edges(edges: DataFrame, primers: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``primers``.

    Few primers fail the filter, so these are stored and their edges left out,
    which moves no edges.
    """
    return remove_primers(edges, store(ends_outside(edges, primers), "left-out-primers"))


def _worst_per(edges: DataFrame, key: list[str]) -> DataFrame:
    """The lowest-energy edges of each ``key``, ties kept.

    No edge above the highest of its panel's minima can be one, so most edges
    are left out before any is sorted or moved.
    """
    minima = edges.groupBy(*key).agg(F.min("dg").alias("dg"))
    highest = store(minima.groupBy("panel_id").agg(F.max("dg").alias("highest")), "highest-minima")
    low = edges.join(F.broadcast(highest), "panel_id").where("dg <= highest").drop("highest")
    lowest = Window.partitionBy(*key).orderBy("dg")
    return low.withColumn("_r", F.rank().over(lowest)).filter("_r = 1").select(*edges.columns)


def worst_per_primer(edges: DataFrame) -> DataFrame:
    """Each primer's lowest-energy edges, ties kept."""
    return _worst_per(edges, PRIMER_A)


def worst_per_slot(edges: DataFrame) -> DataFrame:
    """Each slot's lowest-energy edges over all its primers, ties kept."""
    return _worst_per(edges, SLOT_A)


def sample_per_slot(worst: DataFrame, seed: int = 42) -> DataFrame:
    """One of each slot's tied worst edges, uniform over the edges, repeatable for a seed.

    The choice is the smallest hash of the seed, panel and both end names, so it
    depends neither on partitioning nor on row order.
    """
    h = hash32(F.lit(str(seed)), F.col("panel_id").cast("string"), F.lit("sample"), end_name("a"), end_name("b"))
    pick = F.min(F.struct(h.alias("h"), *[F.col(c) for c in END_A[2:] + END_B], F.col("dg"))).alias("w")
    return worst.groupBy(*SLOT_A).agg(pick).select(
        *SLOT_A, "w.pair_rank_a", "w.target_b", "w.direction_b", "w.pair_rank_b", "w.dg"
    )


def coin_is_even(*parts) -> F.Column:
    """True when the repeatable coin hash of the parts is even."""
    return (hash32(*parts) % 2) == 0


def drop_side(edges: DataFrame, seed: int = 42) -> DataFrame:
    """The end the rank rule would drop: the higher rank, a repeatable coin on equal ranks."""
    coin_a = coin_is_even(F.lit(str(seed)), F.col("panel_id").cast("string"), F.lit("coin"), end_name("a"), end_name("b"))
    side = (
        F.when(F.col("pair_rank_a") > F.col("pair_rank_b"), F.lit("a"))
        .when(F.col("pair_rank_b") > F.col("pair_rank_a"), F.lit("b"))
        .when(coin_a, F.lit("a"))
        .otherwise(F.lit("b"))
    )
    return edges.select(*EDGE_COLUMNS, side.alias("side"))


# DuckDB statements of the edge statistics chain.
PRIMER_STATS_CTE = f"""{EDGES_CTE},
primer_stats AS (
  SELECT panel_id, target_a AS target, direction_a AS direction, pair_rank_a AS pair_rank,
         count(*) AS n, sum(dg) AS sum_dg, CAST(sum(dg) AS DOUBLE) / count(*) AS avg_dg,
         count(*) FILTER (WHERE dg <= -10) AS n_le_neg10, count(*) FILTER (WHERE dg <= -7) AS n_le_neg7,
         count(*) FILTER (WHERE dg <= -6) AS n_le_neg6
  FROM edges GROUP BY ALL)"""

PRIMER_STATS_SQL = f"WITH {PRIMER_STATS_CTE} SELECT * FROM primer_stats"

VALID_EDGES_CTE = f"""{PRIMER_STATS_CTE},
valid_primers AS (
  SELECT panel_id, target, direction, pair_rank, n, avg_dg FROM primer_stats WHERE sum_dg >= -7 * n),
valid_edges AS (
  SELECT e.* FROM edges e
  WHERE EXISTS (SELECT 1 FROM valid_primers v WHERE v.panel_id = e.panel_id AND v.target = e.target_a
                AND v.direction = e.direction_a AND v.pair_rank = e.pair_rank_a)
    AND EXISTS (SELECT 1 FROM valid_primers v WHERE v.panel_id = e.panel_id AND v.target = e.target_b
                AND v.direction = e.direction_b AND v.pair_rank = e.pair_rank_b))"""

VALID_PRIMERS_SQL = f"WITH {VALID_EDGES_CTE} SELECT * FROM valid_primers"
VALID_EDGES_SQL = f"WITH {VALID_EDGES_CTE} SELECT * FROM valid_edges"

WORST_PER_PRIMER_SQL = f"""WITH {VALID_EDGES_CTE}
SELECT * EXCLUDE (r) FROM (SELECT *, rank() OVER (PARTITION BY panel_id, target_a, direction_a, pair_rank_a
                                                  ORDER BY dg) AS r FROM valid_edges) WHERE r = 1"""

WORST_PER_SLOT_CTE = f"""{VALID_EDGES_CTE},
worst_per_slot AS (
  SELECT * EXCLUDE (r) FROM (SELECT *, rank() OVER (PARTITION BY panel_id, target_a, direction_a ORDER BY dg) AS r
                             FROM valid_edges) WHERE r = 1)"""

WORST_PER_SLOT_SQL = f"WITH {WORST_PER_SLOT_CTE} SELECT * FROM worst_per_slot"

_H = "CAST('0x' || substr(md5({}), 1, 8) AS BIGINT)"
_NAME_A = "concat_ws('|', target_a, direction_a, pair_rank_a)"
_NAME_B = "concat_ws('|', target_b, direction_b, pair_rank_b)"

SAMPLE_WORST_PER_SLOT_SQL = f"""WITH {WORST_PER_SLOT_CTE}
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY panel_id, target_a, direction_a
     ORDER BY {_H.format("concat_ws('|', '42', panel_id, 'sample', " + _NAME_A + ", " + _NAME_B + ")")},
              pair_rank_a, target_b, direction_b, pair_rank_b) AS r
  FROM worst_per_slot) WHERE r = 1"""

DROP_SIDE_SQL = f"""WITH {VALID_EDGES_CTE}
SELECT *, CASE WHEN pair_rank_a > pair_rank_b THEN 'a' WHEN pair_rank_b > pair_rank_a THEN 'b'
               WHEN {_H.format("concat_ws('|', '42', panel_id, 'coin', " + _NAME_A + ", " + _NAME_B + ")")} % 2 = 0 THEN 'a'
               ELSE 'b' END AS side
FROM valid_edges"""
