"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsift.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Each round links the neighbours of every node to the smallest of them, in
    turn those that are larger than the node and those that are not.  The
    graph becomes one star per component in a number of rounds that grows with
    the logarithm of the longest path.  Rows with a null end and loops are
    ignored.
    """
    ends = edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges = store(ends.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        centre = both.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("smallest"))
        larger = both.where("high > low").join(centre, "low").select(F.col("smallest").alias("low"), "high").where("low <> high").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        joined = larger.join(least, "high")
        smaller = joined.select(F.col("smallest").alias("low"), "high").unionByName(
            joined.select(F.col("smallest").alias("low"), F.col("low").alias("high"))
        )
        edges = store(smaller.where("low <> high").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
