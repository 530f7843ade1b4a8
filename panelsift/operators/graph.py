"""Conflict graphs: connected clusters of primers that bind strongly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsift.functions.keys import KEY, PRIMER
from panelsift.operators.components import connected_components

STRONG_DG = -9


def _end(suffix: str) -> F.Column:
    return F.struct("panel_id", *[F.col(f"{c}_{suffix}").alias(c) for c in KEY])


def conflict_components(energies: DataFrame, threshold: float = STRONG_DG) -> DataFrame:
    """Primers linked by energies below ``threshold``, grouped into connected components."""
    strong = energies.filter(F.col("dg") < F.lit(threshold)).select(_end("a").alias("a"), _end("b").alias("b"))
    members = connected_components(strong)
    sizes = members.groupBy("component").agg(F.count("*").alias("comp_size"))
    return members.join(sizes, "component").select(
        *[F.col(f"node.{c}").alias(c) for c in PRIMER], *[F.col(f"component.{c}").alias(f"comp_{c}") for c in KEY], "comp_size"
    )
