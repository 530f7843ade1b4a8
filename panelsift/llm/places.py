"""Places of rows within groups of any size.

A window over a group puts the whole group into one task.  Here rows are sorted
into ranges first, so that a large group lies in many parts, and each part is
numbered on its own.  What lies in earlier parts is added from a table that has
at most two rows per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsift.llm.frames import join_null_safe, store


def deal_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[str], purpose: str = "ranges") -> DataFrame:
    """The rows, stored in ranges of ``group`` and ``order``, with the number of their range as ``part``."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *group, *order).withColumn("part", F.spark_partition_id())
    return store(dealt, purpose)


def place_rows(dealt: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 in the order given, and ``total``, the rows of the group.

    ``dealt`` comes from ``deal_ranges`` with the same group and order.  Nulls
    in ``group`` form a group of their own, nulls in ``order`` come first.
    """
    held = dealt.groupBy("part", *group).agg(F.count("*").alias("held"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spread = held.select(
        "part", *group, "held", F.sum("held").over(earlier).alias("before"), F.sum("held").over(whole).alias("in_all")
    ).where("in_all > held")
    here = Window.partitionBy("part", *group)
    placed = dealt.withColumns({"place": F.row_number().over(here.orderBy(*order)) - 1, "total": F.count("*").over(here)})
    return join_null_safe(placed, F.broadcast(spread.drop("held")), ["part", *group], "left").select(
        *dealt.columns,
        (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"),
        F.coalesce("in_all", "total").alias("total"),
    )


def running_before(
    placed: DataFrame, group: Sequence[str], order: str, sums: Sequence[str] = (), xors: Sequence[str] = ()
) -> DataFrame:
    """Replace each column of ``sums`` and ``xors`` by the sum or exclusive or of the group's earlier rows.

    ``placed`` comes from ``place_rows`` and still has its ``part``; ``order``
    gives distinct places.  The first row of a group gets 0.
    """
    merge = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(xors, F.bit_xor)}
    parts = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = Window.partitionBy("part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    held = placed.groupBy("part", *group).agg(*(m(c).alias(c) for c, m in merge.items()), F.lit(True).alias("spread"))
    before = held.select("part", *group, *(m(c).over(parts).alias(f"before_{c}") for c, m in merge.items()), F.max("spread").over(parts).alias("spread"))
    here = placed.withColumns({c: F.coalesce(m(c).over(rows), F.lit(0)) for c, m in merge.items()})
    joined = join_null_safe(here, F.broadcast(before.where("spread")), ["part", *group], "left")
    known = {c: F.coalesce(f"before_{c}", F.lit(0)) for c in merge}
    both = {c: F.col(c) + known[c] if c in sums else F.col(c).bitwiseXOR(known[c]) for c in merge}
    return joined.withColumns(both).select(*placed.columns)
