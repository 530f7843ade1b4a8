"""Mix sources to target weights by pivotal rounding.

A source that should give ``f`` times its words needs ``f`` copies of every
document.  The whole part is taken as it is.  The fraction is rounded so that
the words stay balanced: two documents meet, one passes words to the other at
random until one of them is rounded to 0 or 1 copy, and the other meets the
next.  Groups of documents do this side by side; what is left of each group
meets again one level up, until one document per source remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsift.llm.frames import join_null_safe, whole_rows
from panelsift.llm.words import WORD_PATTERN
from panelsift.session import materialize

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents that meet in one group of the reduction tree, on average.
GROUP_ROWS = 64
#: The last meeting of a source is drawn so many times; the draw that ends nearest to the target counts.
LAST_DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: ``source, rows, source_size, target``.

    Targets share the words of all sources by weight.  A target stops at
    ``max_copies`` times its source's size and leaves the rest to the others.
    Sources are ordered by code point, null last.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit / weight.  ``level`` is the words per weight
    # that the sources from this one on get if all before it are at their limit.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    below_limit = F.col("level") * F.col("weight") <= F.col("limit")
    final = F.min_by("level", F.when(below_limit, F.col("limit") / F.col("weight"))).over(everything)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", max_copies * F.col("source_size"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("target", F.least(F.col("limit"), final * F.col("weight")).cast("double"))
        .select("source", "rows", "source_size", "target")
    )


def _meet(carry: Column, other: Column, seed: Column) -> Column:
    """One exchange: the struct still open, and the one that is settled at 0 or 1 more copy."""
    a, p, b, q = carry["size"], carry["share"], other["size"], other["share"]
    gain, loss = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
    draw = (F.pmod(F.xxhash64(carry["doc_id"], other["doc_id"], a, b, seed), F.lit(1 << 30)) + 0.5) / (1 << 30)

    def result(still: Column, share: Column, settled: Column, more: int) -> Column:
        return F.struct(
            F.struct(still["size"], still["doc_id"], share.alias("share")).alias("carry"),
            F.struct(settled["size"], settled["doc_id"], F.lit(more).alias("more")).alias("settled"),
        )

    return F.when(
        draw * (gain + loss) < loss,
        F.when(gain >= a * (1 - p), result(other, F.greatest(q - gain / b, F.lit(0.0)), carry, 1)).otherwise(
            result(carry, F.least(p + gain / a, F.lit(1.0)), other, 0)
        ),
    ).otherwise(
        F.when(loss >= a * p, result(other, F.least(q + loss / b, F.lit(1.0)), carry, 0)).otherwise(
            result(carry, F.greatest(p - loss / a, F.lit(0.0)), other, 1)
        )
    )


def _fold(members: Column, seed: Column) -> Column:
    """Let the members of one group meet in turn: ``carry``, the one left open, and the array ``settled``."""
    first = F.transform(F.slice(members, 1, 1), lambda m: F.struct(m["size"].alias("size"), m["doc_id"].alias("doc_id"), F.lit(0).alias("more")))
    start = F.struct(members[0].alias("carry"), F.slice(first, 1, 0).alias("settled"))

    def step(state: Column, other: Column) -> Column:
        met = F.array(_meet(state["carry"], other, seed))
        return F.transform(
            met, lambda m: F.struct(m["carry"].alias("carry"), F.array_append(state["settled"], m["settled"]).alias("settled"))
        )[0]

    return F.aggregate(F.slice(members, F.lit(2), F.size(members)), start, step)


def _words_off(carry: Column) -> Column:
    """Words by which a source misses its target if its last open document is rounded."""
    return carry["size"] * F.least(carry["share"], 1 - carry["share"])


def round_shares(shares: DataFrame, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Round ``share`` (0 to 1) of documents with a positive ``size``: ``source, doc_id, size, more``.

    ``more`` is 0 or 1.  Per source, the words of the documents with ``more``
    = 1 differ from the sum of ``size * share`` by at most half a document.  The same rows and seed give the same result.
    """
    settled, level = [], 0
    nodes = shares.select("source", "doc_id", F.col("size").cast("double").alias("size"), F.col("share").cast("double").alias("share"))
    while True:
        counts = nodes.groupBy("source").agg(F.count("*").alias("rows"))
        most = counts.agg(F.max("rows")).first()[0] or 0
        groups = F.ceil(F.col("rows") / group_rows)
        key = F.lit(0) if most <= group_rows else F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), groups)
        item = F.struct("size", "doc_id", "share")
        counted = join_null_safe(nodes, counts, "source").withColumn("key", key)
        members = F.reverse(F.sort_array(F.collect_list(item)))
        members = counted.groupBy("source", "key").agg(members.alias("members"))
        top = most <= group_rows
        folds = F.transform(F.sequence(F.lit(0), F.lit(LAST_DRAWS - 1 if top else 0)), lambda draw: _fold(F.col("members"), draw + 1000 * (seed + level)))
        nearest = F.array_min(F.transform(folds, lambda f: F.struct(_words_off(f["carry"]).alias("off"), f.alias("state"))))
        folded = materialize(members.select("source", nearest["state"].alias("state")))
        settled.append(folded.select("source", F.explode("state.settled").alias("s")).select("source", "s.doc_id", "s.size", "s.more"))
        nodes = folded.select("source", "state.carry.doc_id", "state.carry.size", "state.carry.share")
        level += 1
        if top:
            last = nodes.select("source", "doc_id", "size", (F.col("share") >= 0.5).cast("int").alias("more"))
            return reduce(DataFrame.unionByName, settled, last)


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Copies of each document that bring every source to its target.

    One row per row of ``documents``: ``doc_id, source, size, source_size,
    target, copies, taken``, where ``taken`` is ``copies * size``.  A document
    without words, or with a null text, has size 0 and no copies.  Null is a
    source of its own.
    """
    sizes = materialize(
        documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    )
    targets = materialize(source_targets(sizes, weights, max_copies))
    wanted = F.col("target") / F.col("source_size")
    shares = join_null_safe(sizes.where("size > 0"), targets, "source").withColumn("share", wanted - F.floor(wanted))
    empty = sizes.where("size = 0").select("source", "doc_id", F.lit(0.0).alias("size"), F.lit(0).alias("more"))
    copies = F.when(F.col("size") > 0, F.floor(wanted) + F.col("more")).otherwise(0).cast("int")
    return (
        join_null_safe(round_shares(shares, seed).unionByName(empty), targets, "source")
        .select("doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def repeat_documents(documents: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each row as often as ``copies`` says, with unchanged columns.

    Rows that share an id take the counts listed for this id in turn.
    """
    listed = copies.groupBy("doc_id").agg(F.sort_array(F.collect_list("copies"), asc=False).alias("counts"))
    in_turn = Window.partitionBy("doc_id").orderBy(F.lit(0))
    rows = whole_rows(documents, id_col).withColumn("place", F.row_number().over(in_turn))
    times = F.get("counts", F.col("place") - 1)
    taken = join_null_safe(rows, listed, "doc_id").where(times > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
