"""Exact Jaccard join of word-shingle sets through groups of similar documents.

Two sets that are similar enough differ in few shingles.  Deal the shingles of
both into more parts than that, and at least one part is the same in both.  The
hashes of such parts find every pair that can link, and passages that many
documents share do not mislead them.

Documents that share a part form groups of bounded size.  Each group stores the
union of its shingles and, per shingle, the members that have it.  A document
is held against the union first; only if enough of its shingles are there is the
group opened and the overlap with every member counted.  Groups that are known
to be connected with the document are left out, so a large group of near copies
costs no more than one comparison each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsift.llm.bit_filter import BitFilter
from panelsift.llm.frames import join_null_safe, store, whole_rows
from panelsift.llm.words import hash_words, mix
from panelsift.operators.components import connected_components

#: Words per shingle and least similarity in percent, unless the caller says otherwise.
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles that one group stores, about; a longer document is a group of its own.
GROUP_SHINGLES = 1 << 19
#: Documents held against a group in one task.
GROUP_QUERIES = 1024

#: Least ratio of the size classes; it is larger where similar sets may differ more in size.
_CLASS_RATIO = 1.5
#: From so many differing shingles on there are parts to spare, one for so many; so similar sets share several.
_MANY_DIFFERING = 8


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    if not len(words):
        return words
    windows = max(len(words) - size + 1, 1)
    shingles = np.full(windows, len(words) if len(words) < size else size, np.uint64)
    for i in range(min(size, len(words))):
        shingles = mix(shingles + words[i : i + windows])
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


@lru_cache
def _size_classes(percent: int) -> np.ndarray:
    """Upper ends of the size classes; in the first, only equal sets are similar enough."""
    ends = [(100 + percent - 1) // (2 * (100 - percent))] if percent < 100 else [1 << 40]
    while ends[-1] < 1 << 40:
        ends.append(math.ceil(ends[-1] * max(_CLASS_RATIO, 100 / percent)) + 1)
    return np.array(ends)


def _differing(total: int, percent: int) -> int:
    """Most shingles that only one of two similar sets has, if both have ``total`` shingles together."""
    return total * (100 - percent) // (100 + percent)


def _parts(scheme: int, percent: int) -> int:
    """Number of parts in a size class, more than similar sets of that class can differ in."""
    differing = _differing(2 * int(_size_classes(percent)[scheme]), percent)
    return differing + 1 + (2 + differing // _MANY_DIFFERING if differing >= _MANY_DIFFERING else 0)


def part_hashes(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of parts, and how many of them every different set of similarity ``percent`` or more has too.

    Each part that is not shared takes one of the few shingles in which two
    similar sets may differ.  Empty parts are left out unless they may be all
    that such sets have in common.
    """
    size, ends = len(shingles), _size_classes(percent)
    own = int(np.searchsorted(ends, size))
    found, sure = [np.zeros(0, np.uint64)], []
    for scheme in (own, own + 1):
        # A pair is found in the class of its larger set.
        if scheme == 0 or scheme > own and 100 * size <= percent * int(ends[own]):
            continue
        parts = _parts(scheme, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(shingles + np.uint64(1)), first)
        places = part[first]
        other = min(100 * size // percent, int(ends[scheme]))
        sure.append(max(1, len(first) - _differing(size + other, percent)))
        if len(first) <= _differing(size + other, percent):
            sums = np.concatenate([sums, np.zeros(parts - len(first), np.uint64)])
            places = np.concatenate([places, np.setdiff1d(np.arange(parts, dtype=np.uint64), places)])
        found.append(mix(sums + mix(places + np.uint64(scheme << 40))))
    return np.concatenate(found), min(sure, default=1)


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, sure, set_hash, parts`` per row; the set's hash is null for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, sure, parts = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64), np.ones(len(batch), np.int64), []
            for run in hash_words(batch.column(2), fold_case=True):
                for row, hashes in run.documents():
                    shingles = shingle_set(hashes, words)
                    sizes[row] = len(shingles)
                    sets[row] = mix(shingles).sum() if len(shingles) else 0
                    if len(shingles):
                        shingles, sure[row] = part_hashes(shingles, percent)
                    parts.append(shingles)
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(sizes),
                    pa.array(sure),
                    pa.array(sets.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=["doc_id", "text_hash", "n_shingles", "sure", "set_hash", "parts"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sketch, f"doc_id {kind}, text_hash long, n_shingles long, sure long, set_hash long, parts array<long>")


def _shared_parts(sketches: DataFrame, buckets: DataFrame) -> DataFrame:
    """``set_hash, n, sure, part, leader`` for the parts that different sets have in common.

    Most sets that share too few parts to be similar to any other are left out.
    """
    known = BitFilter(buckets, "part", marks=3)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(3)
            flat = parts.flatten().to_numpy(zero_copy_only=False)
            hit = known.may_hold(flat.view(np.uint64))
            row = np.repeat(np.arange(len(batch)), parts.value_lengths().to_numpy(zero_copy_only=False))
            enough = np.bincount(row[hit], minlength=len(batch)) >= batch.column(2).to_numpy()
            hit &= enough[row]
            row = pa.array(row[hit])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(row) for i in range(3)), pa.array(flat[hit])], names=["set_hash", "n", "sure", "part"]
            )

    rows = sketches.where("set_hash IS NOT NULL").select("set_hash", F.col("n_shingles").alias("n"), "sure", "parts")
    rows = rows.mapInArrow(keep, "set_hash long, n long, sure long, part long")
    return rows.distinct().join(buckets, "part")


def _stored_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_hash, n, shingles`` of the documents listed in ``wanted(doc_id, text_hash, set_hash)``; shingles as 32-bit hashes."""
    listed = BitFilter(wanted.select(F.xxhash64("doc_id", "text_hash").alias("key")), "key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = listed.may_hold(batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64))
            batch = batch.filter(pa.array(hit))
            sizes, packed = [], []
            for run in hash_words(batch.column(3), fold_case=True):
                for _, hashes in run.documents():
                    shingles = shingle_set(hashes, words)
                    sizes.append(len(shingles))
                    packed.append((shingles >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "text_hash", "n", "shingles"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text_hash", F.xxhash64("doc_id", "text_hash").alias("key"), "text")
    sets = rows.mapInArrow(read, f"doc_id {kind}, text_hash long, n long, shingles binary")
    found = join_null_safe(sets.where("n > 0"), wanted, ["doc_id", "text_hash"]).select("set_hash", "n", "shingles")
    return found.dropDuplicates(["set_hash"])  # rows may be repeated


def _linked(common: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (n + m - common)


def _direct_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(n: pd.Series, a: pd.Series, m: pd.Series, b: pd.Series) -> pd.Series:
        common = [len(np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"))) for x, y in zip(a, b)]
        return pd.Series(_linked(np.array(common, np.int64), n.to_numpy(), m.to_numpy(), percent))

    left = sets.select(F.col("set_hash").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("set_hash").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    sizes = sets.select("set_hash", "n")
    near = (
        pairs.join(sizes.withColumnRenamed("set_hash", "a"), "a")
        .join(sizes.withColumnsRenamed({"set_hash": "b", "n": "m"}), "b")
        .where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
        .select("a", "b")
    )
    return near.join(left, "a").join(right, "b").where(similar("n_a", "s_a", "n_b", "s_b")).select("a", "b")


def _root(parents: dict[int, int], component: int) -> int:
    """The component that ``component`` was joined to, directly or through others."""
    while parents.setdefault(component, component) != component:
        parents[component] = component = parents[parents[component]]
    return component


def _open_groups(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between queries and members that meet in the same ``(group_id, turn)``.

    Links that join components which other links there have joined already are
    left out, so their number stays below that of the components.
    """

    def compare(group: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        joined: dict[int, int] = {}
        if len(group) and len(asking):
            shingles = np.concatenate([np.frombuffer(x, "<u4") for x in group["shingles"]])
            owner = np.repeat(np.arange(len(group)), [len(x) // 4 for x in group["shingles"]])
            order = np.argsort(shingles, kind="stable")
            owner = owner[order]
            union, first = np.unique(shingles[order], return_index=True)
            first = np.append(first, len(shingles))
            sizes, component = group["n"].to_numpy(), group["component"].to_numpy()
            names = group["set_hash"].to_numpy()
            least = int(sizes.min())
            for name, n, own, packed in zip(asking["set_hash"], asking["n"], asking["component"], asking["shingles"]):
                query = np.frombuffer(packed, "<u4")
                place = np.minimum(np.searchsorted(union, query), len(union) - 1)
                place = place[union[place] == query]
                if (100 + percent) * len(place) < percent * (n + max(least, -(-percent * n // 100))):
                    continue
                runs = first[place + 1] - first[place]
                at = np.arange(runs.sum()) + np.repeat(first[place] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
                common = np.bincount(owner[at], minlength=len(group))
                hit = np.flatnonzero(_linked(common, n, sizes, percent) & (component != own))
                for i in hit[np.unique(component[hit], return_index=True)[1]]:
                    ours, theirs = _root(joined, own), _root(joined, component[i])
                    if ours != theirs:
                        joined[theirs] = ours
                        links.append((name, names[i]))
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    keys = ["group_id", "turn"]
    queries = queries.select(*(F.col(name).alias(name) for name in queries.columns))  # columns of its own, as both sides read the same tables
    return members.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(compare, "a long, b long")


def _groups(families: DataFrame) -> DataFrame:
    """Add ``group_id`` to ``set_hash, n, family, component``.

    The members of a group belong to one family and have similar sizes; large
    components get groups of their own.
    """
    families = families.withColumn("band", F.floor(F.log("n") * 10))
    volume = families.groupBy("family", "band", "component").agg(F.sum("n").alias("volume"))
    large = F.col("volume") >= GROUP_SHINGLES
    rest = volume.where(~large).groupBy("family", "band").agg(F.sum("volume").alias("rest"))
    split = F.when(large, F.pmod(F.xxhash64("set_hash"), F.ceil(F.col("volume") / GROUP_SHINGLES))).otherwise(
        F.pmod(F.xxhash64("component"), F.ceil(F.col("rest") / GROUP_SHINGLES))
    )
    return (
        families.join(volume, ["family", "band", "component"])
        .join(rest, ["family", "band"], "left")
        .withColumn("group_id", F.xxhash64("family", "band", F.when(large, F.col("component")), split))
        .drop("volume", "rest", "band")
    )


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col).cast("string"))


def _components(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, first`` per row.

    ``first`` has the ``doc_id`` and ``text_hash`` that stand for the row's
    component, those with the smallest id; it is null if the row is alone.
    Ids may be null or repeated, so only both together name a document.
    """
    text = F.col(f"`{text_col}`").cast("string").alias("text")
    documents = documents.select(F.col(f"`{id_col}`").alias("doc_id"), _text_hash(f"`{text_col}`").alias("text_hash"), text)
    sketches = store(_sketches(documents, shingle_words, percent), "sketches")

    parts = sketches.select("set_hash", F.explode("parts").alias("part"))
    buckets = parts.groupBy("part").agg(F.min("set_hash").alias("leader"), F.max("set_hash").alias("last"))
    buckets = store(buckets.where("leader < last").select("part", "leader"), "buckets")
    shared = store(_shared_parts(sketches, buckets), "shared-parts")
    families = shared.groupBy("set_hash", "n", "sure").agg(F.min("leader").alias("family"), F.count("*").alias("parts"))
    families = store(families.where("parts >= sure").drop("parts"), "families")
    wanted = sketches.join(families, "set_hash").groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
    wanted = wanted.select("set_hash", "one.*")
    sets = store(_stored_sets(documents, store(wanted, "listed-sets"), shingle_words), "shingle-sets")

    stars = shared.where("set_hash <> leader").groupBy(F.col("leader").alias("a"), F.col("set_hash").alias("b"), "sure")
    stars = stars.agg(F.count("*").alias("parts")).where("parts >= sure").select("a", "b")
    links = store(_direct_links(stars, sets, percent), "direct-links")
    joined = connected_components(links).withColumnRenamed("node", "set_hash")
    known = families.join(joined, "set_hash", "left").withColumn("component", F.coalesce("component", "set_hash"))
    known = store(known, "known-components")

    groups = store(_groups(known), "groups")
    placed = shared.select("part", "set_hash").join(groups, "set_hash")
    unsettled = placed.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    meeting = placed.join(unsettled.select("part"), "part")
    asked = meeting.select("part", F.col("group_id").alias("asked")).distinct()
    asking = meeting.select("part", "set_hash", "component", "n", "sure").join(asked, "part").groupBy("set_hash", "component", "n", "sure", "asked")
    asking = asking.agg(F.count("*").alias("parts")).where("parts >= sure").drop("sure", "parts")
    contents = groups.groupBy(F.col("group_id").alias("asked")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    queries = (
        asking.join(contents, "asked")
        .where("low <> component OR high <> component")
        .where((100 * F.col("most") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least")))
        .select("set_hash", "component", F.col("asked").alias("group_id"))
    )
    queries = store(queries, "queries")
    turns = queries.groupBy("group_id").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("turns"))
    queries = queries.join(turns, "group_id").withColumn("turn", F.pmod(F.xxhash64("set_hash"), F.col("turns")))
    members = groups.join(turns, "group_id").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    columns = ["group_id", "turn", "set_hash", "component", "n", "shingles"]
    more = _open_groups(
        members.drop("n").join(sets, "set_hash").select(*columns), queries.join(sets, "set_hash").select(*columns), percent
    )
    reached = connected_components(more.unionByName(joined.select(F.col("set_hash").alias("a"), F.col("component").alias("b"))))

    rows = sketches.select("doc_id", "text_hash", "n_shingles", "set_hash").join(reached.withColumnRenamed("node", "set_hash"), "set_hash", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_hash"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(smallest.alias("first"), F.count("*").alias("rows"))
    return rows.join(smallest.where("rows > 1").drop("rows"), "component", "left").select("doc_id", "text_hash", "n_shingles", "first")


def link_similar(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Components of similar documents: ``doc_id, n_shingles, component_id``, a row per row.

    A-Z count as a-z.  Two documents link if their distinct shingles have a
    Jaccard similarity of at least ``percent``.  ``component_id`` is the
    smallest id that links reach, the row's own included.  A text without
    words, or null, has no shingle and links with nothing.
    """
    rows = _components(documents, id_col, text_col, shingle_words, percent)
    return rows.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_similar(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """The rows, with unchanged columns, without those similar to a row that stays.

    Of each component the text with the smallest id stays, in all rows that
    repeat this id and text.
    """
    rows = _components(documents, id_col, text_col, shingle_words, percent).where("first IS NOT NULL")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    dropped = rows.where(~stays).select("doc_id", "text_hash").distinct()
    whole = whole_rows(documents, id_col).withColumn("text_hash", _text_hash(f"row.`{text_col}`"))
    return join_null_safe(whole, dropped, ["doc_id", "text_hash"], "left_anti").select("row.*")
