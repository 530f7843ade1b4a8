"""Merkle trees over the rows of a data set, with an inclusion proof for every row.

Each group of rows has a tree of its own, and the roots of these trees have one
above them.  Nodes are labelled by level and place.  A sweep forward in label
order lets every node send its digest to its parent through a priority queue; a
sweep backward hands each node the part of the proof that lies above it.  Within
a task the queue holds a run of at most ``RUN`` nodes; between runs Spark's
sorted shuffle is the queue, so trees of any size need few passes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsift.llm.frames import store
from panelsift.llm.places import deal_ranges, place_rows

#: Children of a node.
FANOUT = 16
#: Levels that a task climbs before digests go through the next shuffle.
RUN_LEVELS = 3
#: Nodes of one level that a task holds at once.
RUN = FANOUT**RUN_LEVELS


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in order, each as ``<UTF-8 bytes>:<value>``, or ``-`` if null."""
    texts = [(F.col(f"`{v}`") if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(nodes: int) -> int:
    """Levels between ``nodes`` nodes and the one that is above them all."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def sweep_up(digests: Iterable[str], levels: int) -> list[list[str]]:
    """Digests of a run of nodes and of the ``levels`` levels above, lowest first.

    The run starts at a multiple of ``RUN``, so its places can count from 0.
    """
    swept: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    children: list[str] = []
    while queue:
        level, place, digest = heapq.heappop(queue)
        swept[level].append(digest)
        if level < levels:
            children.append(digest)
            if len(children) == FANOUT or not queue or queue[0][0] > level:
                heapq.heappush(queue, (level + 1, place // FANOUT, _digest("".join(children))))
                children = []
    return swept


def sweep_down(swept: list[list[str]], above: tuple[str, ...]) -> list[tuple[str, ...]]:
    """What proves each node of the run, given what proves its top.

    A proof is a flat row of texts: for every level the digests before the node
    and those after it, from the node's own level up.
    """
    proofs = [above]
    for siblings in reversed(swept[:-1]):
        proofs = [
            ("".join(siblings[first:place]), "".join(siblings[place + 1 : first + FANOUT]), *proofs[first // FANOUT])
            for first in range(0, len(siblings), FANOUT)
            for place in range(first, min(first + FANOUT, len(siblings)))
        ]
    return proofs


def fold(digest: str, proof: tuple[str, ...]) -> str:
    """The root that a digest and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        digest = _digest(before + digest + after)
    return digest


_NODE = [("tree", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string())]
_PROOF = [("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("root", pa.string()), ("proof", pa.list_(pa.string()))]
_CHECKED = [(name, pa.string()) for name in ("id", "leaf", "subroot", "root", "proof_sha256", "folded_root")]


def _ddl(fields: list[tuple[str, pa.DataType]]) -> str:
    kinds = {pa.string(): "string", pa.int64(): "long", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{name} {kinds[kind]}" for name, kind in fields)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], fields: list[tuple[str, pa.DataType]], size: int = 512) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(held, pa.schema(fields))


def _climb(nodes: DataFrame) -> DataFrame:
    """What remains of every run of ``nodes`` after up to ``RUN_LEVELS`` levels."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (tree, run, total), group in groupby(_rows(batches), itemgetter("tree", "run", "total")):
            (top,) = sweep_up((row["digest"] for row in group), min(RUN_LEVELS, height(total)))[-1]
            yield {"tree": tree, "place": run, "total": -(-total // RUN), "digest": top}

    runs = nodes.select("tree", F.expr(f"place div {RUN}").alias("run"), "place", "total", "digest")
    runs = runs.repartition("tree", "run").sortWithinPartitions("tree", "run", "place")
    return runs.mapInArrow(lambda batches: _batches(tops(batches), _NODE), _ddl(_NODE))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, a table per shuffle on the way up; the last has one row per tree."""
    tables = [leaves, store(_climb(leaves), "merkle-nodes")]
    while (tables[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tables.append(store(_climb(tables[-1]), "merkle-nodes"))
    return tables


def _descend(nodes: DataFrame, above: DataFrame, finish: Callable[[dict, tuple[str, ...], dict], dict], fields: list) -> DataFrame:
    """Hand the proofs of the nodes above down to ``nodes``; ``finish`` makes the result of a node, its proof and what came down."""
    messages = above.withColumnRenamed("place", "run")
    runs = nodes.withColumn("run", F.expr(f"place div {RUN}")).unionByName(messages, allowMissingColumns=True)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, group in groupby(_rows(batches), itemgetter("tree", "run")):
            message, *run = group
            swept = sweep_up((row["digest"] for row in run), min(RUN_LEVELS, height(run[0]["total"])))
            for row, proof in zip(run, sweep_down(swept, tuple(message["proof"]))):
                yield finish(row, proof, message)

    runs = runs.repartition("tree", "run").sortWithinPartitions("tree", "run", F.col("place").asc_nulls_first())
    return runs.mapInArrow(lambda batches: _batches(results(batches), fields), _ddl(fields))


def _pass_on(row: dict, proof: tuple[str, ...], above: dict) -> dict:
    return {"tree": row["tree"], "place": row["place"], "subroot": above["subroot"], "root": above["root"], "proof": proof}


def _start_below(row: dict, proof: tuple[str, ...], above: dict) -> dict:
    """A leaf of the upper tree is the root of a tree below."""
    return {"tree": row["below"], "place": 0, "subroot": row["digest"], "root": above["root"], "proof": proof}


def _check(row: dict, proof: tuple[str, ...], above: dict) -> dict:
    return {
        "id": row["id"],
        "leaf": row["digest"],
        "subroot": above["subroot"],
        "root": above["root"],
        "proof_sha256": _digest("".join(proof)),
        "folded_root": fold(row["claimed"], proof),
        "proof": proof,
    }


def _hand_down(tables: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Proofs of the nodes one table above the leaves, given those of the roots."""
    for nodes in reversed(tables[1:-1]):
        proofs = store(_descend(nodes, proofs, _pass_on, _PROOF), "merkle-proofs")
    return proofs


def prove_rows(
    rows: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "source",
    leaf_col: str = "leaf",
    claimed_col: str | None = None,
    proofs: bool = False,
) -> DataFrame:
    """The manifest: for every row its place in the data set's digest and whether it still leads there.

    ``leaf_col`` holds each row's digest, such as ``leaf_digest`` gives.  Rows
    of one group, nulls being a group, form a tree in the order of their ids
    (nulls first; rows that repeat an id follow their digests).  Up to
    ``FANOUT`` consecutive nodes become one, level by level, until one is left.
    The roots of these trees, by group (null first, then by UTF-8 bytes), form
    the upper tree.

    Result: ``doc_id``, ``leaf``, ``subroot`` of the group, ``root`` of all;
    ``proof_sha256``, the digest of the siblings on the way to the root;
    ``folded_root``, to which ``claimed_col`` leads with these siblings (by
    default ``leaf_col`` itself), and ``verified`` if that is the root.
    ``proofs`` adds the siblings: for every level those before and those after
    the node.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    claimed = F.col(f"`{claimed_col or leaf_col}`").alias("claimed")
    leaves = store(rows.select(F.col(f"`{id_col}`").alias("id"), tree.alias("tree"), F.col(f"`{leaf_col}`").alias("digest"), claimed), "leaves")
    order = ["id", "digest", "claimed"]
    placed = place_rows(deal_ranges(leaves, ["tree"], order), ["tree"], order).withColumn("id", F.col("id").cast("string"))
    lower = _grow(placed.drop("part"))

    subroots = lower[-1].select("tree", "digest")
    tops = place_rows(deal_ranges(subroots, [], ["tree"]), [], ["tree"])
    upper = _grow(tops.select(F.lit("").alias("tree"), "place", "total", "digest", F.col("tree").alias("below")))
    whole = upper[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    whole = whole.withColumn("proof", F.array().cast("array<string>"))

    roots = store(_descend(upper[0], _hand_down(upper, whole), _start_below, _PROOF), "merkle-proofs")
    fields = _CHECKED + [("proof", pa.list_(pa.string()))] * proofs
    checked = _descend(lower[0], _hand_down(lower, roots), _check, fields)
    id_type = rows.schema[id_col].dataType
    return checked.select(
        F.col("id").cast(id_type).alias("doc_id"),
        *checked.columns[1:],
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
