"""Exact top-k inner products of many queries against all vectors.

Vectors are sorted by length and cut into blocks.  The longest ones, a bounded
head, give each query a score that its results must reach.  After a rotation
that puts most of a vector's length into its first components, the product of
these plus the lengths of the rest bounds every score from above
(Cauchy-Schwarz), so that few pairs need the full product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelsift.session import materialize, scratch_path

#: Longest vectors that give the first bound and the rotation.
HEAD_ROWS = 4096
#: Vectors in a block of candidates, and in a block of queries.
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
#: Blocks of queries that every task holds at a time; the stored vectors stay where they are.
QUERY_BLOCKS = 16
#: Rotated components that are multiplied first.
FIRST_COMPONENTS = 16


def _matrix(packed: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(packed, np.float64).reshape(-1, dimensions)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _blocks(vectors: DataFrame, rows: int, dimensions: int) -> DataFrame:
    """Pack vectors, longest first, into rows of at most ``rows``: ``ids, vectors, longest``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                matrix = np.zeros((len(part), dimensions))
                lengths = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                matrix[np.arange(dimensions) < lengths[:, None]] = part.column(1).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), pa.array([matrix.tobytes()]), pa.array([float(np.linalg.norm(matrix, axis=1).max())])],
                    names=["ids", "vectors", "longest"],
                )

    ordered = vectors.repartitionByRange(F.col("norm").desc(), "vec_id").sortWithinPartitions(F.col("norm").desc(), "vec_id")
    packed = ordered.select("vec_id", "vector").mapInArrow(pack, "ids binary, vectors binary, longest double")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()))


class _Queries:
    """A block of queries with the best products that one task has found for them so far."""

    def __init__(self, row: Row, rotation: np.ndarray, dimensions: int) -> None:
        self.ids, self.floor, self.needed = np.frombuffer(row.own, np.int64), np.frombuffer(row.floor, np.float64), row.needed
        self.vectors = _matrix(row.asked, dimensions)
        turned = self.vectors @ rotation
        self.first, self.rest = turned[:, :FIRST_COMPONENTS], np.linalg.norm(turned[:, FIRST_COMPONENTS:], axis=1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)


def _comparison(given: Broadcast, shared: Broadcast, k: int, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that compares a task's blocks of vectors with all given queries and returns the task's ``k`` best of each."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, rotation = given.value, shared.value[2]
        floors = [queries.floor.copy() for queries in asked]
        best = [[(np.empty(0, np.int64), np.empty(0))] * len(queries.ids) for queries in asked]
        for batch in batches:
            for ids, packed, longest in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids, rows = np.frombuffer(ids, np.int64), _matrix(packed, dimensions)
                turned, lengths = rows @ rotation, np.linalg.norm(rows, axis=1)
                first, rest = turned[:, :FIRST_COMPONENTS].T, np.linalg.norm(turned[:, FIRST_COMPONENTS:], axis=1)
                for queries, floor, own in zip(asked, floors, best):
                    if longest * (1 + 1e-9) < queries.needed:
                        continue
                    bound = queries.first @ first + queries.rest[:, None] * rest + 1e-9 * (1 + queries.lengths[:, None] * lengths)
                    for i in np.flatnonzero((bound >= floor[:, None]).any(axis=1)):
                        near = np.flatnonzero((bound[i] >= floor[i]) & (ids != queries.ids[i]))
                        found = np.concatenate([own[i][0], ids[near]]), np.concatenate([own[i][1], rows[near] @ queries.vectors[i]])
                        kept = _best(*found, k)
                        own[i] = found[0][kept], found[1][kept]
                        if len(kept) == k:  # later vectors of this task must reach the last of these
                            floor[i] = max(floor[i], own[i][1][-1])
        for queries, own in zip(asked, best):
            counts = [len(ids) for ids, _ in own]
            columns = np.repeat(queries.ids, counts), np.concatenate([ids for ids, _ in own]), np.concatenate([scores for _, scores in own]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["query_id", "vec_id", "score"])

    return compare


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; products must stay below 2 ** 53 to be exact.  A query does not
    meet rows with its own id.  Ties go to the smaller id.  Shorter vectors
    count as filled up with zeros.  Rows with a null id, a null vector or a
    component that is null or not finite take no part.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(sound).withColumn("norm", norm)

    vectors, queries = materialize(clean(vectors)), materialize(clean(queries))
    dimensions = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    head = vectors.orderBy(F.col("norm").desc(), "vec_id").limit(HEAD_ROWS).collect()
    head_ids = np.array([row.vec_id for row in head], np.int64)
    longest = np.zeros((len(head), dimensions))
    for row, values in zip(longest, head):
        row[: len(values.vector)] = values.vector
    rotation = np.linalg.svd(longest, full_matrices=True)[2].T if len(head) and dimensions > 1 else np.eye(dimensions)
    shared = spark.sparkContext.broadcast((head_ids, longest, rotation))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, _ = shared.value
        for batch in batches:
            for own, packed, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own, matrix = np.frombuffer(own, np.int64), _matrix(packed, dimensions)
                scores = np.where(ids == own[:, None], -np.inf, matrix @ rows.T)
                scores = np.concatenate([np.full((len(own), k), -np.inf), scores], axis=1)
                floor = np.partition(scores, -k, axis=1)[:, -k]
                # A candidate must be this long at least to reach the floor of some query of the block.
                with np.errstate(divide="ignore", invalid="ignore"):
                    needed = np.where(floor > 0, floor / np.linalg.norm(matrix, axis=1), 0.0).min()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.tobytes()]), pa.array([packed]), pa.array([block]), pa.array([floor.tobytes()]), pa.array([float(needed)])],
                    names=["own", "asked", "turn", "floor", "needed"],
                )

    asked = _blocks(queries, QUERY_ROWS, dimensions).select("ids", "vectors", "block")
    numbers = asked.select("block", (F.row_number().over(Window.orderBy("block")) - 1).cast("long").alias("turn"))  # one small row per block
    asked = asked.join(F.broadcast(numbers), "block").select("ids", "vectors", "turn")
    asked = materialize(asked.mapInArrow(floors, "own binary, asked binary, turn long, floor binary, needed double"))
    stored = _blocks(vectors, BLOCK_ROWS, dimensions)
    found = scratch_path(spark, "products")
    schema = "query_id long, vec_id long, score long"

    def top(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return rows.select("query_id", "vec_id", "score", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)

    for first in range(0, max(asked.count(), 1), QUERY_BLOCKS):
        chunk = asked.where(F.col("turn").between(first, first + QUERY_BLOCKS - 1)).collect()
        given = spark.sparkContext.broadcast([_Queries(row, rotation, dimensions) for row in chunk])
        near = stored.where(F.col("longest") * (1 + 1e-9) >= min((row.needed for row in chunk), default=0.0))
        scored = near.select("ids", "vectors", "longest").mapInArrow(_comparison(given, shared, k, dimensions), schema)
        top(scored).write.parquet(f"{found}/first={first}")
        given.destroy()
    # Once more over all chunks, as rows of several chunks may share a query's id.
    return top(spark.read.schema(schema).parquet(found)).select("query_id", "rank", "vec_id", "score")
