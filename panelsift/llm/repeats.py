"""Remove passages that repeat an earlier document.

Every text is cut into blocks that do not overlap, half as long as the shortest
passage that counts.  So each repeated passage holds a whole block of the other
document.  All blocks are indexed, and every run of words of that length in any
document is looked up in the index.  Around the blocks that are really found
again, on both sides, runs of the full length are compared exactly; what they
cover is the longest exact repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsift.llm.bit_filter import BitFilter
from panelsift.llm.frames import join_null_safe, store
from panelsift.llm.words import hash_words, mix, window_hashes
from panelsift.session import materialize

#: Words of the shortest passage that is removed.
PASSAGE_WORDS = 50
#: The block index is a bitmap of 2 ** 28 bits, 32 MB, whatever the corpus holds.
INDEX_LOG2_BITS = 28


def _text_hash(words: np.ndarray) -> int:
    """Signed 64-bit hash of a whole word sequence."""
    return int(mix(window_hashes(words, len(words)) + np.uint64(len(words))).view(np.int64)[0]) if len(words) else 0


def _outlines(documents: DataFrame, block: int) -> DataFrame:
    """``doc_id, n_words, text_hash, blocks`` of every row."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, texts, blocks = [], [], []
            for run in hash_words(batch.column(1)):
                for _, words in run.documents():
                    sizes.append(len(words))
                    texts.append(_text_hash(words))
                    blocks.append(window_hashes(words, block)[::block].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(texts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *blocks]))),
                ],
                names=["doc_id", "n_words", "text_hash", "blocks"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(outline, f"doc_id {kind}, n_words long, text_hash long, blocks array<long>")


def _rows_left(outlines: DataFrame, copies: DataFrame) -> tuple[BitFilter, BitFilter]:
    """Filters on row keys: a row is a later copy if the first holds it and the second does not."""
    later = BitFilter(copies, "key")

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(later.may_hold(batch.column(0).to_numpy(zero_copy_only=False))))

    others = outlines.select("key").join(copies.select("key").distinct(), "key", "left_anti")
    return later, BitFilter(others.mapInArrow(mistaken, "key long"), "key")


def shared_blocks(blocks: DataFrame, met: DataFrame) -> DataFrame:
    """The blocks that two texts have, or that are among the runs of words ``met`` elsewhere.

    In a large corpus the bitmap of all blocks fills up and lets many runs pass
    that match none.  They end here, as single hashes, before any passage is
    written for them.
    """
    known = blocks.groupBy("block").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    return known.join(met.distinct().withColumn("met", F.lit(True)), "block", "left").where("met OR low < high").select("block")


def find_repeats(documents: DataFrame, outlines: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Places where a passage starts that a document with a smaller id also has: ``doc_id, text_hash, starts``.

    Later copies of a whole text are left out, as all of their words repeat.
    ``documents`` has ``doc_id`` and ``text``, ``outlines`` is the stored
    result for them.
    """
    block = passage // 2
    copies = outlines.where("is_copy").select("key")
    later, not_later = _rows_left(outlines, copies)
    blocks = outlines.where("NOT is_copy").select("text_hash", F.explode("blocks").alias("block"))
    index = BitFilter(blocks, "block", INDEX_LOG2_BITS, marks=3)
    keyed = documents.select("doc_id", F.xxhash64("doc_id").alias("id_hash"), "text")

    def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        ids = batch.column(1).to_numpy(zero_copy_only=False)
        for run in hash_words(batch.column(2)):
            kept = [(row, words) for row, words in run.documents() if len(words) >= passage]
            hashes = np.array([_text_hash(words) for _, words in kept], np.int64)
            keys = row_keys(ids[[row for row, _ in kept]], hashes) if kept else hashes
            skip = later.may_hold(keys) & ~not_later.may_hold(keys)
            yield from ((row, int(h), words) for (row, words), h, gone in zip(kept, hashes, skip) if not gone)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.zeros(0, np.uint64)]
            for _, _, words in texts(batch):
                windows = window_hashes(words, block)
                free = np.arange(len(windows)) % block != 0
                hits.append(windows[free & index.may_hold(windows)])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(hits)).view(np.int64))], names=["block"])

    shared = BitFilter(shared_blocks(blocks, keyed.mapInArrow(probe, "block long")), "block", INDEX_LOG2_BITS, marks=3)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, starts, passages = [], [], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for row, text_hash, words in texts(batch):
                hit = shared.may_hold(window_hashes(words, block))
                before = np.concatenate([[0], np.cumsum(hit)])
                around = np.flatnonzero(before[passage - block + 1 :] > before[: -(passage - block + 1)])
                if len(around):
                    rows.append(np.full(len(around), row))
                    hashes.append(np.full(len(around), text_hash))
                    starts.append(around.astype(np.int32))
                    passages.append(window_hashes(words, passage)[around])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *hashes])),
                    pa.array(np.concatenate(starts)),
                    pa.array(np.concatenate(passages).view(np.int64)),
                ],
                names=["doc_id", "text_hash", "start", "passage"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = store(keyed.mapInArrow(extend, f"doc_id {kind}, text_hash long, start int, passage long"), "passages")
    first = found.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    repeated = found.join(first, "passage").where("first_id < doc_id")
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("starts"))


def row_keys(id_hashes: np.ndarray, text_hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for an id and a text."""
    return mix(id_hashes.view(np.uint64) + mix(text_hashes.view(np.uint64))).view(np.int64)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE_WORDS) -> DataFrame:
    """Texts without the passages of ``passage`` words that a smaller id has too.

    One row per row of ``documents``: ``doc_id, n_words, n_removed, text``, the
    words that stay joined by single spaces.  Passages are judged on the texts
    as given.  A null text has no words.  Rows with a null id neither lose
    words nor take them from others; of rows with one id, none is earlier.
    """
    documents = documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    outlines = store(_outlines(documents, passage // 2), "outlines")
    first = outlines.where(F.col("n_words") >= passage).groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    outlines = outlines.join(first.where("first_id < last_id"), "text_hash", "left")
    outlines = _with_keys(outlines.withColumn("is_copy", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))))
    repeats = materialize(find_repeats(documents, outlines, passage))
    copies = outlines.where("is_copy").select("doc_id", "text_hash").distinct()
    changes = materialize(
        join_null_safe(repeats, copies, ["doc_id", "text_hash"], "left_anti").unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>")))
    )
    changed = BitFilter(changes.select(F.xxhash64("doc_id").alias("key")), "key")

    def split(wanted: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hit = changed.may_hold(batch.column(1).to_numpy(zero_copy_only=False))
                batch = batch.filter(pa.array(hit == wanted))
                hashes = [_text_hash(words) for run in hash_words(batch.column(2)) for _, words in run.documents()] if wanted else [0] * len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(hashes, pa.int64()), batch.column(2)], names=["doc_id", "text_hash", "text"]
                )

        return choose

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, whole, starts in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if whole.as_py():
                    gone[0] = 1
                elif starts.is_valid:
                    places = starts.values.to_numpy(zero_copy_only=False)
                    np.add.at(gone, places, 1)
                    np.subtract.at(gone, places + passage, 1)
                stay = np.cumsum(gone)[:-1] == 0
                totals.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                texts.append(b" ".join([w for w, s in zip(words, stay) if s] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
    same, other = (keyed.mapInArrow(split(side), f"doc_id {kind}, text_hash long, text string") for side in (False, True))
    nothing = F.lit(None).cast("array<int>").alias("starts")
    other = join_null_safe(other, changes.withColumn("listed", F.lit(True)), ["doc_id", "text_hash"], "left")
    whole = F.coalesce(F.col("listed") & F.col("starts").isNull(), F.lit(False)).alias("whole")
    rows = same.select("doc_id", "text", F.lit(False).alias("whole"), nothing).unionByName(other.select("doc_id", "text", whole, "starts"))
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def _with_keys(outlines: DataFrame) -> DataFrame:
    """Add ``key``, the hash of id and text that ``row_keys`` gives."""

    @F.pandas_udf("long")
    def key(ids: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series(row_keys(ids.to_numpy(np.int64), texts.to_numpy(np.int64)))

    return outlines.withColumn("key", key(F.xxhash64("doc_id"), F.col("text_hash")))
