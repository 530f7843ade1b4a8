"""Best-fit packing of documents into sequences of one fixed length.

Documents become token ids followed by a separator; only longer ones are cut.
Which pieces share a sequence is decided on the number of pieces of each
length, a table no longer than the sequence, and then dealt out to the pieces
by their rank among those of equal length.  So the packing is global, while no
task holds more than its share of the pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelsift.llm.frames import store
from panelsift.llm.words import WORD_PATTERN

CAPACITY = 2048
#: Id that ends every document.
SEPARATOR_ID = 0
#: Words whose ids one Python worker keeps at hand.
CACHED_WORDS = 400_000
#: Pieces that one task ranks at a time.
RANKED_ROWS = 200_000

_WORDS = re.compile(WORD_PATTERN)
#: A word of letters whose lower case and composed form are plain, with signs around it.
_PLAIN = re.compile(r"([!-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of texts whose tokens never span white space, remembered per word.

    For tokenizers that split at white space, ignore its amount and lower-case
    letters.  Ids are kept as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if part.isascii() and part.isalpha():
                ids = np.array([t.id for t in self._tokenizer.model.tokenize(part)], "<u4").tobytes()
            else:
                ids = self._encode(part)
            if len(self._parts) < CACHED_WORDS:
                self._parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and "'" not in word and "<|" not in word:
            ids = b"".join([self._part(part) for part in (plain[1], plain[2].lower(), plain[3]) if part])
        else:
            ids = self._encode(word)
        if len(self._words) < CACHED_WORDS:
            self._words[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        known = self._words
        return b"".join([known.get(word) or self._word(word) for word in _WORDS.findall(text)])


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A null text counts as empty and gives one piece that is only the separator.
    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers.
    Repeated rows give their pieces again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load_tokenizer(tokenizer_path), np.array([SEPARATOR_ID], "<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    ids = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Deal pieces, given as a count per length, to sequences.

    Pieces longer than a third of the capacity go first, at most two to a
    sequence: the longest takes the longest partner that fits.  Shorter ones,
    longest first, go to the tightest gap that holds them.

    Each row deals a run of pieces of one length: the piece with rank ``r``
    among those of ``length`` and ``r >= rank`` goes to sequence
    ``first + (r - rank) // per`` at ``base + (r - rank) % per * length``.
    """
    left = {length: count for length, count in counts.items() if count}
    runs: list[tuple[int, int, int, int, int]] = []
    used = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def deal(length: int, count: int, first: int, per: int, base: int) -> None:
        runs.append((length, used[length], first, per, base))
        used[length] += count
        left[length] -= count

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, count))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            count = left[length] if partner is None else min(left[length] // (1 + (partner == length)), left[partner])
            deal(length, count, sequences, 1, 0)
            if partner is not None:
                deal(partner, count, sequences, 1, length)
            leave(capacity - length - (partner or 0), sequences, count)
            sequences += count
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                gap, first, free = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += free
            else:
                gap = open_gaps[at]
                first, free = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            per = gap // length
            full, rest = divmod(min(left[length], per * free), per)
            deal(length, full * per + rest, first, per, capacity - gap)
            leave(gap - per * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), free - full - bool(rest))
    return pd.DataFrame(runs, columns=["length", "rank", "first", "per", "base"]).sort_values(["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` must give the same rows when read again, such as a stored table.
    The pieces of a sequence follow each other without gaps from offset 0.
    """
    columns = pieces.columns
    tallies = {row.length: row.rows for row in pieces.groupBy("length").agg(F.count("*").alias("rows")).collect()}
    runs = plan_sequences(tallies, capacity)
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + sum(tallies.values()) // RANKED_ROWS)).cast("int")
    rows = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = rows.groupBy("length", "share").agg(F.count("*").alias("rows"))
    shares = shares.select("length", "share", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ranked = rows.withColumn("place", place).join(shares, ["length", "share"]).withColumn("rank", F.col("before") + F.col("place"))
    span = int(max(tallies.values(), default=0)) + 1
    keys = (runs["length"] * span + runs["rank"]).to_numpy(np.int64)
    table = runs.to_numpy(np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def deal(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(keys, length.to_numpy(np.int64) * span + rank.to_numpy(np.int64), "right") - 1]
        sequence, slot = np.divmod(rank.to_numpy(np.int64) - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + slot * run[:, 0]})

    return ranked.withColumn("deal", deal("length", "rank")).select(*columns, "deal.sequence_id", "deal.offset")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize all documents and pack their pieces; columns of ``token_pieces`` and ``pack_pieces``.

    The pieces are stored once in the shared scratch folder, without their ids.
    An empty table gives an empty result.
    """
    return pack_pieces(store(token_pieces(documents, tokenizer_path, id_col, text_col, capacity), "pieces"), capacity)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
