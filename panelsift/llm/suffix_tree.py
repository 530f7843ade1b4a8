"""Score texts with a probabilistic suffix tree over words.

The root knows how often every word occurs in the training documents.  A
context of one or two words becomes a state if what follows it differs clearly
from what follows its shorter suffix.  Each word is scored in the longest state
that ends before it; a word the state does not list falls back to the suffix,
with the probability that the listed ones leave.

The tree grows with the training documents: every word sequence that occurs
``LEAST_COUNT`` times takes part.  It is a table that no task holds as a whole.
A text's score is the sum of what each of its sequences adds, so texts and tree
are joined by sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsift.llm.bit_filter import BitFilter
from panelsift.llm.frames import join_null_safe, store
from panelsift.llm.words import hash_words, mix
from panelsift.session import materialize

#: Words whose counts every task holds; all others are joined.
FREQUENT_WORDS = 1 << 17
#: Words in the longest context.
CONTEXT_WORDS = 2
#: Times that a word sequence must occur in the training documents to enter the tree, however many these are.
LEAST_COUNT = 4
#: A state is kept if it predicts its successors better than its suffix by this many decimal digits on average.
LEAST_DIVERGENCE = 0.02
#: Taken from each count, to leave probability for words not seen in a state.
DISCOUNT = 0.5
#: Bytes of text whose sequences one task counts, about, and tokens handled in one numpy pass.
PART_BYTES = 1 << 25
TOKENS_AT_ONCE = 1 << 21

#: Hash of the token that ends every text.
END = np.uint64(0x9D39247E33776D41)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of many texts in order, and the row of each."""
    kept, size = [], 0
    for run in hash_words(texts, fold_case=True):
        lengths = np.diff(run.bounds)
        rows = np.repeat(np.arange(run.first, run.first + len(lengths)), lengths + 1)
        kept.append((np.insert(run.hashes, run.bounds[1:], END), rows))
        size += len(rows)
        if size >= TOKENS_AT_ONCE:
            yield tuple(np.concatenate(column) for column in zip(*kept))
            kept, size = [], 0
    if kept:
        yield tuple(np.concatenate(column) for column in zip(*kept))


def _sequences(tokens: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from 2 on, the hashes of all runs of tokens in one text, of the runs without
    their last and without their first token, and the rows."""
    shorter = tokens
    for length in range(2, CONTEXT_WORDS + 2):
        hashes = mix(shorter[:-1] * np.uint64(3) + tokens[length - 1 :])
        whole = rows[: len(hashes)] == rows[length - 1 :]
        yield hashes[whole], shorter[:-1][whole], shorter[1:][whole], rows[: len(hashes)][whole]
        shorter = hashes


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``table``, and whether the keys are there."""
    place = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return place, table[place] == keys if len(table) else np.zeros(len(keys), bool)


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Words that are frequent in some batch, at most ``FREQUENT_WORDS``, and the end."""

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                words, counts = np.unique(tokens, return_counts=True)
                top = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
                yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(counts[top])], names=["key", "n"])

    counted = texts.mapInArrow(nominate, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    keys = counted.orderBy(F.col("n").desc(), "key").limit(FREQUENT_WORDS).select("key").toPandas()["key"]
    return np.unique(np.append(keys.to_numpy(np.int64).view(np.uint64), END))


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits, which name a part, and 32 more."""
    return hashes >> np.uint64(32 - bits)


def _repeated_sequences(texts: DataFrame, bits: int) -> BitFilter:
    """Lets all sequences pass that occur ``LEAST_COUNT`` times, and few others."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, rows in _tokens(batch.column(0)):
                runs = _short(np.sort(np.concatenate([found[0] for found in _sequences(tokens, rows)])), bits)
                # More than the least count of one sequence tells nothing new.
                runs = runs[np.append(np.ones(min(LEAST_COUNT, len(runs)), bool), runs[LEAST_COUNT:] != runs[:-LEAST_COUNT])]
                cuts = np.searchsorted(runs, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32))
                packed = [part.astype("<u4").tobytes() for part in np.split(runs, cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int64()), pa.array(packed, pa.binary())], names=["part", "runs"])

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        runs = np.sort(np.concatenate([np.frombuffer(packed, "<u4") for packed in group["runs"]]))
        last = runs[LEAST_COUNT - 1 :]
        found = np.unique(last[last == runs[: len(last)]]).astype(np.uint64)
        return pd.DataFrame({"key": mix(found + (np.uint64(group["part"].iloc[0]) << np.uint64(32))).view(np.int64)})

    dealt = texts.mapInArrow(deal, "part long, runs binary")
    return BitFilter(materialize(dealt.groupBy("part").applyInPandas(repeated, "key long")), "key", log2_bits=28, marks=2)


def _grow(stored: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the states that pass the divergence test.

    ``words`` has ``sequence, n, value``, the value being the decimal logarithm
    of the probability at the root.  Returns ``sequence, value``: what a word
    adds to a text's score as a context, and what a longer sequence adds.
    """
    shorter, alone, longer = words, None, []
    for length in range(2, CONTEXT_WORDS + 2):
        runs = stored.where(F.col("kind") == length).groupBy(F.col("word").alias("sequence"))
        runs = runs.agg(F.sum("n").alias("n"), F.min("key").alias("context"), F.min("suffix").alias("suffix")).where(F.col("n") >= LEAST_COUNT)
        below = shorter.select(F.col("sequence").alias("suffix"), F.col("value").alias("below"))
        seen = shorter.select(F.col("sequence").alias("context"), F.col("n").alias("seen"))
        share = (F.col("n") - DISCOUNT) / F.col("seen")
        runs = materialize(runs.join(below, "suffix").join(seen, "context").withColumn("share", share).drop("suffix"))
        own = F.log10("share")
        sums = runs.groupBy("context").agg(
            F.max("seen").alias("seen"),
            F.sum("share").alias("listed"),
            F.sum(F.pow(F.lit(10.0), "below")).alias("lower"),
            F.sum(F.col("share") * (own - F.col("below"))).alias("gain"),
        )
        left = F.log10(F.greatest(1 - F.col("listed"), DISCOUNT / (F.col("seen") + 1)) / F.greatest(1 - F.col("lower"), F.lit(1e-9)))
        states = sums.withColumn("left", left).where(F.col("gain") + (1 - F.col("listed")) * F.col("left") >= LEAST_DIVERGENCE)
        states = materialize(states.select("context", "left"))
        placed = materialize(runs.join(states, "context", "left").select("sequence", "n", "below", "left", own.alias("own")))
        contexts = states.select(F.col("context").alias("sequence"), F.col("left").alias("value"))
        if length == 2:
            alone = contexts
        else:
            longer.append(contexts)
        longer.append(placed.where("left IS NOT NULL").select("sequence", (F.col("own") - F.col("below") - F.col("left")).alias("value")))
        shorter = placed.select("sequence", "n", F.when(F.col("left").isNull(), F.col("below")).otherwise(F.col("own")).alias("value"))
    every = longer[0]
    for more in longer[1:]:
        every = every.unionByName(more)
    return alone, materialize(every.groupBy("sequence").agg(F.sum("value").alias("value")))


def _gains(texts: DataFrame, tree: DataFrame, bits: int) -> DataFrame:
    """``key, gain``: what the sequences of ``texts(key, text)`` add, in one or more rows per key."""
    listed = BitFilter(tree, "sequence", log2_bits=28, marks=2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for tokens, rows in _tokens(batch.column(1)):
                found = []
                for runs, _, _, owners in _sequences(tokens, rows):
                    hit = listed.may_hold(runs)
                    found.append((runs[hit], owners[hit]))
                runs, owners = (np.concatenate(column) for column in zip(*found))
                order = np.argsort(runs)
                runs, owners = runs[order], owners[order] - rows[0]
                cuts = np.searchsorted(runs, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                dealt = []
                for part, (own, at) in enumerate(zip(np.split(runs, cuts), np.split(owners, cuts))):
                    if len(own):
                        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                        used = np.bincount(at) > 0
                        times = np.diff(np.append(first, len(own))).astype("<u4")
                        at = (np.cumsum(used) - 1)[at]
                        at = at.astype("<u2" if used.sum() <= 1 << 16 else "<u4")
                        dealt.append((part, own[first].tobytes(), times.tobytes(), at.tobytes(), keys[rows[0] + np.flatnonzero(used)].tobytes()))
                if dealt:
                    kinds = [pa.int64(), *[pa.binary()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*dealt), kinds)], names=["part", "runs", "times", "places", "keys"])

    def add(group: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        names = tree["sequence"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(names)
        names, values = names[order], tree["value"].to_numpy(float)[order]
        found = [(np.zeros(0, np.int64), np.zeros(0))]
        for runs, times, places, keys in zip(group["runs"], group["times"], group["places"], group["keys"]):
            times, keys = np.frombuffer(times, "<u4"), np.frombuffer(keys, np.int64)
            place, known = _find(names, np.frombuffer(runs, np.uint64))
            value = np.where(known, values[place], 0.0) if len(names) else np.zeros(len(place))
            places = np.frombuffer(places, "<u2" if len(keys) <= 1 << 16 else "<u4")
            found.append((keys, np.bincount(places, np.repeat(value, times), minlength=len(keys))))
        keys, gains = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"key": keys, "gain": gains})

    dealt = texts.mapInArrow(deal, "part long, runs binary, times binary, places binary, keys binary")
    tree = tree.withColumn("part", F.shiftrightunsigned("sequence", 64 - bits))
    return dealt.groupBy("part").cogroup(tree.groupBy("part")).applyInPandas(add, "key long, gain double")


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row after learning from those where ``training`` is true.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score`` per row.  Tokens are the words, A-Z as a-z, and one end per text; a
    null text counts as empty.  ``base_score`` is the decimal logarithm of the
    text's probability by word counts alone, ``score`` that by the tree.
    """
    spark = documents.sparkSession
    learned = F.coalesce(training, F.lit(False)).alias("training")
    rows = documents.select(F.col(f"`{id_col}`").alias("doc_id"), learned, F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (size // PART_BYTES).bit_length())
    texts = rows.where("training").select("text")
    shared = spark.sparkContext.broadcast(_frequent_words(texts))
    repeated = _repeated_sequences(texts, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for tokens, rows in _tokens(batch.column(2)):
                place, found = _find(frequent, tokens)
                words, owners = tokens[~found], rows[~found]
                order = np.lexsort((words, owners))
                words, owners = words[order], owners[order]
                first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owners[1:] != owners[:-1]))[: len(words)])
                times, owners = np.diff(np.append(first, len(words))), owners[first]
                known = np.bincount(place[found & learned[rows]], minlength=len(frequent))
                some = np.flatnonzero(known)
                # kind, word or sequence, text or context, suffix, count, training
                parts = [(0, words[first], keys[owners], None, times, learned[owners]), (1, frequent[some], None, None, known[some], None)]
                own = learned[rows]
                for length, (runs, contexts, suffixes, _) in enumerate(_sequences(tokens[own], rows[own]), 2):
                    hit = np.flatnonzero(repeated.may_hold(mix(_short(runs, bits))))
                    runs, at, times = np.unique(runs[hit], return_index=True, return_counts=True)
                    parts.append((length, runs, contexts[hit[at]], suffixes[hit[at]], times, None))
                for kind, names, others, suffixes, times, flags in parts:
                    none = np.zeros(len(names), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(names), kind, np.int32)),
                            pa.array(names.view(np.int64)),
                            pa.array(none if others is None else others.view(np.int64)),
                            pa.array(none if suffixes is None else suffixes.view(np.int64)),
                            pa.array(times.astype(np.int64)),
                            pa.array(np.ones(len(names), bool) if flags is None else flags),
                        ],
                        names=["kind", "word", "key", "suffix", "n", "training"],
                    )

    schema = "kind int, word long, key long, suffix long, n long, training boolean"
    stored = store(rows.select("key", "training", "text").mapInArrow(count, schema), "tokens", "kind")
    words = materialize(stored.where("kind <= 1 AND training").groupBy(F.col("word").alias("sequence")).agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    root = F.log10(F.col("n") + 0.5) - scale
    alone, tree = _grow(stored, words.where(F.col("n") >= LEAST_COUNT).withColumn("value", root))

    frequent = shared.value
    counts, lefts = np.zeros(len(frequent), np.int64), np.zeros(len(frequent))
    common = stored.where("kind = 1").select(F.col("word").alias("sequence")).distinct()
    known = common.join(words, "sequence").join(alone, "sequence", "left").toPandas()
    place = np.searchsorted(frequent, known["sequence"].to_numpy(np.int64).view(np.uint64))
    counts[place], lefts[place] = known["n"], known["value"].astype(float).fillna(0.0)
    model = spark.sparkContext.broadcast((frequent, counts, lefts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, lefts = model.value
        logs = np.log10(counts + 0.5) - scale
        for batch in batches:
            sums = np.zeros((4, len(batch)))
            for tokens, rows in _tokens(batch.column(3)):
                place, found = _find(frequent, tokens)
                # Rare words count as probability 1 here; their share is added from the join.
                base = np.where(found, logs[place], 0.0)
                for i, value in enumerate((None, found & (counts[place] > 0), base, base + np.where(found, lefts[place], 0.0))):
                    sums[i] += np.bincount(rows, value, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(sums[i].astype(np.int64)) for i in (0, 1)), pa.array(sums[2]), pa.array(sums[3])],
                names=["doc_id", "training", "key", "n_tokens", "n_known", "base_score", "score"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, training boolean, key long, n_tokens long, n_known long, base_score double, score double"
    scored = rows.select("doc_id", "training", "key", "text").mapInArrow(score, schema)
    rare = stored.where("kind = 0").select(F.col("word").alias("sequence"), "key", "n")
    rare = rare.join(words.withColumnRenamed("n", "seen"), "sequence", "left").join(alone, "sequence", "left")
    seen = F.coalesce("seen", F.lit(0))
    rare = rare.select(
        "key",
        (F.col("n") * (F.log10(seen + 0.5) - scale)).alias("more"),
        F.when(seen > 0, F.col("n")).otherwise(0).alias("more_known"),
        (F.col("n") * F.coalesce("value", F.lit(0.0))).alias("gain"),
    )
    gains = _gains(rows.select("key", "text"), tree, bits).select("key", F.lit(0.0).alias("more"), F.lit(0).cast("long").alias("more_known"), "gain")
    by_row = rare.unionByName(gains).groupBy("key").agg(*(F.sum(name).alias(name) for name in ("more", "more_known", "gain")))
    # Repeated rows share a key, and so the sums of all of them.
    repeats = F.count("*").over(Window.partitionBy("key"))
    joined = join_null_safe(scored.withColumn("repeats", repeats), by_row, "key", "left")
    more, gain = (F.coalesce(F.col(name) / F.col("repeats"), F.lit(0.0)) for name in ("more", "gain"))
    return joined.select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("more_known") / F.col("repeats"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more + gain).alias("score"),
    )
