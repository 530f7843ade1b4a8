"""Randomised pruning of the conflict graph, hundreds of trials in one pass.

Each *run* is ``(panel_id, threshold, trial)``.  Starting from the valid edges,
every round each slot with alive edges nominates its alive edge of lowest dg
(ties: smallest ``pick`` hash, then the two names) and drops one of its ends,
chosen by a ``coin`` hash or by the rank rule.  A run stops when no alive edge
remains or its lowest alive dg is at least the threshold; runs stop on their
own, so finished trials are never over-pruned.

Scale design
------------
Trials are bits.  A primer carries one mask that says in which trials it is
alive, in 64-bit words, so an edge is alive where the masks of its two ends
agree and one pass over the edges advances all trials at once.  A threshold only
says when a run stops, not what it drops.  So the trials are run once, for the
highest threshold, and each threshold takes the drops of the rounds before its end.

A slot reads its alive edges from the lowest dg upwards until every trial has
found one, draws for them, and passes on one row per dropped primer with the
trials as bits.  No row is made per trial.

A slot's lowest alive edge nearly always lies within its first ``NEAR_LEVELS``
levels, which are stored by themselves; the other edges are read only for slots
that found nothing there.  Joins are keyed by primer and slot, so one large panel
spreads over many tasks.  The masks are small beside the edges and are stored
every round; Spark broadcasts them if their files are small enough.

Random choices hash ``seed|panel_id|trial|round|purpose|name_a|name_b`` with the
first 32 bits of MD5, so results repeat for a seed and ignore partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from hashlib import md5
from itertools import groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsift.functions.keys import pack_primer, unpack_primer
from panelsift.operators.edges import worst_per_slot
from panelsift.session import spread, store

RUN = ["panel_id", "threshold", "trial"]
#: Lowest dg levels of each slot that every round reads.
NEAR_LEVELS = 64
#: One in so many edges is read to see which survivors have a partner; the others only where none is found.
PARTNER_SHARE = 8

_WORD = 64
_ROWS = 10_000
#: What a row that a slot passes on says: its edge drops end A or B, the slot has an alive edge, or one below a threshold.
_DROP_A, _DROP_B, _SETTLED, _BELOW = range(4)


@dataclass(frozen=True)
class PruneRule:
    """How a round drops primers.

    ``drop``: ``"coin"`` drops end A when the coin hash is even, else end B;
    ``"rank"`` drops the end with the higher pair_rank and flips the coin only
    on equal ranks.  ``violating_only`` lets only slots whose nominated edge is
    below the threshold drop a primer.
    """

    seed: int = 42
    drop: str = "coin"
    violating_only: bool = False

    def __post_init__(self) -> None:
        if self.drop not in ("coin", "rank"):
            raise ValueError(f"unknown drop rule {self.drop!r}")


def _slot_of(packed: str) -> Column:
    return F.shiftright(packed, 31)


class _Runs:
    """The thresholds of a search, by position, and its trials as the bits of 64-bit words."""

    def __init__(self, trials: Sequence[int], thresholds: Sequence[float]):
        self.trials, self.thresholds = [int(trial) for trial in trials], [Decimal(str(t)) for t in thresholds]
        self.words = range(-(-len(self.trials) // _WORD))

    def columns(self, name: str) -> list[str]:
        return [f"{name}{word}" for word in self.words]

    def all(self, name: str) -> list[Column]:
        """Words ``name`` with the bits of all trials."""
        held = [min(len(self.trials) - word * _WORD, _WORD) for word in self.words]
        return [F.lit(-1 if n == _WORD else (1 << n) - 1).cast("long").alias(column) for n, column in zip(held, self.columns(name))]

    def some(self, name: str) -> Column:
        """Whether any bit is set in the words of ``name``."""
        return reduce(or_, (F.col(column) != 0 for column in self.columns(name)))

    def merged(self, name: str, new: str) -> list[Column]:
        """Aggregates that unite the words of ``name`` as those of ``new``."""
        return [F.bit_or(column).alias(as_) for column, as_ in zip(self.columns(name), self.columns(new))]

    def minus(self, name: str, less: str, new: str) -> list[Column]:
        """Words ``new``: the bits of ``name`` that are not in ``less``, whose words may be null."""
        bits = zip(self.columns(name), self.columns(less), self.columns(new))
        return [F.col(a).bitwiseAND(F.bitwise_not(F.coalesce(b, F.lit(0)))).alias(c) for a, b, c in bits]

    def both(self, name: str, other: str, new: str) -> list[Column]:
        """Words ``new``: the bits that ``name`` and ``other`` share."""
        return [F.col(a).bitwiseAND(F.col(b)).alias(c) for a, b, c in zip(self.columns(name), self.columns(other), self.columns(new))]

    def positions(self, some: Sequence[int]) -> Column:
        """A row for each of these thresholds, with its position as ``at``."""
        return F.explode(F.array(*(F.lit(at).cast("long") for at in some))).alias("at")

    @property
    def limits(self) -> Column:
        return F.array(*(F.lit(t).cast("decimal(9,4)") for t in self.thresholds))

    def per_run(self, rows: DataFrame, name: str, *keep: str) -> DataFrame:
        """One row per set bit of the words of ``name``: ``keep``, ``threshold`` and ``trial``."""
        words = F.array(*(F.struct(F.lit(w * _WORD).alias("first"), F.col(c).alias("bits")) for w, c in zip(self.words, self.columns(name))))
        held = rows.select("at", *keep, F.explode(words).alias("word")).where("word.bits <> 0").select("at", *keep, "word.first", "word.bits")
        places = F.filter(F.sequence(F.lit(0), F.lit(_WORD - 1)), lambda bit: F.getbit("bits", bit) == 1)
        runs = held.select("at", *keep, "first", F.explode(places).alias("bit"))
        trials = F.array(*map(F.lit, self.trials))
        return runs.select(*keep, F.get(self.limits, F.col("at").cast("int")).alias("threshold"), F.get(trials, F.col("first") + F.col("bit")).alias("trial"))

    def count(self, rows: DataFrame, name: str) -> DataFrame:
        """Per panel, run and ``what`` the number of rows with the run's bit set in the words of ``name``.

        Bits are added up as columns of a matrix, so no row is made per bit.
        """
        n_trials, n_thresholds = len(self.trials), len(self.thresholds)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                groups = np.stack([column.to_numpy() for column in batch.columns[:2]], axis=1)
                words = np.stack([column.to_numpy() for column in batch.columns[2:]], axis=1).astype("<i8")
                bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")[:, :n_trials]
                starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)])
                sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                group, run = np.nonzero(sums)
                panel, what = groups[starts[group]].T
                columns = panel, what // n_thresholds, what % n_thresholds, run, sums[group, run]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["panel_id", "what", "at", "run", "n"])

        what = (F.col("what") * n_thresholds + F.col("at")).cast("long").alias("what")
        near = spread(rows.select("panel_id", what, *self.columns(name)), "panel_id").sortWithinPartitions("panel_id", "what")
        return near.mapInArrow(counted, "panel_id long, what long, at long, run long, n long")


def prepare_edges(valid_edges: DataFrame) -> DataFrame:
    """Valid edges with packed ends ``a`` and ``b``, the slot of ``a`` and whether they are among its lowest, stored.

    Targets and ranks must not be negative.
    """
    packed = valid_edges.select("panel_id", pack_primer("_a").alias("a"), pack_primer("_b").alias("b"), "dg")
    level = F.dense_rank().over(Window.partitionBy("panel_id", "slot").orderBy("dg"))
    # Over all partitions, each sort stays in memory.
    levels = spread(packed.withColumn("slot", _slot_of("a")), "panel_id", "slot").withColumn("near", level <= NEAR_LEVELS)
    return store(levels, "pruning-edges", "near")


def _alive(edges: DataFrame, first: DataFrame, second: DataFrame, runs: _Runs, name: str, *key: str) -> DataFrame:
    """Edges with the words ``e``: the trials in which end ``a`` has its bit in ``first`` and ``b`` in ``second``.

    ``key`` names further columns that both tables have.
    """
    for end, masks, keys in (("a", first, ["panel_id", "a"]), ("b", second, ["panel_id", *key, "b"])):
        words = [F.col(mask).alias(column) for mask, column in zip(runs.columns(name), runs.columns(end))]
        edges = edges.join(masks.where(runs.some(name)).select("panel_id", *key, F.col("primer").alias(end), *words), keys)
    others = [column for column in edges.columns if column not in (*runs.columns("a"), *runs.columns("b"))]
    return edges.select(*others, *runs.both("a", "b", "e")).where(runs.some("e"))


def _set_bits(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def _name(packed: int) -> str:
    return f"{packed >> 32}|{'RIGHT' if packed >> 31 & 1 else 'LEFT'}|{packed & (1 << 31) - 1}"


def _pick(level: list[tuple[int, int, int]], starts: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """Of edges ``(a, b, trials)`` with one dg, the trials in which each is nominated."""
    once = tied = 0
    for *_, bits in level:
        tied |= once & bits
        once |= bits
    if not tied:
        return level
    chosen = [bits & ~tied for *_, bits in level]
    names = [(_name(a), _name(b)) for a, b, _ in level]
    for trial in _set_bits(tied):
        held = (i for i, (*_, bits) in enumerate(level) if bits >> trial & 1)
        best = min(held, key=lambda i: (md5(starts[trial] + f"pick|{names[i][0]}|{names[i][1]}".encode()).digest()[:4], names[i]))
        chosen[best] |= 1 << trial
    return [(a, b, bits) for (a, b, _), bits in zip(level, chosen) if bits]


def _nominate(alive: DataFrame, runs: _Runs, positions: Sequence[int], rule: PruneRule, round_no: int) -> DataFrame:
    """What each slot does in one round: ``panel_id, slot, what, at, a, b, dg`` and the trials it holds for, in the words ``e``.

    ``alive`` has the edges that are alive in the trials of the words ``e``;
    ``positions`` are those of the thresholds that matter.
    """
    trials, n_bytes, rank = runs.trials, 8 * len(runs.words), (1 << 31) - 1
    limits = [(at, int(runs.thresholds[at].scaleb(4))) for at in positions]
    highest = max(limit for _, limit in limits)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            words = np.stack([column.to_numpy() for column in batch.columns[5:]], axis=1).astype("<i8").tobytes()
            masks = (int.from_bytes(words[i : i + n_bytes], "little") for i in range(0, len(words), n_bytes))
            yield from zip(*(column.to_pylist() for column in batch.columns[:5]), masks)

    def dropped_a(a: int, b: int, bits: int, starts: Sequence[bytes]) -> int:
        """The trials in which an edge drops its end A."""
        if rule.drop == "rank" and a & rank != b & rank:
            return bits if a & rank > b & rank else 0
        names, even = f"coin|{_name(a)}|{_name(b)}".encode(), 0
        while bits:
            lowest = bits & -bits
            bits ^= lowest
            if md5(starts[lowest.bit_length() - 1] + names).digest()[3] % 2 == 0:
                even |= lowest
        return even

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        panel_before, starts = None, []
        for (panel, slot), edges in groupby(rows(batches), itemgetter(0, 1)):
            if panel != panel_before:
                panel_before, starts = panel, [f"{rule.seed}|{panel}|{trial}|{round_no}|".encode() for trial in trials]
            settled, below = 0, dict.fromkeys(positions, 0)
            for dg, level in groupby(edges, itemgetter(4)):
                left = [(a, b, bits & ~settled) for _, _, a, b, _, bits in level if bits & ~settled]
                new = reduce(or_, (bits for *_, bits in left), 0)
                settled |= new
                for at, limit in limits:
                    below[at] |= new if dg < limit else 0
                if not left or rule.violating_only and dg >= highest:
                    continue
                for a, b, bits in _pick(left, starts):
                    first = dropped_a(a, b, bits, starts)
                    yield from ((panel, slot, what, 0, a, b, dg, some) for what, some in ((_DROP_A, first), (_DROP_B, bits & ~first)) if some)
            yield panel, slot, _SETTLED, 0, 0, 0, 0, settled
            yield from ((panel, slot, _BELOW, at, 0, 0, 0, bits) for at, bits in below.items() if bits)

    def packed(found: list[tuple]) -> pa.RecordBatch:
        *columns, masks = zip(*found)
        words = np.frombuffer(b"".join(bits.to_bytes(n_bytes, "little") for bits in masks), "<i8").reshape(len(found), -1)
        names = ["panel_id", "slot", "what", "at", "a", "b", "dg", *runs.columns("e")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, *np.ascontiguousarray(words.T))], names)

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for step in steps(batches):
            found.append(step)
            if len(found) == _ROWS:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    edges = alive.select("panel_id", "slot", "a", "b", (F.col("dg") * 10_000).cast("long").alias("dg"), *runs.columns("e"))
    ordered = spread(edges, "panel_id", "slot").sortWithinPartitions("panel_id", "slot", "dg")
    return ordered.mapInArrow(nominate, ", ".join(f"{c} long" for c in ["panel_id", "slot", "what", "at", "a", "b", "dg", *runs.columns("e")]))


def _of(found: DataFrame, *what: int) -> DataFrame:
    return found.where(F.col("what").isin(*what))


def _dropped(found: DataFrame) -> DataFrame:
    """The rows that drop a primer, with it as ``primer``."""
    return _of(found, _DROP_A, _DROP_B).withColumn("primer", F.when(F.col("what") == _DROP_A, F.col("a")).otherwise(F.col("b")))


@dataclass
class PruneResult:
    """The outcome of a pruning search: prepared edges, the masks of all primers at the end of each threshold's runs, and the runs of each round."""

    edges: DataFrame
    masks: DataFrame
    rounds: list[DataFrame]
    bits: _Runs

    @property
    def runs(self) -> DataFrame:
        """All runs of all panels."""
        limits = self.masks.select("panel_id").distinct().select("panel_id", F.explode(self.bits.limits).alias("threshold"))
        return limits.select("panel_id", "threshold", F.explode(F.array(*map(F.lit, self.bits.trials))).alias("trial"))

    @property
    def connected(self) -> DataFrame:
        """Per primer and position of a threshold the trials that it survives with a partner, in the words ``c``."""
        if not hasattr(self, "_connected"):
            bits, key = self.bits, ["panel_id", "at", "primer"]
            few = F.pmod(F.xxhash64("a", "b"), F.lit(PARTNER_SHARE)) == 0

            def partners(edges: DataFrame, primers: DataFrame) -> DataFrame:
                near = _alive(edges.select("panel_id", "a", "b"), primers, self.masks, bits, "m", "at")
                return near.groupBy("panel_id", "at", F.col("a").alias("primer")).agg(*bits.merged("e", "c"))

            found = store(partners(self.edges.where(few), self.masks), "survivors")
            lone = self.masks.join(found, key, "left").select(*key, *bits.minus("m", "c", "m")).where(bits.some("m"))
            lone = store(lone, "survivors-without-partner")
            if not lone.isEmpty():
                both = found.unionByName(partners(self.edges.where(~few), lone))
                found = store(both.groupBy(*key).agg(*bits.merged("c", "c")), "survivors")
            self._connected = found
        return self._connected

    def coverage(self) -> DataFrame:
        """Per run: surviving primers, covered slots and the rounds in which primers were dropped."""
        bits, words = self.bits, self.bits.columns("c")
        slots = self.connected.groupBy("panel_id", "at", _slot_of("primer").alias("slot")).agg(*bits.merged("c", "c"))
        rounds = [going.withColumnsRenamed(dict(zip(bits.columns("g"), words))) for going in self.rounds]
        counts = {"n_primers": [self.connected], "n_slots": [slots], "rounds": rounds}
        marked = [rows.select("panel_id", "at", F.lit(what).alias("what"), *words) for what, tables in enumerate(counts.values()) for rows in tables]
        numbers = bits.count(reduce(DataFrame.unionByName, marked), "c").groupBy("panel_id", "at", "run")
        found = numbers.agg(*(F.sum(F.when(F.col("what") == what, F.col("n"))).alias(name) for what, name in enumerate(counts)))
        trials = F.array(*map(F.lit, bits.trials))
        found = found.select("panel_id", F.get(bits.limits, F.col("at").cast("int")).alias("threshold"), F.get(trials, F.col("run").cast("int")).alias("trial"), *counts)
        known = {name: F.coalesce(name, F.lit(0)).cast("int" if name == "rounds" else "long") for name in counts}
        return self.runs.join(found, RUN, "left").withColumns(known).select(*RUN, *counts)

    def survivors(self, runs: DataFrame) -> DataFrame:
        """Surviving primers of the given runs with their alive degree ``n``."""
        place = F.array_position(F.array(*map(F.lit, self.bits.trials)), F.col("trial")) - 1
        at = (F.array_position(self.bits.limits, F.col("threshold")) - 1).alias("at")
        chosen = runs.select(*RUN, at, F.floor(place / _WORD).cast("int").alias("word"), (place % _WORD).cast("int").alias("bit"))
        word = F.get(F.array(*self.bits.columns("m")), "word")
        alive = self.masks.join(chosen, ["panel_id", "at"]).where(F.getbit(word, F.col("bit")) == 1).select(*RUN, "primer")
        ends = {end: alive.withColumnRenamed("primer", end) for end in ("a", "b")}
        edges = self.edges.select("panel_id", "a", "b").join(ends["a"], ["panel_id", "a"]).join(ends["b"], [*RUN, "b"])
        return edges.groupBy(*RUN, "a").agg(F.count("*").alias("n")).select(*RUN, *unpack_primer("a"), "n")

    def selections(self, valid: DataFrame) -> DataFrame:
        """One primer per slot for every run, also for those without survivors.

        A run chooses the lowest rank that survives in a slot and, where none
        does, the slot's lowest rank among the ``valid`` primers.
        """
        slot = Window.partitionBy("panel_id", "at", "slot")
        ordered = slot.orderBy("primer")
        at = self.bits.positions(range(len(self.bits.thresholds)))
        primers = valid.select("panel_id", pack_primer().alias("primer")).distinct().select("*", at, _slot_of("primer").alias("slot"))
        known = primers.join(self.connected, ["panel_id", "at", "primer"], "left").withColumn("place", F.row_number().over(ordered))
        words = []
        for every, c in zip(self.bits.all("c"), self.bits.columns("c")):
            better = F.coalesce(F.bit_or(c).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            empty = every.bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(c).over(slot), F.lit(0))))
            chosen = F.coalesce(c, F.lit(0)).bitwiseAND(F.bitwise_not(better))
            words.append(F.when(F.col("place") == 1, chosen.bitwiseOR(empty)).otherwise(chosen).alias(c))
        rows = spread(known.select("panel_id", "at", "primer", *words), "panel_id", "primer")
        return self.bits.per_run(rows, "c", "panel_id", "primer").select(*RUN, *unpack_primer("primer"))

    def survival_counts(self) -> DataFrame:
        """Per primer: the number of runs in which it survives, and the number of runs."""
        survived = sum((F.bit_count(c).cast("long") for c in self.bits.columns("c")), F.lit(0))
        counted = self.masks.join(self.connected, ["panel_id", "at", "primer"], "left").groupBy("panel_id", "primer")
        n_runs = F.lit(len(self.bits.trials) * len(self.bits.thresholds)).alias("n_runs")
        return counted.agg(F.coalesce(F.sum(survived), F.lit(0)).alias("n_survived")).select("panel_id", *unpack_primer("primer"), "n_survived", n_runs)


def _run_rounds(edges: DataFrame, primers: DataFrame, runs: _Runs, positions: Sequence[int], rule: PruneRule) -> tuple[DataFrame, list[DataFrame]]:
    """Final masks ``m`` for the thresholds at ``positions``, and per round the trials that go on for each, in the words ``g``."""
    highest = max(positions, key=lambda at: runs.thresholds[at])
    slot, primer = ["panel_id", "slot"], ["panel_id", "primer"]
    # The words ``v`` tell in which trials a primer still takes part.
    state = primers.select(*primer, _slot_of("primer").alias("slot"), *runs.all("v"))
    drops, rounds = [], []
    while True:
        found = store(_nominate(_alive(edges.where("near"), state, state, runs, "v"), runs, positions, rule, len(rounds) + 1), "nominees")
        settled = _of(found, _SETTLED).groupBy(*slot).agg(*runs.merged("e", "s"))
        unsettled = state.groupBy(*slot).agg(*runs.merged("v", "v")).join(settled, slot, "left").select(*slot, *runs.minus("v", "s", "s"))
        far = store(unsettled.where(runs.some("s")), "unsettled-slots")
        if not far.isEmpty():
            rest = _alive(edges.where("NOT near").join(far, slot), state, state, runs, "v")
            rest = rest.select(*slot, "a", "b", "dg", *runs.both("e", "s", "e")).where(runs.some("e"))
            found = found.unionByName(store(_nominate(rest, runs, positions, rule, len(rounds) + 1), "nominees"))
        going = store(_of(found, _BELOW).groupBy("panel_id", "at").agg(*runs.merged("e", "g")), "open-runs")
        if going.isEmpty():
            break
        rounds.append(going)
        dropped = _dropped(found).groupBy(*primer).agg(*runs.merged("e", "d"))
        drops.append(dropped.withColumn("round", F.lit(len(rounds))))
        # A slot without an alive edge never gets one again.
        settled = _of(found, _SETTLED).groupBy(*slot).agg(*runs.merged("e", "s"))
        on = going.where(F.col("at") == highest).drop("at")
        state = state.join(settled, slot).join(on, "panel_id").join(dropped, primer, "left")
        state = state.select(*primer, "slot", *runs.minus("v", "d", "v"), *runs.columns("s"), *runs.columns("g"))
        state = state.select(*primer, "slot", *runs.both("v", "s", "v"), *runs.columns("g")).select(*primer, "slot", *runs.both("v", "g", "v"))
        state = store(state.where(runs.some("v")), "pruning-masks")
    masks = primers.select(*primer, runs.positions(positions), *runs.all("m"))
    if rounds:
        on = reduce(DataFrame.unionByName, (going.withColumn("round", F.lit(i)) for i, going in enumerate(rounds, 1)))
        lost = reduce(DataFrame.unionByName, drops).join(on, ["panel_id", "round"]).select(*primer, "at", *runs.both("d", "g", "d"))
        lost = lost.groupBy(*primer, "at").agg(*runs.merged("d", "d"))
        masks = masks.join(lost, [*primer, "at"], "left").select(*primer, "at", *runs.minus("m", "d", "m"))
    return store(masks, "pruning-masks"), rounds


def prune(
    valid_edges: DataFrame, trials: Sequence[int] = (1,), thresholds: Sequence[float] = (-9,), rule: PruneRule = PruneRule()
) -> PruneResult:
    """Prune every panel of ``valid_edges`` for each threshold and trial.

    The driver only learns after each round whether a run goes on.  Masks and
    dropped primers are stored every round in the shared scratch folder, so a
    lost executor costs at most the current round.
    """
    runs = _Runs(trials, thresholds)
    edges = prepare_edges(valid_edges)
    primers = store(edges.select("panel_id", F.col("a").alias("primer")).distinct(), "pruning-primers")
    positions = range(len(thresholds))
    # Only if slots above the threshold keep their primers does it decide what is dropped.
    searches = [[at] for at in positions] if rule.violating_only else [list(positions)]
    masks, rounds = zip(*(_run_rounds(edges, primers, runs, some, rule) for some in searches))
    return PruneResult(edges, reduce(DataFrame.unionByName, masks), [going for some in rounds for going in some], runs)


def first_round(valid_edges: DataFrame, threshold: float = -9, rule: PruneRule = PruneRule(), trial: int = 1) -> DataFrame:
    """Round 1 of a search: each slot's nominated edge and the primer it drops.

    Panels whose lowest valid dg is not below the threshold give no rows.
    """
    runs = _Runs([trial], [threshold])
    # Only a slot's lowest edges can be nominated while all primers are alive.
    edges = prepare_edges(worst_per_slot(valid_edges))
    found = store(_nominate(edges.select("*", *runs.all("e")), runs, [0], rule, 1), "nominees")
    drops = _dropped(found).join(_of(found, _BELOW).select("panel_id").distinct(), "panel_id")
    dg = (F.col("dg") / F.lit(10_000)).cast("decimal(9,4)").alias("dg")
    return drops.select("panel_id", *unpack_primer("a", suffix="_a"), *unpack_primer("b", suffix="_b"), dg, *unpack_primer("primer", prefix="drop_"))


def best_runs(coverage: DataFrame) -> DataFrame:
    """Per panel and threshold: the run covering most slots, first trial on ties, and how many tie."""
    w = Window.partitionBy("panel_id", "threshold").orderBy(F.desc("n_slots"), "trial")
    top = Window.partitionBy("panel_id", "threshold")
    return (
        coverage.withColumn("_r", F.row_number().over(w))
        .withColumn("_max", F.max("n_slots").over(top))
        .withColumn("n_best", F.count_if(F.col("n_slots") == F.col("_max")).over(top))
        .filter("_r = 1")
        .drop("_r", "_max")
    )
