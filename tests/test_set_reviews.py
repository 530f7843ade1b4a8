"""Scoring of large panels, sets read from FASTA, pools and conflicts over time, each against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from folders import folder
from panelsift.functions.keys import EDGE
from panelsift.operators import energies as N
from panelsift.operators import sets as S
from panelsift.plans import ingest_queries as iq
from panelsift.plans import set_queries as tq

#: Nearest-neighbour steps in hundredths of kcal/mol.
STEPS = {
    "AA": -100, "TT": -100, "AT": -88, "TA": -58, "CA": -145, "TG": -145, "GT": -144, "AC": -144,
    "CT": -128, "AG": -128, "GA": -130, "TC": -130, "CG": -217, "GC": -224, "GG": -184, "CC": -184,
}


def binding(first: str, second: str) -> Decimal:
    """Energy of two sequences by trying every run."""
    other, best = second.translate(str.maketrans("ACGT", "TGCA"))[::-1], 0
    for start in range(len(first)):
        for end in range(start + 4, len(first) + 1):
            run = first[start:end]
            if run in other:
                ends = sum(98 if base in "CG" else 103 for base in (run[0], run[-1]))
                best = min(best, ends + sum(STEPS[run[i : i + 2]] for i in range(len(run) - 1)))
    return Decimal(best) / 100


def test_pairs_meet_once_whatever_the_block_size(spark, small):
    candidates = iq.load_current_candidates(spark, small)
    keys = defaultdict(list)
    for r in candidates.collect():
        keys[r.panel_id].append((r.target, r.direction, r.pair_rank))
    want = sorted((panel, *min(a, b), *max(a, b)) for panel, own in keys.items() for a, b in combinations(own, 2))
    for block in (20, 10_000):
        assert sorted(map(tuple, N.candidate_pairs(candidates, block).collect())) == want


def test_edits_solve_cause_and_keep_conflicts(spark, odd):
    energies = {tuple(r)[:7]: r.dg for r in iq.load_current_energies(spark, odd).collect()}
    versions = []
    for sets in (S.best_per_slot(tq.load_set_members(spark, odd)), tq.load_finished_sets(spark, odd)):
        slots = defaultdict(dict)
        for r in sets.collect():
            slots[r.set_id, r.panel_id][r.target, r.direction] = r.pair_rank
        versions.append(slots)
    want = set()
    for name in versions[0].keys() | versions[1].keys():
        pairs = [{(*min(a, b), *max(a, b)) for a, b in combinations([(*slot, rank) for slot, rank in v[name].items()], 2)} for v in versions]
        for pair in pairs[0] | pairs[1]:
            dg = energies.get((name[1], *pair))
            if dg is not None and dg < -8:
                change = "kept" if pair in pairs[0] & pairs[1] else "solved" if pair in pairs[0] else "caused"
                want.add((*name, *pair, dg, change, not {pair[:2], pair[3:5]} <= versions[1][name].keys()))
    rows = [tuple(r) for r in tq.edit_effects(spark, odd).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_changed_conflicts_agree_with_current_energies(spark, odd):
    changed = tq.conflicts_since_saved(spark, odd)
    now = iq.load_current_energies(spark, odd).withColumnRenamed("dg", "current")
    joined = changed.join(now, EDGE, "left").where(~F.col("now_dg").eqNullSafe(F.col("current")))
    assert changed.columns[:2] == ["set_id", "panel_id"] and joined.count() == 0


def test_score_rows_outside_sets_are_not_moved(spark, odd):
    changed = tq.conflicts_since_saved(spark, odd)
    assert not re.search(r"Aggregate \[[^\]]*run_id#", changed._jdf.queryExecution().optimizedPlan().toString())
