"""Repair, release, alternatives and redesign of panel sets, against the brute-force models."""

from __future__ import annotations

import csv
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

import repair_model as model
from folders import folder
from panelsift.operators import sets as S


def key(r, end: str = "") -> tuple:
    return r[f"target{end}"], r[f"direction{end}"], r[f"pair_rank{end}"]


def sets_of(rows) -> dict:
    found = defaultdict(dict)
    for r in rows:
        slots = found[r.set_id, r.panel_id]
        slots[r.target, r.direction] = min(r.pair_rank, slots.get((r.target, r.direction), r.pair_rank))
    return found


def test_equal_sets_count_once(spark):
    rows = [(1, s, t, "LEFT", rank) for s, ranks in ((9, (0, 1)), (10, (0, 1)), (11, (1, 0)), (12, (0,))) for t, rank in enumerate(ranks)]
    rows += [(2, 12, 0, "LEFT", 0)]
    sets = spark.createDataFrame(rows, "panel_id long, set_id int, target int, direction string, pair_rank int")
    assert {(r.panel_id, r.set_id) for r in S.distinct_sets(sets).collect()} == {(1, 9), (1, 11), (1, 12), (2, 12)}
