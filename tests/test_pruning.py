"""Pruning trials compared with the brute-force model of ``prune_model`` on whole small tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from folders import folder
from panelsift.operators import pruning as P
from panelsift.plans.ingest_queries import load_valid_edges
from prune_model import name, prune_panel_model


def edge_maps(spark, path):
    """Valid edges per panel as {(key_a, key_b): dg}, both orientations."""
    by_panel = defaultdict(dict)
    for r in load_valid_edges(spark, path).collect():
        a = (r.target_a, r.direction_a, r.pair_rank_a)
        b = (r.target_b, r.direction_b, r.pair_rank_b)
        by_panel[r.panel_id][(a, b)] = Decimal(r.dg)
    return by_panel


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    path = folder(request.param)
    return path, edge_maps(spark, path)


def model_rows(edges, threshold, **kw):
    rows = set()
    for panel, em in edges.items():
        survivors, _ = prune_panel_model(em, panel, Decimal(threshold), **kw)
        rows |= {(panel, *k, n) for k, n in survivors.items()}
    return rows


def spark_rows(df):
    return {tuple(r) for r in df.select("panel_id", "target", "direction", "pair_rank", "n").collect()}


def test_coverage_of_several_trials(spark, case):
    path, edges = case
    trials = (1, 2, 3, 7)
    result = P.prune(load_valid_edges(spark, path), trials=trials)
    got = {
        (r.panel_id, r.trial): (r.n_primers, r.n_slots, r.rounds)
        for r in result.coverage().collect()
    }
    want = {}
    for panel, em in edges.items():
        for t in trials:
            survivors, rounds = prune_panel_model(em, panel, Decimal(-9), trial=t)
            want[(panel, t)] = (len(survivors), len({k[:2] for k in survivors}), rounds)
    assert got == want
