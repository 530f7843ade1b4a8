"""The search over many trials and thresholds at once, against the brute-force model on small made-up panels."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from panelsift.operators import pruning as P
from prune_model import prune_panel_model

TRIALS, THRESHOLDS = range(1, 40), (-7, -9)
SCHEMA = (
    "panel_id long, target_a int, direction_a string, pair_rank_a int, "
    "target_b int, direction_b string, pair_rank_b int, dg decimal(9,4)"
)


def made_up_panels() -> dict[int, dict]:
    """Complete graphs with tied energies, and a panel whose only primers bind each other too strongly."""
    draw, panels = random.Random(4), {}
    for panel, targets in ((1, 4), (2, 6)):
        primers = [(t, d, r) for t in range(1, targets + 1) for d in ("LEFT", "RIGHT") for r in range(2)]
        edges = {}
        for i, a in enumerate(primers):
            for b in primers[:i]:
                edges[a, b] = edges[b, a] = Decimal(draw.choice([-2, -4, -6, -8, -9, -10, -11]))
        panels[panel] = edges
    a, b = (1, "LEFT", 0), (2, "RIGHT", 3)
    return panels | {3: {(a, b): Decimal(-12), (b, a): Decimal(-12)}}


@pytest.fixture(scope="module")
def search(spark):
    panels = made_up_panels()
    rows = [(panel, *a, *b, dg) for panel, edges in panels.items() for (a, b), dg in edges.items()]
    result = P.prune(spark.createDataFrame(rows, SCHEMA), trials=TRIALS, thresholds=THRESHOLDS)
    model = {
        (panel, threshold, trial): prune_panel_model(edges, panel, Decimal(threshold), trial=trial)
        for panel, edges in panels.items() for threshold in THRESHOLDS for trial in TRIALS
    }
    return result, model


def slots(primers) -> int:
    return len({key[:2] for key in primers})


def test_every_run_has_the_coverage_of_the_model(search):
    result, model = search
    got = {(r.panel_id, int(r.threshold), r.trial): (r.n_primers, r.n_slots, r.rounds) for r in result.coverage().collect()}
    assert got == {run: (len(kept), slots(kept), rounds) for run, (kept, rounds) in model.items()}


def test_coverage_makes_no_row_per_surviving_primer_and_run(search):
    # Only the list of all runs is unfolded, by word and by bit.
    assert search[0].coverage()._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 2


def test_thresholds_share_the_bits_of_a_trial(search):
    # 39 trials fit in one word, however many thresholds there are.
    assert [c for c in search[0].masks.columns if c[0] == "m"] == ["m0"]


def test_thresholds_differ_if_only_violating_slots_drop(spark):
    edges = made_up_panels()[2]
    rows = spark.createDataFrame([(2, *a, *b, dg) for (a, b), dg in edges.items()], SCHEMA)
    got = P.prune(rows, (1, 2), THRESHOLDS, P.PruneRule(violating_only=True)).coverage().collect()
    for r in got:
        kept, rounds = prune_panel_model(edges, 2, r.threshold, trial=r.trial, violating_only=True)
        assert (r.n_primers, r.n_slots, r.rounds) == (len(kept), slots(kept), rounds)
    assert len(got) == 4


def test_first_round_prepares_only_the_lowest_edges(spark, monkeypatch):
    prepared, prepare = [], P.prepare_edges
    monkeypatch.setattr(P, "prepare_edges", lambda edges: prepared.append(edges.count()) or prepare(edges))
    edges = made_up_panels()[2]
    P.first_round(spark.createDataFrame([(2, *a, *b, dg) for (a, b), dg in edges.items()], SCHEMA))
    lowest = {slot: min(dg for (a, _), dg in edges.items() if a[:2] == slot) for slot in {a[:2] for a, _ in edges}}
    assert prepared == [sum(dg == lowest[a[:2]] for (a, _), dg in edges.items())]


def test_best_trial_keeps_the_survivors_of_the_model(search):
    result, model = search
    got: dict = {}
    best = P.best_runs(result.coverage()).where("threshold = -9")
    for r in result.survivors(best).collect():
        got.setdefault((r.panel_id, r.trial), {})[r.target, r.direction, r.pair_rank] = r.n
    want = {}
    for panel in (1, 2, 3):
        trial = max(TRIALS, key=lambda t: (slots(model[panel, -9, t][0]), -t))
        if model[panel, -9, trial][0]:
            want[panel, trial] = model[panel, -9, trial][0]
    assert got == want


def test_survival_counts(search):
    result, model = search
    got = {(r.panel_id, r.target, r.direction, r.pair_rank): (r.n_survived, r.n_runs) for r in result.survival_counts().collect()}
    for (panel, *key), (survived, runs) in got.items():
        assert survived == sum(tuple(key) in kept for (p, _, _), (kept, _) in model.items() if p == panel)
        assert runs == len(TRIALS) * len(THRESHOLDS)
    assert len(got) == sum(len({a for a, _ in edges}) for edges in made_up_panels().values())
