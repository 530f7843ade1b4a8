"""The conversation trie against one built in plain Python, and places in groups that span many ranges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from panelsift.llm import prefix_trie
from panelsift.llm.places import deal_ranges, place_rows, running_before

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows: list[tuple], ids: set[int]) -> dict:
    turns = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv_id: tuple(t[2:] for t in sorted(own)) for conv_id, own in turns.items()}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    return {
        (min(own), len(path)): (
            min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path],
            sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(path)).encode()).hexdigest(),
        )
        for path, own in members.items()
    }


@pytest.fixture(scope="module")
def turns():
    """Made-up chats of few words, so that beginnings repeat; some are long, one is far longer than a block of columns."""
    draw = random.Random(1)
    lengths = [draw.choice([1, 2, 7, 8, 9, 17]) for _ in range(150)] + [300]
    rows = [(c, t, draw.choice("ab"), " ".join(draw.choices("xy", k=draw.randint(0, 1))), "") for c, n in enumerate(lengths) for t in range(n)]
    rows += [(200 + i, t, "a", "same words", "") for i in range(60) for t in range(8)]
    return rows + [(300, None, "a", None, ""), (300, None, None, "x", ""), (300, 2, "a", "x", ""), (300, 2, "a", "x", ""), (-7, 0, "a", "x", "")]


def found(nodes) -> dict:
    rows = nodes.collect()
    nodes_by_name = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(nodes_by_name) == len(rows)
    return nodes_by_name


def test_trie_equals_a_plain_one(spark, turns):
    given = spark.createDataFrame(turns, SCHEMA).repartition(7)
    listed = spark.createDataFrame([(900,), (901,)], "conv_id long")
    ids = {r[0] for r in turns}
    assert found(prefix_trie.build_trie(given, listed)) == plain_trie(turns, ids | {900, 901})


def test_heavy_parents_are_found_by_either_join(spark, turns, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HEAVY", 1)
    assert found(prefix_trie.build_trie(spark.createDataFrame(turns, SCHEMA))) == plain_trie(turns, {r[0] for r in turns})


def test_empty_tables_and_turnless_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build_trie(empty).collect() == []
    assert found(prefix_trie.build_trie(empty, spark.createDataFrame([(3,), (2,)], "conv_id long"))) == plain_trie([], {2, 3})


def test_places_in_groups_larger_than_a_range(spark):
    rows = [("hot", i * 31 % 1009, i) for i in range(1000)] + [(None, i, i) for i in range(30)] + [(f"g{i}", 0, i) for i in range(50)]
    given = spark.createDataFrame(rows, "name string, at long, value long").repartition(6)
    placed = place_rows(deal_ranges(given, ["name"], ["at"]), ["name"], ["at"])
    running = running_before(placed.selectExpr("*", "value AS total_before"), ["name"], "place", ["total_before"], ["value"]).collect()
    assert placed.groupBy("part").count().count() > 3
    groups, want = defaultdict(list), set()
    for name, at, value in rows:
        groups[name].append((at, value))
    for name, own in groups.items():
        total = mixed = 0
        for place, (at, value) in enumerate(sorted(own)):
            want.add((name, at, place, len(own), total, mixed))
            total, mixed = total + value, mixed ^ value
    assert {(r.name, r["at"], r.place, r.total, r.total_before, r.value) for r in running} == want
