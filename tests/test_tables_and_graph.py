"""Stored tables, exported files, streamed counts, components and set comparison, against small independent models."""

from __future__ import annotations

import glob
import os
import random

from pyspark.sql import functions as F

from folders import folder
from panelsift.operators import ingest as I
from panelsift.operators import sets as S
from panelsift.operators.components import connected_components
from panelsift.sources.sinks import store_table, write_named_files
from panelsift.sources.tables import Tables


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1002), (1001, 1002), (7, 7), (None, 3)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys((1000, 1001, 1002), 1000)}


def test_stored_table_keeps_types_and_empty_tables(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "panel_id long, name string")
    for data, path in ((rows, f"{scratch}/two"), (rows.limit(0), f"{scratch}/none")):
        stored = store_table(data, path)
        assert stored.schema == rows.schema and sorted(stored.collect()) == sorted(data.collect())


def test_named_files_hold_all_lines_in_order(spark, scratch):
    lines = spark.range(500).select((F.col("id") % 2).alias("k"), F.col("id").alias("line_no"), F.concat(F.lit("l"), "id").alias("line"))
    write_named_files(lines, "k", ["line_no"], scratch, "file_{}.txt".format)
    for k in (0, 1):
        with open(f"{scratch}/file_{k}.txt") as file:
            assert file.read() == "".join(f"l{i}\n" for i in range(k, 500, 2))


def test_set_diff_matches_a_plain_comparison(spark):
    table = Tables(spark, folder("odd")).panel_sets
    members, saved = {}, {}
    for r in table.collect():
        direction = (r.direction or "").strip().upper()
        if direction in ("LEFT", "RIGHT"):
            members.setdefault((r.panel_id, r.set_id), {}).setdefault((r.target, direction), set()).add(r.pair_rank)
            saved[r.panel_id, r.set_id] = max(saved.get((r.panel_id, r.set_id), r.saved_at), r.saved_at)
    expected = set()
    for a in members:
        for b in members:
            if a[0] == b[0] and (saved[a], a[1]) < (saved[b], b[1]):
                for slot in members[a].keys() | members[b].keys():
                    old, new = members[a].get(slot, set()), members[b].get(slot, set())
                    gone, come = sorted(old - new), sorted(new - old)
                    for i in range(max(len(gone), len(come))):
                        x, y = gone[i] if i < len(gone) else None, come[i] if i < len(come) else None
                        expected.add((a[0], a[1], b[1], *slot, "added" if x is None else "removed" if y is None else "swapped", x, y))
    rows = [tuple(r) for r in S.set_diff(table).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
