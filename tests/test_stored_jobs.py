"""Jobs that resume after a stop, and stored tables that change from one version to the next."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from folders import folder
from panelsift.functions.keys import EDGE
from panelsift.sources import stored
from panelsift.sources.stored import Record, VersionedTable, job_folder


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def test_job_folder_follows_input_and_settings(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.range(3).write.parquet(path)
    first = job_folder(spark, "job", [path], limit=1)
    assert first == job_folder(spark, "job", [path], limit=1) != job_folder(spark, "job", [path], limit=2)
    spark.range(1).write.mode("append").parquet(path)
    assert job_folder(spark, "job", [path], limit=1) != first


def latest(rows):
    return rows.groupBy("panel_id", "key").agg(F.max(F.struct("at", "value")).alias("w")).select("panel_id", "key", "w.at", "w.value")


def test_merges_switch_versions_as_a_whole(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/table", ["panel_id", "key"], latest)

    def frame(*rows):
        return spark.createDataFrame(rows, "panel_id long, key long, at long, value string")

    def content():
        return {tuple(r) for r in table.read().collect()}

    assert table.read() is None
    table.merge(frame((1, 1, 5, "a"), (1, 1, 4, "older"), (2, 1, 1, "b")))
    assert content() == {(1, 1, 5, "a"), (2, 1, 1, "b")}
    version = Record(spark, f"{scratch}/table/current.json").read()
    table.merge(frame((1, 1, 3, "late"), (2, 1, 1, "b")))
    assert Record(spark, f"{scratch}/table/current.json").read() == version
    with monkeypatch.context() as patch:
        patch.setattr(Record, "write", stop)
        with pytest.raises(Stopped):
            table.merge(frame((1, 1, 9, "never seen")))
    assert content() == {(1, 1, 5, "a"), (2, 1, 1, "b")}
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    table.merge(frame((1, 1, 6, "new"), (3, 1, 1, "c")))
    table.merge(frame((3, 1, 2, "d")))
    assert content() == {(1, 1, 6, "new"), (2, 1, 1, "b"), (3, 1, 2, "d")}
    assert len(Record(spark, f"{scratch}/table/current.json").read()["parts"]) == 1
