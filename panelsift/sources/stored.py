"""What a job leaves behind so that the next run need not begin again.

A job's folder is named by a fingerprint of its input and settings, so the same
job finds its finished stages after a stop and a changed input starts afresh.
Tables that grow by merges keep their versions: readers see the old one until
the new one is complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelsift import __version__
from panelsift.session import shared_folder

#: Merges after which a table's parts are written together as one.
MAX_PARTS = 16


def fingerprint(spark: SparkSession, paths: Sequence[str], settings: dict | None = None) -> str:
    """Digest of the names, sizes and times of all files below ``paths``, the settings and the library's version."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime")
    seen = files.agg(F.count("*"), F.bit_xor(mark), F.sum("length")).first()
    content = json.dumps([*paths, *map(str, seen), __version__, settings or {}], sort_keys=True)
    return sha256(content.encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, paths: Sequence[str], **settings: object) -> str:
    """The folder of a job over these input paths, the same for every run until input or settings change."""
    return f"{shared_folder(spark)}/panelsift-{job}-{fingerprint(spark, paths, settings)}"


class Record:
    """A small JSON file in any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._read = jvm.org.apache.commons.io.IOUtils.toString
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self) -> dict | None:
        """The content, or None if there is none or its writing was cut short."""
        if not self._files.exists(self._path):
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(self._read(stream, "UTF-8"))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write(self, content: dict) -> None:
        stream = self._files.create(self._path, True)
        stream.write(json.dumps(content).encode())
        stream.close()


class StagedJob:
    """Stages of a job, each kept in ``folder`` once it has finished."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _record(self, name: str) -> Record:
        return Record(self.spark, f"{self.folder}/finished/{name}.json")

    def is_finished(self, name: str) -> bool:
        return self._record(name).read() is not None

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """The stage's table: read if an earlier run finished it, else built and stored.

        Each attempt writes to a folder of its own, so what a stopped run left is never read.
        """
        record = self._record(name)
        done = record.read()
        if done is None:
            rows = build()
            done = {"path": f"{self.folder}/{name}/{uuid.uuid4().hex[:12]}", "schema": rows.schema.jsonValue()}
            dealt = rows.hint("rebalance", *map(F.col, partition_by)) if partition_by else rows
            dealt.write.partitionBy(*partition_by).parquet(done["path"])
            record.write(done)
        schema = StructType.fromJson(done["schema"])
        return self.spark.read.schema(schema).parquet(done["path"]).select(*schema.names)

    def once(self, name: str, action: Callable[[], object]) -> None:
        """Run an action, such as an export, unless an earlier run finished it; it must stand being cut short and repeated."""
        record = self._record(name)
        if record.read() is None:
            action()
            record.write({})


class VersionedTable:
    """A table of one row per key that grows by merges.

    ``pick`` chooses the row that stays among rows of one key, whatever their
    order.  A version is a list of parts.  A merge writes one part with the rows
    that are new or win, then names it in the record; until then readers see the
    version before.  After ``MAX_PARTS`` merges all rows are written together.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], pick: Callable[[DataFrame], DataFrame], partition: str = "panel_id"):
        self.spark, self.path, self.key, self.pick, self.partition = spark, path.rstrip("/"), list(key), pick, partition
        self._record = Record(spark, f"{self.path}/current.json")

    def read(self) -> DataFrame | None:
        """The current version, or None before the first merge."""
        current = self._record.read()
        return current and self._rows(current)

    def _rows(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        parts = [self.spark.read.schema(schema).parquet(part).select(*schema.names) for part in version["parts"]]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.pick(rows).select(*schema.names) if len(parts) > 1 else rows

    def _write(self, rows: DataFrame) -> str:
        part = f"{self.path}/parts/{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", F.col(self.partition)).write.partitionBy(self.partition).parquet(part)
        return part

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge rows and return the new version; merging the same rows again leaves the table as it is."""
        updates = self.pick(updates).select(*updates.columns)
        current = self._record.read()
        if current is None:
            version = {"parts": [self._write(updates)], "schema": updates.schema.jsonValue()}
        else:
            stored = self._rows(current).select(*updates.columns)
            # The files say little about the size of the rows in memory, so these are not broadcast.
            touched = stored.join(updates.select(*self.key).hint("merge"), self.key, "left_semi")
            part = self._write(self.pick(touched.unionByName(updates)).select(*updates.columns).exceptAll(touched))
            if self.spark.read.schema(updates.schema).parquet(part).isEmpty():
                return stored
            version = {"parts": [*current["parts"], part], "schema": updates.schema.jsonValue()}
            if len(version["parts"]) > MAX_PARTS:
                version["parts"] = [self._write(self._rows(version))]
        self._record.write(version)
        return self._rows(version)
