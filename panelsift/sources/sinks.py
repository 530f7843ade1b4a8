"""Writers: partitioned tables with idempotent upserts, CSV per set and named FASTA files.

Every writer can be rerun after a failure: upserts keep one winner per key by
an order-independent rule, and per-batch or per-partition outputs are
overwritten as a whole.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsift.session import materialize, path_exists

PARTITION = "panel_id"


def write_partitioned(df: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are brought together by partition; adaptive execution splits a large one over several tasks.
    """
    (
        df.hint("rebalance", F.col(partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def store_table(df: DataFrame, path: str, partition: str = PARTITION) -> DataFrame:
    """Write ``df`` partitioned and read it back with its own column types, also if it is empty."""
    write_partitioned(df, path, partition)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    pick: Callable[[DataFrame], DataFrame],
    partition: str = PARTITION,
) -> None:
    """Merge ``updates`` into the table at ``path``: ``pick`` keeps one winner per key.

    Only partitions touched by the updates are read and rewritten.  The merged
    rows are checkpointed before the write, so the table is never read while it
    is being replaced; rerunning the same merge leaves the table unchanged.
    """
    columns = updates.columns
    if path_exists(spark, path):
        touched = updates.select(partition).distinct()
        stored = spark.read.parquet(path).join(touched, partition, "left_semi").select(*columns)
        merged = pick(stored.unionByName(updates)).select(*columns)
    else:
        merged = pick(updates).select(*columns)
    write_partitioned(materialize(merged), path, partition)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing a replay of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_named_files(
    df: DataFrame,
    key: str,
    order: list[str],
    out_dir: str,
    file_name: Callable[[str], str],
    fmt: str = "text",
    header: bool = False,
) -> list[str]:
    """Write one file per value of ``key`` named ``file_name(value)`` inside ``out_dir``.

    Rows are spread by key, sorted within each task and written by Spark into
    a staging folder inside ``out_dir``; each key's single part file is then
    renamed.  Only names are handled on the driver, never rows.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging"
    payload = [c for c in df.columns if c not in (key, *order)] if fmt == "csv" else ["line"]
    writer = (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .select(key, *payload)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .partitionBy(key)
    )
    if fmt == "text":
        writer.option("lineSep", "\n").text(staging)
    else:
        writer.option("header", str(header).lower()).csv(staging)
    root, fs = _hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    written = []
    for status in fs.listStatus(root):
        part_dir = status.getPath()
        name = part_dir.getName()
        if not status.isDirectory() or "=" not in name:
            continue
        value = name.split("=", 1)[1]
        parts = [s.getPath() for s in fs.listStatus(part_dir) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"{len(parts)} part files for {value} in {staging}; expected one")
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{file_name(value)}")
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(parts[0], target)
        written.append(str(target))
    fs.delete(root, True)
    return sorted(written)
