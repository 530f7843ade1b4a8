"""Session helpers: configuration and durable scratch space.

Iterative operators (pruning, repair, connected components) cut their lineage
every round.  They write to the shared folder named by ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelsift", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the operators are written for (UTC, AQE, no UI).

    ``driver_memory`` only takes effect when this call starts the JVM; in local
    mode the driver heap is also the executors' heap.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a shared folder; iterative operators checkpoint every round"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelsift-ckpt-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """Where jobs keep what later runs use: the folder that the configuration names, else this session's checkpoint folder."""
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    return (configured or checkpoint_dir(spark)).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint folder for tables written by one run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/panelsift-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    An eager checkpoint runs one job to compute the rows and a second to write
    them; persisting first lets the second job read the cached blocks instead
    of computing ``df`` again.  The cache is released once the files exist.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def store(rows: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write ``rows`` to a fresh scratch folder and read them back, also if there are none.

    Unlike a checkpoint, the result has file sizes, by which Spark plans its
    joins, and needs no second pass.  ``folders`` names columns to split the
    files by.
    """
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.partitionBy(*folders).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Rows that one task can sort in memory.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, *key: str, n_rows: int = 0, near: bool = False) -> DataFrame:
    """Rows over all shuffle partitions, for a step whose work or output says more than their size in bytes.

    If there are more than ``ROWS_PER_TASK`` of the expected ``n_rows`` for each
    partition, there are more partitions instead.  ``near`` puts neighbours in
    the order of the key into the same partition, which takes a second look at
    the rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = rows.repartitionByRange if near else rows.repartition
    return deal(max(partitions, -(-n_rows // ROWS_PER_TASK)), *key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "build_session",
    "checkpoint_dir",
    "shared_folder",
    "scratch_path",
    "materialize",
    "store",
    "spread",
    "path_exists",
]
