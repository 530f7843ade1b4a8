"""Reading the stored tables of a deployment.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the scan of whatever a query really uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "panels",
    "primer_candidates",
    "dimer_scores",
    "panel_sets",
    "set_edits",
    "fasta_lines",
    "bound_profiles",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).dimer_scores``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
