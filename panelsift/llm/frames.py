"""Joins whose keys may be null, and tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsift.session import store

__all__ = ["join_null_safe", "store", "whole_rows"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null matches null; the result has the key columns of ``left`` alone."""
    keys = [keys] if isinstance(keys, str) else keys
    other = {key: f"_{key}_of_right" for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(other[key])) for key in keys]
    return left.join(right.withColumnsRenamed(other), matches, how).drop(*other.values())


def whole_rows(documents: DataFrame, id_col: str) -> DataFrame:
    """Columns ``row``, a struct of all columns, and ``doc_id``; so no other column can clash in a join."""
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    return documents.select(row.alias("row"), F.col(f"`{id_col}`").alias("doc_id"))
