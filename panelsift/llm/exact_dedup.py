"""Exact duplicates by progressive refinement.

Texts are compared in steps, each only among the rows that the step before
could not tell apart: length, then a hash of the first characters, then a hash
of the full text.  Texts never move; only ids, lengths and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsift.llm.frames import join_null_safe, store, whole_rows

#: Characters under the prefix hash.
PREFIX_CHARS = 200
#: Buckets that lengths, and then lengths with prefix hashes, fall into; bounds what is broadcast at 8 bytes each.
BUCKETS = 1 << 20


def normalised(text: Column) -> Column:
    """Runs of space, tab, newline, vertical tab, form feed and return become one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bucket(*values: Column) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(BUCKETS))


def _repeated(rows: DataFrame, *values: Column) -> DataFrame:
    """Buckets of the values that several rows share."""
    names = [f"value{i}" for i in range(len(values))]
    counts = rows.select(*(value.alias(name) for name, value in zip(names, values))).groupBy(*names).count()
    return counts.where("count > 1").select(_bucket(*names).alias("bucket")).distinct()


def find_copies(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    digest_all: bool = False,
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they agree after ``normalised``.  Of a group of equal
    texts the smallest id is ``keep_id``, null only if all ids are null; rows
    that repeat this id are all marked ``kept``.  ``text_sha256`` is the digest
    of the normalised text.  It is null where length and prefix already show
    that no other text is equal, unless ``digest_all`` asks for it everywhere.
    """
    # As a generator's output the text is normalised once per row, not once per use.
    rows = documents.select(F.col(id_col).alias("doc_id"), F.explode(F.array(normalised(F.col(text_col)))).alias("text"))
    length, shape = F.length("text"), [F.length("text"), F.xxhash64(F.substring("text", 1, prefix_chars))]
    repeated_lengths = _repeated(rows, length)
    same_length = rows.withColumn("bucket", _bucket(length)).join(F.broadcast(repeated_lengths), "bucket", "left_semi")
    surviving = _repeated(same_length, *shape)
    rows = rows.withColumn("bucket", _bucket(*shape))
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    digests = store(
        rows.join(F.broadcast(surviving.withColumn("open", F.lit(True))), "bucket", "left")
        .select(
            "doc_id",
            (F.lit(True) if digest_all else F.col("open")).alias("digested"),
            F.coalesce("open", F.lit(False)).alias("open"),
            "text",
        )
        .select("doc_id", "open", F.when(F.col("digested"), digest).alias("text_sha256")),
        "digests",
    )
    groups = (
        digests.where("open")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .withColumn("grouped", F.lit(True))
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("grouped").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with unchanged columns, without exact copies of a text.

    Of equal texts the row with the smallest id stays.  Of rows that repeat
    this id and text, one stays.
    """
    copies = find_copies(documents, id_col, text_col)
    dropped = copies.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    repeated = copies.where("kept AND group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    listed = dropped.unionByName(repeated.select("doc_id", "text_sha256"))
    rows = whole_rows(documents, id_col)
    alone = join_null_safe(rows, listed.select("doc_id"), "doc_id", "left_anti")
    digest = F.sha2(F.encode(normalised(F.col(f"row.`{text_col}`")), "UTF-8"), 256)
    others = join_null_safe(rows, listed.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("text_sha256", digest)
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy(F.lit(0))
    stay = (
        join_null_safe(others, dropped.withColumn("dropped", F.lit(True)), ["doc_id", "text_sha256"], "left")
        .where("dropped IS NULL")
        .withColumn("place", F.row_number().over(same_row))
        .where("place = 1")
    )
    return alone.select("row.*").unionByName(stay.select("row.*"))
