"""Ready-made corpus queries; each takes ``(spark, folder)`` and reads ``<table>.parquet`` there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsift.llm import exact_dedup, html_text, jaccard_groups, language_id, licenses, mixing, packing, repeats, suffix_tree, url_filters, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    dictionaries = language_id.fit_dictionaries(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"), digest_all=True)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return jaccard_groups.link_similar(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    vector = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(x.cast("double") * 256).cast("double")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector.alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL and its aliases."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return url_filters.judge_pages(_table(spark, folder, "pages"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train_labeller(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    scored = suffix_tree.score_texts(_table(spark, folder, "documents"), _fold(5) != 1)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *columns)


#: Notice phrases that are counted by themselves, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions of every document; the places of three common phrases are counted."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"), BASE_PHRASES)
    base = F.filter("licenses.notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    rows = found.select("doc_id", "licenses", base.alias("base"))
    return rows.select(
        "doc_id",
        "licenses.n_words",
        F.aggregate("base.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_base"),
        F.array_min("base.first").alias("first_word"),
        F.array_max("base.last").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        F.col("licenses.strictness").alias("score"),
        F.array_join("licenses.expressions", "; ").alias("expressions"),
    )
