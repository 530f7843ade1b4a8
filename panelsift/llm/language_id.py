"""Language identification by compression.

Each language gets a raw-content zstandard dictionary made of excerpts of its
own texts.  A text is compressed with every dictionary; the language whose
dictionary gives the fewest bytes wins.  The relative distance to the runner-up
is the margin, and a text whose margin is narrow is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Language of a text that is null or has no letter.
UNDETERMINED = "und"
#: Excerpts per language, and characters per excerpt: the bound of the sample a dictionary is made of.
EXCERPTS = 256
EXCERPT_CHARS = 500
#: Parts in which the excerpts of one language are ranked first, so that a common language does not wait for one task.
_SHARES = 32
#: Texts whose best and second-best sizes differ by less than this share are rejected.
MIN_MARGIN = 0.002

#: Maps every ASCII byte that is no lower-case letter to a space.
_TO_SPACE = bytes(b if b >= 128 or chr(b).islower() else 32 for b in range(256))
_CHUNK_BYTES = 4096
_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "window_log": 18,
    "hash_log": 14,
    "chain_log": 15,
    "search_log": 5,
    "target_length": 32,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}


def _letters(text: str) -> bytes:
    """Lower-case words without ASCII digits and signs; empty if the text has no letter at all."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split())
    if not words or words.isascii() or any(map(str.isalpha, text)):
        return words
    return b""


def fit_dictionaries(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    excerpts: int = EXCERPTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of the labelled rows.

    Each language gives at most ``excerpts`` rows, those with the smallest hash
    of their id, and of each text at most ``excerpt_chars`` characters from a
    hashed place.  Rows whose text or language is null give nothing; a language
    whose excerpts hold no letter is not learned.
    """
    text, order = F.col(text_col), F.xxhash64(F.col(id_col))
    room = F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1
    in_share = Window.partitionBy("lang", "share").orderBy("order", "excerpt")
    by_hash = Window.partitionBy("lang").orderBy("order", "excerpt")
    rows = (
        documents.where(text.isNotNull() & F.col(lang_col).isNotNull())
        .select(
            F.col(lang_col).alias("lang"),
            order.alias("order"),
            F.substring(text, (F.pmod(order, room) + 1).cast("int"), F.lit(excerpt_chars)).alias("excerpt"),
            (F.spark_partition_id() % _SHARES).alias("share"),
        )
        .withColumn("place", F.row_number().over(in_share))
        .where(F.col("place") <= excerpts)
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= excerpts)
        .orderBy("lang", "place")
        .collect()
    )
    content: dict[str, list[bytes]] = {}
    for row in rows:
        content.setdefault(row.lang, []).append(_letters(row.excerpt))
    joined = {lang: b" ".join(filter(None, parts)) for lang, parts in content.items()}
    return {lang: data for lang, data in joined.items() if data}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
    made = []
    for lang, data in dictionaries:
        content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=parameters)
        made.append((lang, zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language and margin of one text; a tie goes to the language that comes first."""
    letters = _letters(text) if text else b""
    if not letters or not dictionaries:
        return UNDETERMINED, 0.0
    chunks = [letters[i : i + _CHUNK_BYTES] for i in range(0, len(letters), _CHUNK_BYTES)]
    sizes = sorted((sum(len(c.compress(x)) for x in chunks), lang) for lang, c in _compressors(dictionaries))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def language_columns(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang_pred`` and ``score``, the margin between 0 and 1.

    The whole text is compressed, in chunks so that the dictionary keeps its
    weight in long texts.  A text that is null or has no letter gives ``und``
    and 0, as does every text when no language was learned.
    """
    content = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t, content) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", result: str = "language"
) -> DataFrame:
    """All rows and columns, with the struct of ``language_columns`` as column ``result``."""
    return documents.withColumn(result, language_columns(F.col(text_col), dictionaries))


def keep_identified(
    documents: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """The rows, with unchanged columns, whose language is clear.

    Dropped are texts without a letter and texts whose margin is below
    ``min_margin``, so texts that every dictionary compresses equally well.
    """
    found = language_columns(F.col(text_col), dictionaries)
    judged = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), found.alias("found"))
    clear = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_margin)
    return judged.where(clear).select("row.*")
