"""Licence scans against a plain word-by-word search, and licence expressions."""

from __future__ import annotations

import random
import re

import pytest

from panelsift.llm import licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_search(text: str | None) -> tuple:
    words, places = WORD.findall(lower(text or "")), []
    for phrase, label in queries.BASE_PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def made_up_texts() -> list[str | None]:
    """Texts invented for the test: notices among other words, with odd separators and cases."""
    draw = random.Random(3)
    pieces = ["CC BY", "cc-by", "General Public\nLicense", "all rights reserved", "All rights, reserved.", "cc", "by", "É", "license", "GNU", "x1", "\x00", "rights—reserved"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(60)]
    return [None, "", " \t", "cc by cc by", *texts, *texts[:3], "all rights reserved " * 5000]


def test_notices_equal_a_plain_search(spark, scratch):
    rows = list(enumerate(made_up_texts()))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = queries.license_notices(spark, scratch).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found}
    assert len(found) == len(rows) and got == {i: plain_search(text) for i, text in rows}
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize(
    ("expression", "labels", "strictness", "read"),
    [
        ("mit", {"mit"}, 0.2, "mit"),
        ("gpl-3.0-only or mit and cc-by-nc-4.0", {"gpl-3.0-only"}, 0.7, "gpl-3.0-only or mit and cc-by-nc-4.0"),
        ("(gpl-3.0-only or mit) and cc-by-4.0", {"mit", "cc-by-4.0"}, 0.3, "(gpl-3.0-only or mit) and cc-by-4.0"),
        ("gpl-2.0-only with classpath-exception-2.0", {"gpl-2.0-only"}, 0.5, "gpl-2.0-only with classpath-exception-2.0"),
        ("mit is the licence", {"mit"}, 0.2, "mit"),
        ("apache-2.0 and (", {"apache-2.0"}, 0.2, "apache-2.0 and ("),
        ("mit\nor gpl-3.0", {"mit"}, 0.2, "mit"),
    ],
)
def test_expressions(expression, labels, strictness, read):
    terms, stop = licenses.read_expression(expression.encode())
    assert terms.labels == labels and terms.strictness == pytest.approx(strictness) and expression[:stop] == read


def test_no_expression():
    assert [licenses.read_expression(text)[0] for text in (b"", b"or mit", b")", b"((")] == [None] * 4


def test_tags_lead_to_expressions_and_other_columns_stay(spark):
    text = "# SPDX-License-Identifier: GPL-2.0-only OR MIT\ncode\n// spdx-license-identifier: (ISC"
    rows = spark.createDataFrame([(text, "kept", "kept too")], "text string, notices string, labels string")
    (row,) = licenses.scan_licenses(rows).collect()
    assert (row.notices, row.labels) == ("kept", "kept too")
    assert row.licenses.expressions == ["gpl-2.0-only or mit", "(isc"] and row.licenses.labels == ["isc", "mit"]
