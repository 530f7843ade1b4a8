"""Licence notices, identifier tags and licence expressions in whole texts.

One Aho-Corasick pass over the words of a text finds every notice phrase and
every tag that announces a licence expression.  The expression behind a tag,
such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, is read with
two stacks: operands wait until an operator of lower rank follows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases in lower-case words, the label each stands for, and how strictly it binds: 0 free, 1 nothing allowed.
NOTICES = (
    ("public domain", "public-domain", 0.0),
    ("mit license", "mit", 0.2),
    ("permission is hereby granted free of charge", "mit", 0.2),
    ("bsd license", "bsd", 0.2),
    ("redistribution and use in source and binary forms", "bsd", 0.2),
    ("apache license", "apache", 0.2),
    ("cc by", "cc-by", 0.3),
    ("creative commons attribution", "cc-by", 0.3),
    ("cc by sa", "cc-by-sa", 0.5),
    ("mozilla public license", "mpl", 0.5),
    ("lesser general public license", "lgpl", 0.5),
    ("general public license", "gpl", 0.7),
    ("affero general public license", "agpl", 0.8),
    ("cc by nc", "cc-by-nc", 0.8),
    ("cc by nd", "cc-by-nd", 0.8),
    ("all rights reserved", "reserved", 1.0),
)
#: Words of the tags that a licence expression follows, up to the end of the line.
TAGS = ("spdx license identifier", "license expression")
#: Strictness of identifiers in expressions, by how they begin; the first that fits counts.
IDENTIFIERS = (
    ("cc0", 0.0), ("unlicense", 0.0), ("0bsd", 0.0), ("mit", 0.2), ("bsd", 0.2), ("apache", 0.2), ("isc", 0.2), ("zlib", 0.2),
    ("cc-by-nc", 0.8), ("cc-by-nd", 0.8), ("cc-by-sa", 0.5), ("cc-by", 0.3), ("mpl", 0.5), ("epl", 0.5), ("lgpl", 0.5),
    ("gpl", 0.7), ("agpl", 0.8),
)
#: Strictness of a notice or identifier that is not listed, and what an exception takes off.
UNLISTED, EXCEPTION = 0.5, 0.2

_RANK = {"or": 1, "and": 2, "with": 3}
#: Bytes that are not part of a word: ASCII other than digits and lower-case letters.
_SEPARATORS = bytes(b if b > 0x7F or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TOKEN = re.compile(rb"[()]|[a-z0-9][a-z0-9.+:-]*|\n")

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))),
        ("expressions", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("strictness", pa.float64()),
    ]
)
_RESULT_DDL = (
    "n_words long, notices array<struct<phrase:string,label:string,n:long,first:long,last:long>>, "
    "expressions array<string>, labels array<string>, strictness double"
)


@dataclass(frozen=True)
class Terms:
    """What (part of) a licence expression asks for."""

    labels: frozenset[str]
    strictness: float


def _operand(identifier: str) -> Terms:
    strictness = next((s for start, s in IDENTIFIERS if identifier.startswith(start)), UNLISTED)
    return Terms(frozenset([identifier]), strictness)


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "and":
        return Terms(left.labels | right.labels, max(left.strictness, right.strictness))
    if operator == "or":
        return min(left, right, key=lambda terms: terms.strictness)
    return Terms(left.labels, max(left.strictness - EXCEPTION, 0.0))


def read_expression(text: bytes, start: int = 0) -> tuple[Terms | None, int]:
    """Terms of the licence expression at ``start`` of a lower-case text, or None, and where reading stopped.

    ``with`` binds before ``and``, ``and`` before ``or``.  Both sides of ``and``
    count; of ``or`` the freer side counts, the left one on a tie.  Reading
    stops where the expression or the line does: an operator without a right side
    and brackets that stay open are left out.
    """
    operands: list[Terms] = []
    operators: list[str] = []

    def reduce() -> None:
        right = operands.pop()
        operands.append(_apply(operators.pop(), operands.pop(), right))

    expects_operand, stop = True, start
    for match in _TOKEN.finditer(text, start):
        token = match[0].decode()
        if token == "\n":
            break
        if expects_operand:
            if token == "(":
                operators.append(token)
            elif token == ")" or token in _RANK:
                break
            else:
                operands.append(_operand(token))
                expects_operand = False
        elif token == ")":
            if "(" not in operators:
                break
            while operators[-1] != "(":
                reduce()
            operators.pop()
        elif token in _RANK:
            while operators and _RANK.get(operators[-1], 0) >= _RANK[token]:
                reduce()
            operators.append(token)
            expects_operand = True
        else:
            break
        stop = match.end()
    if expects_operand:
        while operators and operators.pop() == "(":
            pass
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            reduce()
    return (operands[0] if operands else None), stop


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for index, phrase in enumerate(phrases):
        automaton.add_word(f" {phrase} ", (index, len(phrase.split())))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, notices: tuple[tuple[str, str, float], ...]) -> dict:
    """Findings in one text, with the fields of ``scan_licenses``."""
    content = (text or "").encode().lower()
    words = content.translate(_SEPARATORS).split()
    line = f" {b' '.join(words).decode()} "
    phrases = (*(notice[0] for notice in notices), *TAGS)
    places: dict[int, list[int]] = {}
    tagged: list[int] = []
    spaces = read = 0
    for end, (index, length) in _automaton(phrases).iter(line):
        spaces += line.count(" ", read, end + 1)
        read = end + 1
        start = spaces - 1 - length
        if index >= len(notices):
            tagged.append(start + length - 1)
        elif index in places:
            places[index][0] += 1
            places[index][2] = start
        else:
            places[index] = [1, start, start]
    found = [(*notices[index], *places[index]) for index in sorted(places)]
    expressions, terms = [], []
    if tagged:
        ends, stop = [word.end() for word in _WORD.finditer(content)], 0
        for word in tagged:
            start = ends[word]
            if start >= stop:
                read_terms, stop = read_expression(content, start)
                if read_terms:
                    expressions.append(content[start:stop].decode().lstrip(" \t:\"'"))
                    terms.append(read_terms)
    labels = {label for _, label, *_ in found}.union(*(t.labels for t in terms))
    return {
        "n_words": len(words),
        "notices": [dict(zip(("phrase", "label", "n", "first", "last"), (phrase, label, *place))) for phrase, label, _, *place in found],
        "expressions": expressions,
        "labels": sorted(labels),
        "strictness": max([strictness for _, _, strictness, *_ in found] + [t.strictness for t in terms], default=0.0),
    }


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] | None = None, text_col: str = "text", result: str = "licenses"
) -> DataFrame:
    """All rows and columns, with the findings of each whole text as struct ``result``.

    * ``n_words``: words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case;
    * ``notices``: per phrase found its label, number of places and first and last start, in words from 0;
    * ``expressions``: what stands behind the tags, as far as it can be read;
    * ``labels``: distinct labels of notices and expressions, sorted;
    * ``strictness``: that of the strictest notice or expression, 0 if there is none.

    ``phrases`` adds phrases, in lower-case words, with their labels; one that
    ``NOTICES`` has gets the label given here.  A null text counts as empty.  A
    column that is already called ``result`` is replaced.
    """
    known = {phrase: (label, strictness) for phrase, label, strictness in NOTICES}
    for phrase, label in (phrases or {}).items():
        known[phrase] = (label, known.get(phrase, (label, UNLISTED))[1])
    notices = tuple((phrase, *rest) for phrase, rest in known.items())

    @F.arrow_udf(_RESULT_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py(), notices) for text in texts], RESULT)

    return documents.withColumn(result, scan(F.col(f"`{text_col}`").cast("string")))
