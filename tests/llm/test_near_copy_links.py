"""A group of near copies close to the threshold must give links in proportion to its size."""

from __future__ import annotations

import random

import pytest

from panelsift.llm import jaccard_groups


def near_copies(count: int) -> list[tuple[int, str]]:
    """Made-up documents: one text of 300 words in which each has three words of its own."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for doc_id in range(count):
        own = list(words)
        for place in draw.sample(range(300), 3):
            own[place] = f"own{doc_id}x{place}"
        rows.append((doc_id, " ".join(own)))
    return rows


@pytest.mark.parametrize("count", [100, 200])
def test_links_grow_with_the_group(spark, count, monkeypatch):
    found = []
    opened = jaccard_groups._open_groups

    def counted(*args):
        links = opened(*args)
        found.append(links.count())
        return links

    monkeypatch.setattr(jaccard_groups, "_open_groups", counted)
    rows = near_copies(count)
    given = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_groups.link_similar(given, shingle_words=3, percent=90).collect()}
    shingles = [{tuple(words[i : i + 3]) for i in range(298)} for words in (text.split() for _, text in rows)]
    component = list(range(count))
    for a in range(count):
        for b in range(a):
            if component[a] != component[b] and 100 * len(shingles[a] & shingles[b]) >= 90 * len(shingles[a] | shingles[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    assert got == dict(enumerate(component)) and sum(found) <= 2 * count
