"""Each corpus operator on small tables made for the test, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsift.llm import exact_dedup, html_text, jaccard_groups, language_id, mixing, packing, repeats, suffix_tree, url_filters, vector_search

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def sentence(draw: random.Random, stems: str, n: int) -> str:
    return " ".join("".join(draw.choices(stems.split(), k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents in two invented languages, with copies, near copies, shared passages and odd rows."""
    draw, rows = random.Random(5), []
    stems = {"aa": "the and ing er th on", "bb": "der ung sch ein ich ver"}
    shared = sentence(draw, stems["aa"], 70)
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        rows.append((i, sentence(draw, stems[lang], draw.randint(1, 300)), lang, f"s{i % 4}", "x"))
    for i in range(60, 80):
        words = rows[i % 7][1].split()
        if i % 2 and len(words) > 60:
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, "  ".join(words), rows[i % 7][2], "s0", "x"))
    rows += [(80 + i, f"{sentence(draw, stems['aa'], 30)}\n{shared} {i}", "aa", None, "x") for i in range(6)]
    rows += [(90, None, None, None, None), (91, "", "aa", "s1", "x"), (92, " \t\n", "aa", "s1", "x"), (93, "123 !!", None, "s1", "x"), (94, "Ünïcode's <|endoftext|> TEXT", "bb", "s2", "x"), (95, "w " * 9000, "aa", "s2", "x")]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_language_is_found_on_held_out_texts(documents):
    learned = language_id.fit_dictionaries(documents.where("doc_id % 4 <> 2"))
    found = language_id.identify_languages(documents, learned).where("doc_id % 4 = 2 AND doc_id < 60").collect()
    long = [r for r in found if len(r.text) > 100]
    assert [r.doc_id for r in long if r.language.lang_pred != r.lang] == []
    odd = language_id.identify_languages(documents, learned).where("doc_id IN (90, 91, 92, 93)").collect()
    assert {(r.language.lang_pred, r.language.score) for r in odd} == {("und", 0.0)}
    kept = language_id.keep_identified(documents, learned)
    assert kept.columns == documents.columns and kept.where("doc_id IN (90, 91, 92, 93)").count() == 0


def test_exact_copies(documents, texts):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.find_copies(documents, digest_all=True).collect()} == expected
    twice = documents.unionByName(documents)
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(twice).collect()) == sorted(min(g) for g in groups.values())


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents(documents, texts, size, percent):
    sets, root = {}, {}
    for i, text, *_ in texts:
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
        root[i] = i

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    found = jaccard_groups.link_similar(documents, shingle_words=size, percent=percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), top(i)) for i, s in sets.items()} and len(found) == len(sets)


def test_similar_rows_are_dropped_by_text_where_ids_are_null_or_repeated(spark):
    draw = random.Random(4)  # made-up texts
    a, b, c, d = (sentence(draw, "the and ing er th on", 100) for _ in range(4))
    rows = [(1, a), (None, a + " more"), (None, b), (2, c), (3, d), (3, c + " more"), (None, None), (None, b + " more")]
    kept = [tuple(r) for r in jaccard_groups.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {r for r in kept if r[1] is None or not r[1].startswith(b)} == {(1, a), (2, c), (3, d), (None, None)}
    assert len(kept) == 5 and sum(r[1] in (b, b + " more") for r in kept if r[1]) == 1


def test_similar_sets_of_very_different_size(spark):
    words = [f"w{i}" for i in range(174)]  # 90 of 170 shingles
    rows = spark.createDataFrame([(1, " ".join(words[:94])), (2, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in jaccard_groups.link_similar(rows, percent=50).collect()} == {1}


def test_mix_comes_near_its_targets(documents):
    mixed = mixing.mix_sources(documents).collect()
    assert len(mixed) == documents.count() and sorted(mixed) == sorted(mixing.mix_sources(documents).collect())
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own) and own[0].source_size == sum(r.size for r in own)
    assert math.isclose(sum({r.source: r.target for r in mixed}.values()), sum(r.size for r in mixed))


def test_packing_is_an_exact_round_trip(documents, texts):
    path = packing.tokenizer_file("word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text, *_ in texts}
    sequences: dict[int, list[tuple[int, int]]] = {}
    pieces = packing.pack_documents(documents, path).collect()
    for r in pieces:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32 and r.start == 2048 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1 + math.ceil(1.1 * sum(map(len, ids.values())) / 2048)


def test_repeated_passages(documents, texts):
    first: dict[tuple[str, ...], int] = {}
    words = {i: WORDS.findall(text or "") for i, text, *_ in texts}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = set()
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        expected.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    found = repeats.remove_repeats(documents).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_text_scores(documents, texts):
    scored = {r.doc_id: r for r in suffix_tree.score_texts(documents, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), "\n"] for i, text, *_ in texts}
    counts = Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        r = scored[i]
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held_out = [r for i, r in scored.items() if i % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_only_blocks_found_again_lead_to_passages(spark):
    blocks = spark.createDataFrame([(1, 10), (2, 10), (1, 11), (1, 12), (1, 12)], "text_hash long, block long")
    met = spark.createDataFrame([(11,), (11,), (99,)], "block long")
    assert sorted(row.block for row in repeats.shared_blocks(blocks, met).collect()) == [10, 11]


def test_repeated_contexts_count_in_any_corpus(spark):
    draw = random.Random(8)  # made-up words; the pair "left right" stays equally frequent while the rest grows
    gains = []
    for n in (200, 3000):
        rows = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(1000))) for i in range(n)]
        rows += [(n + i, "left right") for i in range(5)] + [(-1, "left right")]
        scored = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 0)
        held_out = scored.where("doc_id = -1").first()
        gains.append(held_out.score - held_out.base_score)
    assert min(gains) > 5


@pytest.mark.parametrize("sizes", [{}, {"HEAD_ROWS": 10, "BLOCK_ROWS": 16, "QUERY_ROWS": 2, "QUERY_BLOCKS": 2}])
def test_top_products(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(vector_search, name, size)
    draw = np.random.default_rng(3)
    rows = [(i, np.floor(draw.normal(0, 60 * (1 + i % 5), 8)).tolist()) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (302, None), (303, [1.0, None]), (304, [float("nan")] * 8), (305, [float("inf")] * 8), (306, [900.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    good = {i: np.array([*v, *[0.0] * (8 - len(v))]) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in good if i % 50 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_url_rules_reach_aliases(spark):
    page = '<link href="https://bad.net/x" rel="canonical">'
    move = '<meta http-equiv="refresh" content="0; url=/good">'
    rows = [(1, "https://A.org/one", page), (2, "http://bad.net/x?q", ""), (3, "https://b.org/two", move), (4, None, page), (5, "nothing", None), (6, "https://ok.bad.net/en/1", page), (7, "https://b.org", "")]
    rules = spark.createDataFrame([("net", "/", "block"), ("ok.bad.net", "/en/", "allow")], "host string, path string, verdict string")
    found = url_filters.judge_pages(spark.createDataFrame(rows[:5] + rows[6:], "page_id long, url string, html string"), rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {
        1: ("a.org", "/one", None, "block"), 2: ("bad.net", "/x", "net/", "block"), 3: ("b.org", "/two", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 7: ("b.org", "", None, "allow"),
    }
    allowed = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert allowed.where("page_id = 1").first().verdict == "allow"


def alias_verdicts(spark, rows):
    rules = spark.createDataFrame([("bad.net", "/", "block")], "host string, path string, verdict string")
    found = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    return {r.page_id: r.verdict for r in found.collect()}


def test_url_aliases_differ_by_query_and_need_an_address(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [(1, "no address", canonical("https://bad.net/")), (2, "other", canonical("https://good.org/")), (3, "https://good.org/", ""), (4, None, "")]
    rows += [(5, "https://a.org/view?id=1&x=2", ""), (6, "https://a.org/view?id=2", ""), (7, "https://bad.net/7", canonical("http://A.org/view?id=1&amp;x=2#top"))]
    assert alias_verdicts(spark, rows) == {1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "block"}


def test_relative_redirects_reach_blocked_pages(spark):
    targets = {"de/new.html": "/a/de/new.html", "../x": "/x", "./y?u=http://z.org": "/a/y?u=http://z.org", "?q=1": "/a/b?q=1", "/r": "/r", "mailto:x": None}
    rows = [(i, f"https://h{i}.org/a/b", f'<meta http-equiv="refresh" content="0; url={target}">') for i, target in enumerate(targets)]
    rows.append((9, "https://h9.org", '<meta http-equiv="refresh" content="0;url=new">'))
    links = url_filters.alias_links(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {(f"https://h{i}.org/a/b", f"https://h{i}.org{to}") for i, to in enumerate(targets.values()) if to}
    assert {tuple(r) for r in links} == expected | {("https://h9.org", "https://h9.org/new")}
    rows = [(1, "https://a.org/", '<meta http-equiv="refresh" content="0; url=de/new.html">'), (2, "https://bad.net/2", '<link rel="canonical" href="https://a.org/de/new.html">')]
    assert alias_verdicts(spark, rows) == {1: "block", 2: "block"}


def test_main_text_of_held_out_pages(spark):
    draw, rows, expected = random.Random(9), [], {}
    for i in range(80):  # made-up pages
        body = [sentence(draw, "the and ing er th on", draw.randint(5, 40)) + "." for _ in range(draw.randint(1, 6))]
        menu = "".join(f"<li><a href=/{k}>{sentence(draw, 'the and', 1)}</a></li>" for k in range(5))
        rows.append((i, f"<head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul>{menu}</ul></nav><article><h1>{body[0]}</h1>" + "".join(f"<p>{b} &amp;\n <b>more</b></p>" for b in body[1:]) + "</article><footer>&copy; all rights</footer></body>"))
        expected[i] = "\n".join([body[0], *(f"{b} & more" for b in body[1:])])
    rows += [(80, None), (81, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train_labeller(pages.where("page_id < 50"), sample=50)).collect()}
    assert found[80] == found[81] == "" and sum(found[i] == expected[i] for i in range(50, 80)) >= 28


@pytest.mark.parametrize(
    "page",
    [
        "<body><script>for(i=0;i<n;i++)a[i]=0;</script><p>Text</p><script>b()</script></body>",
        "<body><SCRIPT>if (a<b) c = \"it's\"; <!-- </SCRIPT ><p>Text",
        "<head><title>t</title><meta charset=utf-8><body><p>Text</p>",
        "<head><title>t</title><style>p > a {}</style><p>Text</p>",
    ],
)
def test_page_text_after_scripts_and_open_heads(page):
    assert [block.text for block in html_text.page_blocks(page)] == ["Text"]


@pytest.mark.parametrize(
    "page,texts",
    [
        ("<p title=it's>First paragraph.</p><p>Second, don't drop.</p><p>Third.</p>", ["First paragraph.", "Second, don't drop.", "Third."]),
        ('<a href="x"">link</a>', ["link"]),
        ('<p title="a > b">Text</p><p title=">Open</p>', ["Text", "Open"]),
        ("<!-->a<!-- b -->c<p>d</p><a hr", ["ac", "d"]),
    ],
)
def test_quotes_in_tags_hide_no_text(page, texts):
    assert [block.text for block in html_text.page_blocks(page)] == texts


@pytest.mark.parametrize("piece", ["<a b ", "<a b='", '<a b=">"', "</script", "<b>x", "<div></p>x</i>"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    html_text.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20  # a quadratic reading takes many minutes


def test_long_pages_are_labelled_as_a_whole():
    draw = random.Random(2)  # a made-up page of more than two stretches
    parts = [f"<{tag}><p>{sentence(draw, 'the and ing', 4)}</p></{tag}>" for tag in draw.choices(["article", "nav", "div"], k=1200)]
    blocks, labeller = html_text.page_blocks("".join(parts)), html_text.BlockLabeller()
    whole = labeller.scores(html_text.describe(blocks)[:, None], np.array([1200]))[:, 0]
    assert len(blocks) == 1200 and np.allclose(labeller.page_scores(blocks), whole, atol=1e-5)


def test_empty_tables(documents):
    empty = documents.limit(0)
    assert exact_dedup.find_copies(empty).count() == 0 and jaccard_groups.link_similar(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0 and repeats.remove_repeats(empty).count() == 0
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0 and language_id.fit_dictionaries(empty) == {}
    assert packing.pack_documents(empty, packing.tokenizer_file("word_bpe_49k.json")).count() == 0
