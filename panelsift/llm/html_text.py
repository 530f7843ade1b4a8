"""Main text of web pages, found by a recurrent network over text blocks.

A page is read as the sequence of its text blocks.  Each block is described by
its open tags with their class and id names, by hashed words, and by a few
counts.  A bidirectional LSTM reads the sequence both ways, so that the whole
page decides on each block.

The network is trained on pages whose blocks are labelled by the HTML elements
made for this purpose (``article``, ``nav``, ``aside`` and so on), and on the
same blocks in made-up layouts that name the parts by class only.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the network learns from, at most; of each, that many blocks, spread over the whole page.
TRAINING_PAGES = 300
TRAINING_BLOCKS = 60
PATH_BUCKETS, WORD_BUCKETS, COUNTS, HIDDEN = 128, 32, 5, 16
FEATURES = PATH_BUCKETS + WORD_BUCKETS + COUNTS
#: Blocks of a page whose features are in memory at a time; the network's state goes on to the next ones.
STRETCH = 512
#: Pages whose blocks one task holds at a time.
PAGES_AT_ONCE = 500

#: Where a comment, a tag or a declaration starts.
_OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
#: The rest of a tag.  A quote counts as one only at the start of a value, and only if it is closed.
_ATTRIBUTES = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_PARTS = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page.
_SILENT = frozenset("script style noscript template title svg iframe object textarea select canvas".split())
#: Their closing tags.  What stands before these, such as ``i<n`` in a script, need not be markup.
_SILENT_ENDS = {name: re.compile(rf"</{name}(?![a-z0-9:-])[^>]*+(?:>|\Z)", re.I | re.A) for name in _SILENT}
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN, _ASIDE = frozenset(("article", "main")), frozenset("nav header footer aside form button dialog menu".split())
#: Names that parts of a page commonly have, for made-up training layouts.
_PART_NAMES = {
    "menu": "nav navbar menu navigation breadcrumb topnav tabs links",
    "header": "header masthead banner topbar site-header branding",
    "footer": "footer site-footer bottom copyright legal colophon",
    "sidebar": "sidebar aside related widget rail recommended popular",
    "notice": "notice cookie consent banner alert gdpr popup modal newsletter",
    "advert": "ad ads advert advertisement sponsored promo sponsor",
    "form": "form search login signup subscribe contact",
    "comments": "comments comment reply discussion respond thread disqus",
}
_MAIN_NAMES = "article content post entry main story body text article-body post-content entry-content"


@dataclass(frozen=True)
class Place:
    """What the open elements around a text say: their tags, their names after a dot, and whether it is main text."""

    marks: frozenset[str] = frozenset()
    main: bool = False

    def inside(self, tag: str, names: tuple[str, ...] = ()) -> Place:
        """The place within one more element; ``article`` and ``main`` hold main text but for parts set apart in them."""
        own = {tag, *("." + name for name in names)}
        main = tag in _MAIN or self.main and tag not in _ASIDE and "ad" not in names
        return self if own <= self.marks and main == self.main else Place(self.marks | own, main)


@dataclass
class Block:
    """One run of text between block-level tags; ``linked`` of its characters are in links."""

    text: str
    place: Place
    linked: int = 0


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order; references are decoded and white space runs become one space.

    Takes time in proportion to the page, whatever is left open in it.  A tag
    that the page ends in is no text.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, Place]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0
    well_formed = True

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][1] if stack else Place(), min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(name: str) -> None:
        """Close the innermost open element of this name, with all that is open inside it."""
        last = "" if opened[name] else name
        while last != name:
            last = stack.pop()[0]
            opened[last] -= 1

    while tag := _OPENING.search(page, at):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            linked += (tag.start() - at) * (opened["a"] > 0)
        name = (tag[2] or "").lower()
        if not name:
            comment = tag[0] == "<!--"
            end = page.find("-->" if comment else ">", tag.start() + 2)
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        rest = _ATTRIBUTES.match(page, tag.end()) if well_formed else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:  # quotes hide every later end of a tag, so from here on the next one counts
            well_formed = False
            end = page.find(">", tag.end())
            attributes, at = page[tag.end() : end], end + 1 or len(page)
        if name in _INLINE:
            if name in ("br", "img", "wbr"):
                pieces.append(" ")
                continue
        else:
            flush()
        if tag[1]:
            close(name)
        elif name in _SILENT:
            if not attributes.endswith("/"):
                end = _SILENT_ENDS[name].search(page, at)
                at = end.end() if end else len(page)
        elif name == "head":
            continue  # its closing tag is optional, and all its elements are silent or void
        elif name not in _VOID and not attributes.endswith("/"):
            if name not in _INLINE:
                close("p")  # a new block ends an open paragraph
            place = stack[-1][1] if stack else Place()
            if name not in _INLINE:
                names = " ".join(filter(None, (g for m in _NAMES.findall(attributes) for g in m))).lower() if attributes else ""
                place = place.inside(name, tuple(_PARTS.findall(names)))
            stack.append((name, place))
            opened[name] += 1
    pieces.append(page[at:])
    flush()
    return blocks


@lru_cache(maxsize=100_000)
def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % buckets


def describe(blocks: list[Block], first: int = 0, total: int | None = None) -> np.ndarray:
    """One row of features per block; the blocks are those from ``first`` on of a page that has ``total``."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    for i, block in enumerate(blocks):
        rows[i, [_bucket(name, PATH_BUCKETS) for name in block.place.marks]] = 1
        words = block.text.lower().split()
        places = np.bincount([_bucket(word, WORD_BUCKETS) for word in words], minlength=WORD_BUCKETS)
        rows[i, PATH_BUCKETS : PATH_BUCKETS + WORD_BUCKETS] = places / len(words)
        rows[i, -COUNTS:] = (
            np.log1p(len(words)) / 5,
            block.linked / len(block.text),
            block.text[-1] in ".!?:\"'”»",
            (first + i) / (total or len(blocks)),
            1,
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.weights = {}
        for way in ("on", "back"):
            self.weights[way] = random.normal(0, 0.15, (FEATURES + HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.15, (2 * HIDDEN, 1)).astype(np.float32)

    def _run(self, way: str, rows: np.ndarray, start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list]:
        """States of all steps of ``rows[step, page]``, and what training needs; ``start`` has the state and cell before."""
        steps, pages, _ = rows.shape
        state, cell = start or (np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32))
        given = rows @ self.weights[way][:FEATURES]
        states, kept = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            gates = given[t] + state @ self.weights[way][FEATURES:]
            take, forget, show = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, forget * cell + take * new
            kept.append((state, before, cell, take, forget, show, new))
            state = states[t] = show * np.tanh(cell)
        return states, kept

    @staticmethod
    def _reversed(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's own steps in reverse order; the padding stays behind them."""
        steps = np.arange(len(rows))[:, None]
        return rows[np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(len(lengths))]

    def scores(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds that a block is main text, per step and page."""
        on = self._run("on", rows)[0]
        back = self._reversed(self._run("back", self._reversed(rows, lengths))[0], lengths)
        return (np.concatenate([on, back], axis=2) @ self.weights["out"])[..., 0]

    def page_scores(self, blocks: list[Block]) -> np.ndarray:
        """As ``scores``, for one page of any length: each direction goes through it stretch by stretch."""
        total = np.zeros(len(blocks), np.float32)
        for way, turn, weights in (("on", 1, self.weights["out"][:HIDDEN]), ("back", -1, self.weights["out"][HIDDEN:])):
            reached = None
            for at in range(0, len(blocks), STRETCH)[::turn]:
                rows = describe(blocks[at : at + STRETCH], at, len(blocks))[::turn, None]
                states, kept = self._run(way, rows, reached)
                reached = states[-1], kept[-1][2]
                total[at : at + STRETCH] += (states[:, 0] @ weights)[::turn, 0]
        return total

    def _gradient(self, way: str, rows: np.ndarray, kept: list, errors: np.ndarray) -> np.ndarray:
        weights, total = self.weights[way], np.zeros_like(self.weights[way])
        to_state, to_cell = np.zeros_like(errors[0]), np.zeros_like(errors[0])
        for t in range(len(rows) - 1, -1, -1):
            state, before, cell, take, forget, show, new = kept[t]
            error, curve = errors[t] + to_state, np.tanh(cell)
            to_cell = to_cell + error * show * (1 - curve**2)
            gates = np.concatenate(
                [to_cell * new * take * (1 - take), to_cell * before * forget * (1 - forget), error * curve * show * (1 - show), to_cell * take * (1 - new**2)],
                axis=1,
            )
            total += np.concatenate([rows[t], state], axis=1).T @ gates
            to_state, to_cell = gates @ weights[FEATURES:].T, to_cell * forget
        return total

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Fit to pages of (features, labels) with Adam steps."""
        random = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(pages))
            for at in range(0, len(order), batch):
                chosen = [pages[i] for i in order[at : at + batch]]
                rows, lengths = _padded([features for features, _ in chosen])
                labels = _padded([known[:, None] for _, known in chosen])[0][..., 0]
                real = (np.arange(len(rows))[:, None] < lengths).astype(np.float32)
                on, kept_on = self._run("on", rows)
                turned = self._reversed(rows, lengths)
                back, kept_back = self._run("back", turned)
                states = np.concatenate([on, self._reversed(back, lengths)], axis=2)
                error = ((_sigmoid((states @ self.weights["out"])[..., 0]) - labels) * real / real.sum())[..., None]
                spread = error @ self.weights["out"].T
                slopes = {
                    "out": np.tensordot(states, error, ([0, 1], [0, 1])),
                    "on": self._gradient("on", rows, kept_on, spread[..., :HIDDEN]),
                    "back": self._gradient("back", turned, kept_back, self._reversed(spread[..., HIDDEN:], lengths)),
                }
                step += 1
                for name, slope in slopes.items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    self.weights[name] -= (rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, ``[step, page, feature]``, and their lengths."""
    lengths = np.array([len(page) for page in pages])
    rows = np.zeros((lengths.max(initial=1), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        rows[: len(page), i] = page
    return rows, lengths


def _made_up_page(random: np.random.Generator, main: list[str], other: list[str]) -> tuple[list[Block], np.ndarray]:
    """A training page with a random layout around known main text; parts go by element or by class."""
    parts = [str(p) for p in random.permutation(list(_PART_NAMES))[: random.integers(0, 8)]]
    elements = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}
    outer = [("html", ()), ("body", ())] + [("div", ())] * int(random.integers(0, 3))
    named = (str(random.choice(["div", "section", "article"])), tuple(_PARTS.findall(str(random.choice(_MAIN_NAMES.split())))))
    own = [[("article", ())], [("main", ())], [("main", ()), ("article", ())], [named], [named]][random.integers(0, 5)]
    heading = str(random.choice(["h1", "h1", "h2"]))
    blocks, labels = [], []

    def add(texts: list[str], path: list, label: int, links: bool) -> None:
        for i, text in enumerate(texts):
            plain = [] if not label and random.random() < 0.5 else [("p", ())]
            inner = [("ul", ()), ("li", ())] if links else [(heading, ())] if not i and (label or random.random() < 0.2) else plain
            place = reduce(lambda outside, element: outside.inside(*element), path + inner, Place())
            blocks.append(Block(text, place, len(text) if links else 0))
            labels.append(label)

    after = [p for p in parts if p in ("footer", "comments", "sidebar") or random.random() < 0.3]
    for part in [p for p in parts if p not in after] + [""] + after:
        if not part:
            cut = int(random.integers(1, len(main) + 1))
            add(main[:cut], [*outer, *own], 1, False)
            if random.random() < 0.3:  # a part set apart inside the article
                inside = str(random.choice(["advert", "sidebar", "notice", "comments", "form"]))
                name = tuple(_PARTS.findall(str(random.choice(_PART_NAMES[inside].split()))))
                apart = (elements[inside], ()) if inside in elements and random.random() < 0.5 else ("div", name)
                add(list(random.choice(other, 2)), [*outer, *own, apart], 0, False)
            add(main[cut:], [*outer, *own], 1, False)
            continue
        name = tuple(_PARTS.findall(str(random.choice(_PART_NAMES[part].split()))))
        holder = (elements[part], ()) if part in elements and random.random() < 0.5 else (str(random.choice(["div", "section"])), name)
        texts = list(random.choice(main if part == "comments" and random.random() < 0.5 else other, int(random.integers(1, 6))))
        add(texts, [*outer, holder], 0, part == "menu" or random.random() < 0.2)
    return blocks, np.array(labels, np.float32)


def _spread(rows: np.ndarray) -> np.ndarray:
    """At most ``TRAINING_BLOCKS`` of the rows, evenly from first to last."""
    return rows[np.unique(np.linspace(0, len(rows) - 1, TRAINING_BLOCKS).astype(int))] if len(rows) > TRAINING_BLOCKS else rows


def train_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit the network to at most ``sample`` pages, those with the smallest hash of their id.

    Pages without ``article`` or ``main`` are not learned from.  If no page can
    be, the network learns from made-up layouts of placeholder text alone.
    """
    rows = pages.where(F.col(html_col).isNotNull()).select(F.xxhash64(id_col).alias("order"), F.length(html_col).alias("n"))
    ends = [row.order for row in rows.orderBy("order").limit(sample).collect()]
    order = F.xxhash64(id_col), F.xxhash64(html_col)  # the same pages in the same order however the files are laid out
    chosen = pages.where(F.col(html_col).isNotNull() & (order[0] <= (ends[-1] if ends else 0))).orderBy(*order).select(html_col).limit(sample)
    random, learned, main, other = np.random.default_rng(0), [], [], []
    for (page,) in chosen.toLocalIterator():
        blocks = page_blocks(page)
        labels = np.array([block.place.main for block in blocks], np.float32)
        if labels.any():
            learned.append((_spread(describe(blocks)), _spread(labels)))
            main.append([b.text for b, label in zip(blocks, labels) if label][:TRAINING_BLOCKS])
            other += [b.text for b, label in zip(blocks, labels) if not label]
    main = main or [["Heading", "A first sentence of text.", "Another sentence, somewhat longer than the first."]]
    other = other or ["Home", "Contact", "All rights reserved"]
    for i in range(3 * sample):
        blocks, labels = _made_up_page(random, main[i % len(main)], other)
        rows = describe(blocks)
        if i % 2:  # other words, so that the layout decides as well
            words = slice(PATH_BUCKETS, PATH_BUCKETS + WORD_BUCKETS)
            rows[:, words] = rows[:, words][:, random.permutation(WORD_BUCKETS)]
        learned.append((_spread(rows), _spread(labels)))
    labeller = BlockLabeller()
    labeller.train(learned)
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """Main text of each page, one line per block."""
    blocks = [page_blocks(page) for page in pages]
    keep = [labeller.page_scores(own) if len(own) > STRETCH else np.zeros(len(own)) for own in blocks]
    short = sorted((i for i, own in enumerate(blocks) if 0 < len(own) <= STRETCH), key=lambda i: len(blocks[i]))
    for first in range(0, len(short), 256):
        group = short[first : first + 256]
        rows, lengths = _padded([describe(blocks[i]) for i in group])
        scores = labeller.scores(rows, lengths)
        for column, i in enumerate(group):
            keep[i] = scores[: lengths[column], column]
    return ["\n".join(block.text for block, score in zip(own, kept) if score > 0) for own, kept in zip(blocks, keep)]


def extract_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """All columns of ``pages``, with the main text as column ``text``; empty for a null or empty page."""

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        found: list[str] = []
        for at in range(0, len(texts), PAGES_AT_ONCE):
            found += main_texts([page or "" for page in texts[at : at + PAGES_AT_ONCE]], labeller)
        return pd.Series(found, dtype=object)

    return pages.withColumn("text", extract(F.col(html_col)))
