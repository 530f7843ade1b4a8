"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  Hashing works on the UTF-8 bytes of many
documents at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The word rule as a regular expression, for Spark columns and tests.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text hashed in one numpy pass; a longer document gets a pass of its own.
PASS_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_SPACE] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_powers = np.ones(1, np.uint64)


def _power_table(length: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64, grown as longer words appear."""
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 256), _BASE | 1, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


@dataclass
class WordHashes:
    """Hashes of all words of some documents, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``first + i``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first + i, self.hashes[self.bounds[i] : self.bounds[i + 1]]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Iterator[WordHashes]:
    """Hash every word of a text column, in passes over about ``PASS_BYTES`` bytes.

    ``fold_case`` makes A-Z equal to a-z.  Null and empty texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PASS_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_pass(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, fold_case)
        first = last


def _hash_pass(data: np.ndarray, offsets: np.ndarray, first: int, fold_case: bool) -> WordHashes:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = offsets[:-1][offsets[:-1] < len(data)]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return WordHashes(first, np.zeros(0, np.uint64), bounds)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))[-len(data) :] if starts[0] == 0 else None
    if place is None:
        data, starts = data[starts[0] :], starts - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    codes = _CODES[fold_case][data]
    codes *= _power_table(int(place.max()) + 1)[place]
    return WordHashes(first, mix(np.add.reduceat(codes, starts)), bounds)


_inverse_powers = np.ones(1, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty if there are fewer."""
    global _inverse_powers
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if len(_inverse_powers) <= len(hashes):
        steps = np.full(2 * len(hashes), pow(_BASE | 1, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _inverse_powers = np.multiply.accumulate(steps)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(len(hashes))[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _inverse_powers[: len(hashes) - size + 1])
