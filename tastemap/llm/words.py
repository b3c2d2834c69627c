"""Split and hash the words of many texts at once with numpy, inside Arrow tasks.

A text is a byte range of its Arrow column, so no Python object is made per word.  Hashes
are 64 bits wide, depend only on the bytes of a word, and are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
HASH_BLOCK = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# Everything but ASCII letters and the bytes of letters outside ASCII.
NON_LETTERS = np.ones(256, dtype=bool)
NON_LETTERS[ord("A") : ord("Z") + 1] = False
NON_LETTERS[ord("a") : ord("z") + 1] = False
NON_LETTERS[128:] = False

BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2**64 for i up to ``n``; kept for the next call."""
    if len(_tables.get("up", ())) <= n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n + HASH_BLOCK, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


class RangeHash:
    """Hashes of arbitrary ranges of a sequence of codes, from one pass of prefix sums."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers(len(codes) + 1)
        self._total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._down[start])


class Words(NamedTuple):
    """The words of consecutive texts: hash, text number and, per text, the word count.

    ``stems`` has further hashes of each word, of its first bytes only.
    """

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    stems: list[np.ndarray]

    def first(self) -> np.ndarray:
        """Position of each text's first word."""
        return np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with a few MB of text each; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    _, bounds = _layout(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, stems: tuple[int, ...] = ()) -> Words:
    """Words of each text: the longest runs without a separator byte; null has none.

    ``stems`` lists the lengths in bytes of word beginnings to hash as well.
    """
    data, bounds = _layout(texts)
    base = bounds[0] if len(bounds) else 0
    data, bounds = data[base : bounds[-1]], bounds - base
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    rows = np.searchsorted(bounds[1:], first, side="right")
    hashes, *begins = (np.empty(len(first), dtype=np.uint64) for _ in range(1 + len(stems)))
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + HASH_BLOCK, side="right")))
        low = first[at]
        codes = RangeHash(BYTE_CODES[data[low : last[to - 1]]])
        start, end = first[at:to] - low, last[at:to] - low
        hashes[at:to] = codes(start, end)
        for begin, length in zip(begins, stems):
            begin[at:to] = codes(start, np.minimum(end, start + length))
        at = to
    return Words(hashes, rows, np.bincount(rows, minlength=len(texts)), begins)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.

    A text with fewer words, but at least one, has a single shorter run: all its words.
    """
    n = len(words.hashes) - size + 1
    hashes, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        total = words.hashes[:n].copy()
        for j in range(1, size):
            total = total * np.uint64(BASE) + words.hashes[j : j + n]
        whole = words.rows[:n] == words.rows[size - 1 :]
        hashes, rows = mix(total[whole]), words.rows[:n][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        start = words.first()[short]
        hashes = np.concatenate([hashes, RangeHash(words.hashes)(start, start + words.counts[short])])
        rows = np.concatenate([rows, short])
    return hashes, rows
