"""Words of Arrow text columns as NumPy arrays of positions and 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. UTF-8 never uses those bytes inside another character, so words are found on the
bytes of a whole column at once, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 16
_ODD = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.arange(256) < 128
"""Separators that leave runs of letters only: every ASCII character but A-Z and a-z."""
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit integers over all 64 bits; different seeds give independent hashes."""
    x = values.astype(np.uint64) + np.uint64((seed * 0xA0761D6478BD642F + _ODD) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, kept as long as asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (self._series(x, size) for x in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    def __reduce__(self):
        return _Powers, (self.base,)

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        series = np.full(size, base, np.uint64)
        series[0] = 1
        return np.cumprod(series)


_byte_powers, _word_powers = _Powers(_ODD | 1), _Powers(_WORD_STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class Words(NamedTuple):
    """Words of the texts `first_text` to `first_text + len(text_word) - 1` of a column."""

    first_text: int
    data: np.ndarray
    """Bytes of these texts."""
    start: np.ndarray
    end: np.ndarray
    """Where each word starts and ends in `data`."""
    text_word: np.ndarray
    """For each text its first word, then the number of all words."""
    hash: np.ndarray
    """One 64-bit hash for each word."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.text_word)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Index, from `first_text` on, of the text that holds each given word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)[word]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word's bytes, taken from running sums over stretches of words."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + SLICE_BYTES, side="right")))
        a, b = start[lo], end[hi - 1]
        up, down = _byte_powers(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[a:b]] * up[:-1], out=sums[1:])
        out[lo:hi] = (sums[end[lo:hi] - a] - sums[start[lo:hi] - a]) * down[start[lo:hi] - a]
        lo = hi
    return mix(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, about a megabyte at a time: first text, its bytes on, and n + 1 offsets.

    A longer text makes a slice of its own.
    """
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, first + SLICE_TEXTS)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or the characters U+00C0 to U+00FF, the two-byte ones from C3 on."""
    lead = data == 0xC3
    inside = lead | ~NOT_LETTERS[data] & (data < 128)
    inside[1:] |= lead[:-1]
    return inside


def read_words(
    column: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR, letters: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[Words]:
    """Words of whole texts, a slice at a time.

    `lower` turns A-Z into a-z first. `separator` tells for each byte value whether it parts words;
    `letters`, if given, tells instead which bytes of a text belong to words.
    """
    for first, piece, bounds in text_slices(column):
        if lower:
            piece = LOWER[piece]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = letters(piece) if letters else ~separator[piece]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # words that meet where one text ends
        begins[cuts] = ends[cuts] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(first, piece, start, end, np.searchsorted(start, bounds), span_hashes(piece, start, end))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of `size` consecutive words of one text."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _word_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    hashes = mix((sums[size:] - sums[:-size]) * down[: n - size + 1])
    left = np.repeat(words.text_word[1:], words.counts) - np.arange(n)  # words up to the text's end
    at = np.flatnonzero(left[: n - size + 1] >= size)
    return at, hashes[at]
