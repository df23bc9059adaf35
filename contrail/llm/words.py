"""Word and shingle hashes of whole Arrow text columns, computed with array operations.

A text column is read as its UTF-8 bytes.  Words are runs of bytes that are not
separators; each word's hash is a polynomial over its bytes (a random 64-bit value
per byte value, powers of an odd base, all modulo 2**64), taken from one running sum
over the bytes, so no Python object is made per word.  Shingles and longer windows
apply the same running sum to the word hashes.  Columns are worked through in slices
of about a megabyte of text, so temporary arrays stay small whatever the batch holds;
a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _table(separators: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(separators)] = True
    return flags


#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = _table(b" \t\n\x0b\x0c\r")
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = _table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse; kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (1 << 18))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of some consecutive texts: text i has words first[i]:first[i + 1]."""

    data: np.ndarray   # the texts' bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray  # first byte of each text, and the end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of k words within one text.

        With `short`, a text of 1 to k - 1 words has one window, the whole text.
        """
        n = len(self.hash)
        power, inverse = _power_tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hash * power[:n], out=total[1:])
        counts = np.diff(self.first)
        last = np.repeat(self.first[1:], counts)
        at = np.flatnonzero(np.arange(k, n + k) <= last)
        to = at + k
        if short:
            few = np.flatnonzero((counts > 0) & (counts < k))
            order = np.argsort(np.concatenate([at, self.first[few]]), kind="stable")
            at, to = np.concatenate([at, self.first[few]])[order], np.concatenate([to, self.first[few + 1]])[order]
        return mix((total[to] - total[at]) * inverse[at], k), at


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's first byte (one more entry than texts); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    return np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about `limit` bytes together."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool, separators: np.ndarray = SPACES) -> Words:
    """Words of the texts that lie at `offsets` (from 0) in `data`; `lower` reads A-Z as a-z."""
    n = len(data)
    inside = ~separators[data]
    begins, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    begins[:n] = inside
    begins[1:n] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[1:] = inside
    ends[1:n] &= ~inside[1:]
    ends[edges] |= inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end, lower), offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    n = len(data)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE_VALUES_LOWER if lower else _BYTE_VALUES)[data] * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def joined_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + length[i] - 1 of every i, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def read_words(column: pa.Array, lower: bool = False, separators: np.ndarray = SPACES,
               limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(lo, hi, words of the texts lo to hi - 1), slice by slice over the whole column."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets, limit):
        own = offsets[lo:hi + 1]
        yield lo, hi, words_of(data[own[0]:own[-1]], own - own[0], lower, separators)


def characters_before(data: np.ndarray) -> np.ndarray:
    """For each byte position of UTF-8 bytes (and the end), how many characters begin before it."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
