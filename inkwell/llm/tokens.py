"""Vectorised text hashing shared by the corpus operators.

All functions work on one flat array that holds many documents end to end, so NumPy handles a
whole Arrow batch at once.  Sequences are hashed with wrapping 64-bit polynomials: the hash of any
slice follows from two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A fixed random 64-bit value for each byte, so that sums of bytes do not collide.
BYTE_VALUES = np.random.default_rng(20250101).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A-Z to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that give the hash of any slice ``a:b``: ``mix((sums[b] - sums[a]) * inverses[a])``."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums, inverses


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal slices get equal hashes."""
    sums, inverses = prefix_sums(values)
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` values, one per start position."""
    starts = np.arange(max(0, len(values) - k + 1))
    return slice_hashes(values, starts, starts + k)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and ``n + 1`` offsets; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slabs(offsets: np.ndarray, size: int, most: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most`` documents of about ``size`` bytes in all; a longer document stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = min(first + most, max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1))
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end byte of every word, and ``n + 1`` word offsets of the documents.

    A word is a longest run of bytes that are not white space; it never crosses documents.
    """
    parts = []
    for first, last in slabs(offsets, 1 << 20):
        low, high = offsets[first], offsets[last]
        text, own = data[low:high], offsets[first : last + 1] - low
        inside = ~IS_SPACE[text]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        heads, tails = own[:-1][own[:-1] < own[1:]], own[1:][own[:-1] < own[1:]] - 1
        starts[heads], ends[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        parts.append((slice_hashes(BYTE_VALUES[text], starts, ends), starts + low, ends + low))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, ends, np.searchsorted(starts, offsets)
