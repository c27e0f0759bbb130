"""Fingerprints of documents that show how much text two of them share.

A polynomial hash of every prefix of a text, modulo two primes, is kept in an array.  From it follows the
hash of any span, so any two spans are compared in constant time, and the longest common extension of two
positions is found by binary search.

A fingerprint holds two things.  First, the hashes of up to ``BLOCKS`` prefixes at even steps: binary search
tells how far two texts agree from their start.  Second, blocks: a text is cut where the hash of the last few
bytes ends in enough zero bits, so an edit moves no cut elsewhere; length, hash and strength of each block are
kept, at most ``BLOCKS`` of them.  Hashes of neighbouring blocks combine into the hash of both, so fingerprints
of long and short texts are brought to the same cuts before they are compared: :func:`likeness` walks through
one, looks its blocks up in the other and extends each match by binary search.  The better answer counts.

Edge cases: null counts as the empty text; two empty texts are alike (1.0), an empty and another text are not
(0.0).  Equal texts have equal fingerprints.  Texts are read whole, whatever their length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.llm.tokens import flat_texts, mix, slabs

#: The two largest primes below 2**31; products of two residues fit 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 362437069)
#: Blocks in a fingerprint at most.
BLOCKS = 64
#: Bytes whose hash decides on a cut, and the shortest common span that counts.
SPAN = 8
#: A block in a fingerprint: its length, its two residues, and how many zero bits the cut before it has.
BLOCK = np.dtype([("length", "<u4"), ("low", "<u4"), ("high", "<u4"), ("cut", "u1")])

_tables: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``prime`` for ``i`` below ``n``."""
    table = _tables.get((base, prime), np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate((table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)))
    _tables[base, prime] = table
    return table[:n]


class PrefixHashes:
    """Prefix hashes of a sequence of small numbers; answers questions about any of its spans."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.sums, self.shifts = [], []
        for base, prime in zip(BASES, PRIMES):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, prime, self.n) % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)
            self.shifts.append(powers(pow(base, -1, prime), prime, self.n + 1))

    def residue(self, which: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span ``start:end`` modulo one of the primes; the same text gives the same anywhere."""
        sums, prime = self.sums[which], np.uint64(PRIMES[which])
        return (sums[ends] - sums[starts]) % prime * self.shifts[which][starts] % prime

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Both residues of each span in one number."""
        return self.residue(0, starts, ends) << np.uint64(31) | self.residue(1, starts, ends)

    def common_extension(self, at: np.ndarray, other: PrefixHashes, there: np.ndarray) -> np.ndarray:
        """How many values follow alike from ``at`` here and from ``there`` in ``other``, by binary search."""
        low, high = np.zeros(len(at), np.int64), np.minimum(self.n - at, other.n - there)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(at, at + middle) == other.spans(there, there + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def step_of(n: int) -> int:
    """The power of two at whose multiples a text of ``n`` bytes has its prefixes kept."""
    return (n // BLOCKS).bit_length()


def blocks_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of evenly spaced prefixes of each document in ``data``, and its blocks, cut where the text says so."""
    hashes = PrefixHashes(data)
    ends = np.arange(SPAN, len(data) + 1)
    window = mix(hashes.residue(0, ends - SPAN, ends))
    zeros = np.zeros(len(data) + 1, np.uint64)
    zeros[SPAN:] = window & (~window + np.uint64(1))  # the lowest bit that is set
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inner = zeros[start + SPAN : end]
        level = max(0, (end - start) // BLOCKS).bit_length()
        while np.count_nonzero(inner >= 1 << level) >= BLOCKS:
            level += 1
        while level and np.count_nonzero(inner >= 1 << (level - 1)) < BLOCKS:
            level -= 1
        cuts = np.flatnonzero(inner >= 1 << level) + start + SPAN
        starts = np.concatenate(([start], cuts)) if end > start else cuts
        ends = np.append(starts[1:], end)[: len(starts)]
        found = np.zeros(len(starts), BLOCK)
        found["length"] = ends - starts
        found["low"], found["high"] = hashes.residue(0, starts, ends), hashes.residue(1, starts, ends)
        found["cut"][1:] = np.log2(zeros[starts[1:]].astype(np.float64))
        if len(found):
            found["cut"][0] = level  # where the text begins, there is no cut to describe; the level of all stands here
        heads = np.arange(start, end + 1, 1 << step_of(end - start))[1:]
        yield hashes.spans(np.full(len(heads), start), heads), found


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    data, offsets = flat_texts(texts)
    found = []
    for first, last in slabs(offsets, 1 << 18):
        own = offsets[first : last + 1]
        for heads, blocks in blocks_of(data[own[0] : own[-1]], own - own[0]):
            packed = len(heads).to_bytes(4, "little") + heads.astype("<u8").tobytes() + blocks.tobytes()
            found.append(base64.b64encode(packed).decode())
    return found


def _unpacked(text: str) -> tuple[np.ndarray, np.ndarray]:
    packed = base64.b64decode(text)
    heads = int.from_bytes(packed[:4], "little")
    return np.frombuffer(packed, "<u8", heads, 4), np.frombuffer(packed, BLOCK, offset=4 + 8 * heads)


def _common_start(first: np.ndarray, second: np.ndarray, n: int, m: int) -> int:
    """Bytes up to the last kept prefix that texts of ``n`` and ``m`` bytes have in common, by binary search."""
    step = max(step_of(n), step_of(m))
    first, second = (x[(1 << step - step_of(k)) - 1 :: 1 << step - step_of(k)] for x, k in ((first, n), (second, m)))
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if first[middle - 1] == second[middle - 1] else (low, middle - 1)
    return low << step


def _joined(blocks: np.ndarray, level: int) -> tuple[list[int], list[int]]:
    """Lengths and hashes of the blocks that remain if only cuts of ``level`` and above count."""
    lengths, keys = [], []
    rows = blocks.tolist()
    (p, q), (a, b) = PRIMES, BASES
    length = low = high = 0
    for i, (size, x, y, cut) in enumerate(rows):
        if i and cut >= level:
            lengths.append(length)
            keys.append(low << 31 | high)
            length = low = high = 0
        low, high = (low + x * pow(a, length, p)) % p, (high + y * pow(b, length, q)) % q
        length += size
    return [*lengths, length], [*keys, low << 31 | high]


def _shared(lengths: list[int], keys: list[int], own: list[int], there: dict[int, list[int]], other: list[int]) -> int:
    """Bytes in spans of ``keys`` that also stand in the other fingerprint.  ``own`` and ``other`` are prefix hashes."""
    total = i = 0
    prime, base = (1 << 61) - 1, BASES[0]
    while i < len(keys):
        best = 0
        for j in there.get(keys[i], ()):
            low, high = 1, min(len(own) - 1 - i, len(other) - 1 - j)
            while low < high:
                k = (low + high + 1) // 2
                step = pow(base, k, prime)
                same = (own[i + k] - own[i] * step) % prime == (other[j + k] - other[j] * step) % prime
                low, high = (k, high) if same else (low, k - 1)
            best = max(best, low)
        span = sum(lengths[i : i + best])
        total += span if span >= SPAN else 0
        i += max(best, 1)
    return total


def compare_fingerprints(a: str | None, b: str | None) -> float:
    """The share of text that two fingerprints have in common, from 0 to 1."""
    if a == b:
        return 1.0
    if a is None or b is None:
        return 0.0
    (heads, first), (others, second) = _unpacked(a), _unpacked(b)
    if not len(first) or not len(second):
        return 0.0
    n, m = int(first["length"].sum()), int(second["length"].sum())
    start = _common_start(heads, others, n, m)
    level = max(int(first["cut"][0]), int(second["cut"][0]))
    sides = []
    for blocks in (first, second):
        lengths, keys = _joined(blocks, level)
        prefix, places = [0], {}
        for i, key in enumerate(keys):
            prefix.append((prefix[-1] * BASES[0] + key + 1) % ((1 << 61) - 1))
            places.setdefault(key, []).append(i)
        sides.append((lengths, keys, prefix, places))
    shared = 0
    if not sides[0][3].keys().isdisjoint(sides[1][3]):
        shared = min(_shared(*x[:3], y[3], y[2]) for x, y in (sides, sides[::-1]))
    return max(start, shared) / max(n, m)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column of fingerprints of a text column."""
    return pa.array(fingerprint_texts(text), pa.string())


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column of the likeness of two fingerprint columns."""
    return pd.Series([compare_fingerprints(x, y) for x, y in zip(a, b)], dtype="float64")


def with_fingerprints(docs: DataFrame, text: str | Column = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each document's whole text; all other columns stay."""
    return docs.withColumn(name, fingerprint(F.col(text) if isinstance(text, str) else text))
