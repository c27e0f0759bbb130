"""Remove text that already stands in an earlier document, byte by byte, with suffix arrays.

A byte goes if it lies in a string of ``window`` bytes that also starts in a document with a smaller
``doc_id``.  Strings are judged on the input, so the result does not depend on the order of work.
Candidate text comes from :mod:`inkwell.llm.windows`; here each group of it is sorted as suffix arrays.

Edge cases: a null or empty text has no bytes and stays; a document without ``doc_id`` is compared
with nothing and stays whole; rows with the same ``doc_id`` do not remove each other's text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tokens import flat_texts
from inkwell.llm.windows import WindowSpec, kept_pieces, mark_repeats, ragged
from inkwell.session import read_table

#: Bytes sorted in one suffix array; larger groups become several shards that are merged.
SHARD_BYTES = 1 << 22


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words |= padded[i : i + len(text)].astype(np.uint64) << np.uint64(56 - 8 * i)
    return words


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` bytes, by Larsson-Sadakane refinement.

    Suffixes start sorted by eight bytes.  Each pass takes only the groups that are still tied and
    sorts them by the rank of the suffix that begins where the known prefix ends, which doubles it.
    """
    n = len(words)
    order = np.argsort(words)
    ranked = words[order]
    head = np.ones(n + 1, bool)
    head[1:n] = ranked[1:] != ranked[:-1]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head[:n], np.arange(n), 0)) + 1
    known = 8
    while known < depth:
        step = min(known, depth - known)
        tied = np.flatnonzero(~(head[:n] & head[1:]))
        if not len(tied):
            break
        at = order[tied]
        pair = rank[at] * (n + 1) + rank[np.minimum(at + step, n)]
        inner = np.argsort(pair)
        order[tied], pair = at[inner], pair[inner]
        new = np.ones(len(tied), bool)
        new[1:] = pair[1:] != pair[:-1]
        head[tied] = new
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + 1
        known += step
    return order


def _matching(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share at their start, at most ``limit``."""
    length, active = np.zeros(len(a), np.int64), np.arange(len(a))
    for done in range(0, limit, 8):
        at, other = a[active] + done, b[active] + done
        inside = np.maximum(at, other) < len(words)
        active, at, other = active[inside], at[inside], other[inside]
        differ = words[at] ^ words[other]
        for shift in range(56, -8, -8):
            length[active] += differ >> np.uint64(shift) == 0
        active = active[differ == 0]
    return np.minimum(length, limit)


def common_prefixes(text: np.ndarray, words: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in ``order``, the bytes it shares with the one before it, at most ``limit``.

    Kasai's rule: if two neighbours move on by one byte and stay neighbours, they share one byte less.
    So only the last pair of such a run is compared, and the others count up from it.
    """
    before = np.full(len(text) + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    at = np.sort(order[1:])
    other = before[at]
    last = (before[at + 1] != other + 1) | (text[at] != text[other])
    ends = np.flatnonzero(last)
    shared = _matching(words, at[ends], other[ends], limit)
    run = np.searchsorted(ends, np.arange(len(at)))
    before[at] = np.minimum(shared[run] + ends[run] - np.arange(len(at)), limit)
    before[order[:1]] = 0
    return before[order]


def _less(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the strings of ``size`` bytes at ``a`` sort before those at ``b``, and whether they are equal."""
    less, equal = np.zeros(len(a), bool), np.ones(len(a), bool)
    for i in range(size):
        active = np.flatnonzero(equal)
        x, y = text[a[active] + i], text[b[active] + i]
        less[active], equal[active] = x < y, x == y
    return less, equal


def merge_shards(text: np.ndarray, shards: list[tuple[np.ndarray, np.ndarray]], size: int) -> list[np.ndarray]:
    """Lower each shard's first documents to those of equal strings in the other shards.

    A shard is its different strings in order, by position, and their first documents.  Each string is
    searched in the merged list so far by bisection and joins it if it is new.
    """
    merged, docs, numbers = shards[0][0], shards[0][1].copy(), [np.arange(len(shards[0][0]))]
    entry = numbers[0]
    for own, first in shards[1:]:
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(merged))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below, _ = _less(text, merged[middle], own[open_], size)
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        near = np.minimum(low, len(merged) - 1)
        _, equal = _less(text, merged[near], own, size)
        number = np.where(equal, entry[near], 0)
        number[~equal] = len(docs) + np.arange(np.count_nonzero(~equal))
        np.minimum.at(docs, number[equal], first[equal])
        docs = np.concatenate((docs, first[~equal]))
        merged, entry = np.insert(merged, low[~equal], own[~equal]), np.insert(entry, low[~equal], number[~equal])
        numbers.append(number)
    return [docs[x] for x in numbers]


def first_documents(text: np.ndarray, counts: np.ndarray, docs: np.ndarray, window: int, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """The first document of every ``window``-byte string of the stretches (see ``windows.Finder``)."""
    sizes = counts + window - 1
    ends = np.cumsum(sizes)
    shards, places = [], []
    cuts = np.flatnonzero(np.diff((ends - sizes) // shard_bytes, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(counts)]):
        base = ends[a] - sizes[a]
        part = text[base : ends[b - 1]]
        starts = ragged(ends[a:b] - sizes[a:b] - base, counts[a:b])
        doc = np.zeros(len(part), np.int64)
        doc[starts] = np.repeat(docs[a:b], counts[a:b])
        begins = np.zeros(len(part), bool)
        begins[starts] = True
        words = _words(part)
        order = suffix_array(words, window)
        order = order[begins[order]]
        heads = np.flatnonzero(common_prefixes(part, words, order, window) < window)
        shards.append((order[heads] + base, np.minimum.reduceat(doc[order], heads)))
        string = np.empty(len(part), np.int64)
        string[order] = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(order)))
        places.append(string[starts])
    merged = merge_shards(text, shards, window) if len(shards) > 1 else [shards[0][1]]
    return np.concatenate([first[place] for first, place in zip(merged, places)])


def _report(docs: pa.Table, mask: np.ndarray) -> pa.Table:
    data, offsets = flat_texts(docs["text"])
    removed, spans, kept = [], [], []
    for at, (n, runs, own) in zip(offsets, kept_pieces(mask, offsets)):
        removed.append(n)
        spans.append(runs)
        kept.append(data[at : at + len(own)][~own].tobytes())
    columns = [("n_bytes", pa.array(np.diff(offsets))), ("n_removed", pa.array(removed, pa.int64())), ("n_spans", pa.array(spans, pa.int64())), ("kept", pa.array(kept, pa.binary()))]
    for name, column in columns:
        docs = docs.append_column(name, column)
    return docs.drop_columns(["text", "home"])


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each row of ``docs`` with its bytes counted, the bytes removed, their maximal runs and what is ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns come back in the struct ``rest``.
    """
    return mark_repeats(docs, WindowSpec("bytes", window, min(20, window)), first_documents, _report, "n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as 50-byte repeats, and a digest of what is left."""
    found = remove_repeated_bytes(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _text_left(docs: pa.Table, mask: np.ndarray) -> pa.Table:
    """The text of each document without its repeats; a character cut in two goes as a whole."""
    data, offsets = flat_texts(docs["text"])
    left = [data[at : at + len(own)][~own].tobytes().decode(errors="ignore") for at, (_, _, own) in zip(offsets, kept_pieces(mask, offsets))]
    valid = docs["text"].is_valid().to_pylist()
    docs = docs.append_column("left", pa.array([text if real else None for text, real in zip(left, valid)], pa.string()))
    return docs.drop_columns(["text", "home"])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The rows and columns of ``docs`` with repeated text taken out of ``text``."""
    found = mark_repeats(docs, WindowSpec("bytes", window, min(20, window)), first_documents, _text_left, "left string")
    return found.select(*(F.col("doc_id") if c == "doc_id" else F.col("left").alias("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns))
