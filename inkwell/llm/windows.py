"""Find windows of text that occur in more than one document, without comparing documents in pairs.

Every window of ``window`` symbols is filed under one of the ``gram``-symbol runs inside it, the one
with the smallest hash.  Equal windows choose the same run, its *anchor*, wherever they stand.  The
search has four steps, each a shuffle of packed arrays:

1. each *home* (a few megabytes of documents, by ``doc_id``) lists its anchors once;
2. anchors seen in two documents are sent back to the homes that have them;
3. the homes send the text around those anchors, each different stretch once, to the anchor's group,
   where ``find`` says for every window in which document it starts first;
4. the answers return to the homes, and each document marks what an earlier document already has.

A passage that stands in a third of all documents thus reaches its group once for each home and not
once for each document.  Homes and groups are cut by the bytes of the input, so their size in memory
stays the same at every scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.tokens import BYTE_VALUES, flat_texts, mix, prefix_sums, sliding_minimum, word_hashes

#: Bytes of text in one home and behind one anchor group.
HOME_BYTES = 4 << 20
GROUP_BYTES = 6 << 20
#: Window starts handled by one NumPy pass.
CHUNK = 1 << 19

_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


@dataclass(frozen=True)
class WindowSpec:
    """What is compared: windows of ``window`` symbols, ``"bytes"`` or ``"words"``."""

    unit: str
    window: int
    gram: int

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All symbols of the texts end to end, and where each document starts."""
        data, offsets = flat_texts(texts)
        if self.unit == "bytes":
            return data, offsets
        hashes, _, _, offsets = word_hashes(data, offsets)
        return hashes, offsets


@dataclass
class Stretches:
    """Runs of windows with one anchor: where each starts, how many windows, anchor and content hash."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def stretches(symbols: np.ndarray, offsets: np.ndarray, spec: WindowSpec) -> Stretches:
    """Deal every window that lies inside one document to its anchor."""
    found: list[tuple[np.ndarray, ...]] = []
    width = spec.window - spec.gram + 1
    for at in range(0, max(0, len(symbols) - spec.window + 1), CHUNK):
        part = symbols[at : at + CHUNK + spec.window - 1]
        sums, inverses = prefix_sums(BYTE_VALUES[part] if part.dtype == np.uint8 else part)
        n = len(part) - spec.gram + 1
        grams = mix((sums[spec.gram :] - sums[: -spec.gram]) * inverses[:n])
        best = sliding_minimum((grams & ~_LOW) | np.arange(n, dtype=np.uint64), width)
        chosen = (best & _LOW).astype(np.int64)
        first = int(np.searchsorted(offsets, at, "right")) - 1
        last = int(np.searchsorted(offsets, at + len(chosen), "left"))
        ends = np.repeat(offsets[first + 1 : last + 1], np.diff(np.clip(offsets[first : last + 1], at, at + len(chosen))))
        chosen[ends < np.arange(at + spec.window, at + spec.window + len(chosen))] = -1
        heads = np.flatnonzero(np.diff(chosen, prepend=-2))
        counts = np.diff(heads, append=len(chosen))
        real = chosen[heads] >= 0
        heads, counts = heads[real], counts[real]
        tails = heads + counts + spec.window - 1
        found.append((heads + at, counts, mix(grams[chosen[heads]]), mix((sums[tails] - sums[heads]) * inverses[heads] + counts.astype(np.uint64))))
    if not found:
        return Stretches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))
    return Stretches(*(np.concatenate(x) for x in zip(*found)))


def _pack(array: np.ndarray) -> bytes:
    """Compressed bytes of an array, with their plain length in front."""
    raw = np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    if not packed:
        return np.empty(0, dtype)
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), dtype)


def _columns(table: pa.Table, *columns: tuple[str, type]) -> list[list[np.ndarray]]:
    return [[_unpack(x, dtype) for x in table[name].to_pylist()] for name, dtype in columns]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else np.empty(0, np.int64)


def _ids_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document ids (0 where null) and where they are not null."""
    ids = table["doc_id"].combine_chunks()
    return ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)


class _Home:
    """The stretches of one home's documents that have an id."""

    def __init__(self, table: pa.Table, spec: WindowSpec, groups: int):
        self.symbols, self.offsets = spec.symbols(table["text"])
        self.ids, valid = _ids_of(table)
        runs = stretches(self.symbols, self.offsets, spec)
        document = np.searchsorted(self.offsets, runs.start, "right") - 1
        real = valid[document] if len(document) else np.empty(0, bool)
        self.start, self.count, self.content = runs.start[real], runs.count[real], runs.content[real]
        self.doc = self.ids[document[real]]
        anchor = runs.anchor[real]
        self.group = (anchor & _LOW) % np.uint64(groups)
        self.key = (self.group << _32) | (anchor >> _32)


def _list_anchors(spec: WindowSpec, groups: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        home = _Home(table, spec, groups)
        order, heads = _groups(home.key)
        rows = []
        if len(order):
            keys, docs = home.key[order], home.doc[order]
            several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
            keys = keys[heads]
            cuts = np.flatnonzero(np.diff(keys >> _32, prepend=np.uint64(2**32 - 1)))
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                rows.append((int(keys[a] >> _32), key[0].as_py(), _pack((keys[a:b] & _LOW).astype(np.uint32)), _pack(several[a:b])))
        return pa.Table.from_pylist([dict(zip(("part", "home", "anchors", "several"), r)) for r in rows], _LISTED)

    return run


_LISTED = pa.schema([("part", pa.int64()), ("home", pa.int64()), ("anchors", pa.binary()), ("several", pa.binary())])
_SHARED = pa.schema([("part", pa.int64()), ("home", pa.int64()), ("anchors", pa.binary())])
_TEXTS = pa.schema([("part", pa.int64()), ("home", pa.int64())] + [(x, pa.binary()) for x in ("symbols", "count", "doc", "several", "content")])
_FIRSTS = pa.schema([("home", pa.int64())] + [(x, pa.binary()) for x in ("content", "runs", "length", "doc")])


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of each home's anchors, those that also stand in another document."""
    anchors, several = _columns(table, ("anchors", np.uint32), ("several", bool))
    values, inverse, counts = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[inverse[np.concatenate(several)]] = True
    hit, at, rows = shared[inverse], 0, []
    for home, own in zip(table["home"].to_pylist(), anchors):
        if (kept := own[hit[at : at + len(own)]]).size:
            rows.append({"part": table["part"][0].as_py(), "home": home, "anchors": _pack(kept)})
        at += len(own)
    return pa.Table.from_pylist(rows, _SHARED)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every slice, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _send_texts(spec: WindowSpec, groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs) or not len(shared):
            return _TEXTS.empty_table()
        home = _Home(docs, spec, groups)
        wanted = np.sort(np.concatenate([(np.uint64(p) << _32) | a for p, a in zip(shared["part"].to_pylist(), _columns(shared, ("anchors", np.uint32))[0])]))
        near = np.minimum(np.searchsorted(wanted, home.key), len(wanted) - 1)
        chosen = np.flatnonzero(wanted[near] == home.key)
        order, heads = _groups(home.content[chosen])
        chosen, docs_of = chosen[order], home.doc[chosen[order]]
        first, last = np.minimum.reduceat(docs_of, heads), np.maximum.reduceat(docs_of, heads)
        chosen = chosen[heads]
        order = np.argsort(home.key[chosen], kind="stable")
        chosen, first, last = chosen[order], first[order], last[order]
        part, rows = home.group[chosen].astype(np.int64), []
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(part)]):
            own = chosen[a:b]
            text = home.symbols[ragged(home.start[own], home.count[own] + spec.window - 1)]
            rows.append({
                "part": int(part[a]), "home": shared["home"][0].as_py(), "symbols": _pack(text), "count": _pack(home.count[own].astype(np.uint16)),
                "doc": _pack(first[a:b]), "several": _pack(first[a:b] != last[a:b]), "content": _pack(home.content[own]),
            })
        return pa.Table.from_pylist(rows, _TEXTS)

    return run


#: Symbols of all stretches end to end, windows in each, the first document of each, symbols in a window;
#: returns the first document of every window, end to end.
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _answer(spec: WindowSpec, find: Finder) -> Callable[[pa.Table], pa.Table]:
    dtype = np.uint8 if spec.unit == "bytes" else np.uint64

    def run(table: pa.Table) -> pa.Table:
        counts, docs, contents, several = (np.concatenate(x) for x in _columns(table, ("count", np.uint16), ("doc", np.int64), ("content", np.uint64), ("several", bool)))
        counts = counts.astype(np.int64)
        # Each different stretch once: its text, and the first of its documents.
        order, heads = _groups(contents)
        first = np.minimum.reduceat(docs[order], heads)
        chosen = order[heads]
        number = np.empty(len(order), np.int64)
        number[order] = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(order)))
        texts, at, own = [], 0, np.zeros(len(order), bool)
        own[chosen] = True
        for packed, count in zip(table["symbols"].to_pylist(), _columns(table, ("count", np.uint16))[0]):
            sizes = count.astype(np.int64) + spec.window - 1
            keep = own[at : at + len(count)]
            texts.append(_unpack(packed, dtype)[np.repeat(keep, sizes)])
            at += len(count)
        ranked = np.sort(chosen)  # the texts stand in this order
        text_order = np.empty(len(chosen), np.int64)
        text_order[number[ranked]] = np.arange(len(ranked))
        firsts = find(np.concatenate(texts), counts[ranked], first[number[ranked]], spec.window)
        # Pack each stretch's answers as runs of windows with one first document.
        edges = np.cumsum(counts[ranked]) - counts[ranked]
        change = np.diff(firsts, prepend=firsts[:1]) != 0
        change[edges] = True
        change = np.flatnonzero(change)
        run_length, run_doc = np.diff(change, append=len(firsts)), firsts[change]
        run_start = np.searchsorted(change, edges)
        run_count = np.diff(run_start, append=len(change))
        earliest = np.minimum.reduceat(run_doc, run_start)
        rows, at = [], 0
        for home, content in zip(table["home"].to_pylist(), _columns(table, ("content", np.uint64))[0]):
            span = slice(at, at + len(content))
            slot = text_order[number[span]]
            use = several[span] | (earliest[slot] < docs[span])
            at += len(content)
            if use.any():
                slot = slot[use]
                runs = ragged(run_start[slot], run_count[slot])
                rows.append({"home": home, "content": _pack(content[use]), "runs": _pack(run_count[slot].astype(np.uint16)), "length": _pack(run_length[runs].astype(np.uint16)), "doc": _pack(run_doc[runs])})
        return pa.Table.from_pylist(rows, _FIRSTS)

    return run


def _covered(home: _Home, firsts: pa.Table, window: int) -> np.ndarray:
    """True for each symbol under a window that starts in an earlier document."""
    change = np.zeros(len(home.symbols) + 1, np.int64)
    if len(firsts) and len(home.content):
        content, runs, length, doc = (np.concatenate(x) for x in _columns(firsts, ("content", np.uint64), ("runs", np.uint16), ("length", np.uint16), ("doc", np.int64)))
        runs, length = runs.astype(np.int64), length.astype(np.int64)
        run_start = np.cumsum(runs) - runs
        run_offset = np.cumsum(length) - length
        run_offset -= np.repeat(run_offset[run_start], runs)
        order = np.argsort(content)
        near = order[np.minimum(np.searchsorted(content, home.content, sorter=order), len(order) - 1)]
        hit = np.flatnonzero(content[near] == home.content)
        slot = near[hit]
        one = ragged(run_start[slot], runs[slot])
        start = np.repeat(home.start[hit], runs[slot]) + run_offset[one]
        earlier = doc[one] < np.repeat(home.doc[hit], runs[slot])
        start, size = start[earlier], length[one][earlier] + window - 1
        np.add.at(change, start, 1)
        np.add.at(change, start + size, -1)
    return np.cumsum(change[:-1]) > 0


#: A home's documents and the mask of their repeated symbols, to result rows.
Report = Callable[[pa.Table, np.ndarray], pa.Table]


def mark_repeats(docs: DataFrame, spec: WindowSpec, find: Finder, report: Report, schema: str) -> DataFrame:
    """Call ``report`` with every document (``doc_id``, ``text``) and the symbols that repeat an earlier one.

    ``schema`` lists the columns that ``report`` adds; columns of ``docs`` besides those two travel in ``rest``.

    A symbol is marked if a window over it also starts in a document with a smaller ``doc_id``.
    Documents without an id are compared with nothing and stay unmarked.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes, groups = size // HOME_BYTES + 1, size // GROUP_BYTES + 1
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    at_home = docs.select(F.col("doc_id").cast("long"), "text", *rest, F.pmod(F.xxhash64("doc_id", "text"), F.lit(homes)).alias("home"))
    result = ", ".join(["doc_id long", *(f"rest {at_home.schema['rest'].dataType.simpleString()}" for _ in rest), schema])
    by_home = lambda df: df.groupBy("home")
    listed = by_home(at_home).applyInArrow(_list_anchors(spec, groups), "part long, home long, anchors binary, several binary")
    shared = listed.groupBy("part").applyInArrow(_keep_shared, "part long, home long, anchors binary")
    texts = by_home(at_home).cogroup(by_home(shared)).applyInArrow(
        _send_texts(spec, groups), "part long, home long, symbols binary, count binary, doc binary, several binary, content binary"
    )
    firsts = texts.groupBy("part").applyInArrow(_answer(spec, find), "home long, content binary, runs binary, length binary, doc binary")

    def finish(documents: pa.Table, answers: pa.Table) -> pa.Table:
        home = _Home(documents, spec, groups)
        return report(documents, _covered(home, answers, spec.window))

    return by_home(at_home).cogroup(by_home(firsts)).applyInArrow(finish, result)


def kept_pieces(mask: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each document: marked symbols, maximal marked runs, and its slice of the mask."""
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = mask[a:b]
        heads = own.copy()
        heads[1:] &= ~own[:-1]
        yield int(own.sum()), int(heads.sum()), own
