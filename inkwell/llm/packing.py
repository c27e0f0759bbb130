"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Whole sequences are cut from a long document first.  What is left goes, as it arrives, into the open
sequence whose fill level keeps the sum of squared counts of open sequences per level lowest.  That rule
avoids piling up sequences at one level, which later documents could not complete.  When the input of a
task ends, its open sequences are joined and cut anew, and the last rest becomes sequences whose lengths
are powers of two; so nothing needs padding.

Each task packs its own part of the input: no shuffle, and memory for the open sequences alone.

Edge cases: a null or empty text is a document of the closing id only; rows may repeat a ``doc_id``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.encoding import WordEncoder
from inkwell.session import read_table

#: Open sequences of a task; beyond that they are joined and cut anew.
MOST_OPEN = 8192

#: A piece of a document: its number in the task, start, and ids.
Piece = tuple[int, int, np.ndarray]


class SquareSumPacker:
    """Sequences of at most ``size`` ids from documents that arrive one by one."""

    def __init__(self, size: int):
        self.size = size
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, np.int64)

    def add(self, number: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; gives the sequences that this completes."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(number, start, ids[start : start + self.size])]
        if whole < len(ids):
            rest = len(ids) - whole
            level = self.level_for(rest)
            pieces = self.levels[level].pop() if level else []
            pieces.append((number, whole, ids[whole:].copy()))
            self.counts[level] -= level > 0
            if level + rest == self.size:
                yield pieces
            else:
                self.levels[level + rest].append(pieces)
                self.counts[level + rest] += 1
                if self.counts.sum() > MOST_OPEN:
                    yield from self.close(final=False)

    def level_for(self, rest: int) -> int:
        """The fill level (0: a new sequence) that leaves the smallest sum of squares; the fullest on a tie."""
        start, end = self.counts[: self.size - rest + 1], self.counts[rest:]
        change = 2 * end + 1 - 2 * start + 1
        change[-1] -= 2 * end[-1] + 1  # a full sequence leaves the levels
        change[0] = 2 * end[0] + 1 if rest < self.size else 0
        open_ = np.flatnonzero(start[1:]) + 1
        best = open_[len(open_) - 1 - np.argmin(change[open_][::-1])] if len(open_) else 0
        return int(best) if best and change[best] <= change[0] else 0

    def close(self, final: bool = True) -> Iterator[list[Piece]]:
        """Join what is open and cut it anew; the last rest is cut into powers of two, or stays open."""
        open_ = [pieces for level in self.levels for pieces in level]
        self.levels = [[] for _ in range(self.size)]
        self.counts[:] = 0
        current, fill = [], 0
        for number, start, ids in (piece for pieces in open_ for piece in pieces):
            while len(ids):
                part = ids[: self.size - fill]
                current.append((number, start, part))
                start, ids, fill = start + len(part), ids[len(part) :], fill + len(part)
                if fill == self.size:
                    yield current
                    current, fill = [], 0
        if fill and not final:
            self.levels[fill].append(current)
            self.counts[fill] = 1
            return
        while fill:
            room = 1 << (fill.bit_length() - 1)
            fill -= room
            sequence = []
            while room:
                number, start, ids = current.pop(0)
                if len(ids) > room:
                    current.insert(0, (number, start + room, ids[room:]))
                    ids = ids[:room]
                sequence.append((number, start, ids))
                room -= len(ids)
            yield sequence


_PIECES = pa.schema([(x, pa.int64()) for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def _pack(folder: str, size: int, closing: int, with_ids: bool):
    schema = _PIECES.append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else _PIECES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(folder), SquareSumPacker(size)
        context = TaskContext.get()
        sequence, number = (context.partitionId() if context else 0) << 33, 0
        waiting: dict[int, tuple] = {}  # documents with pieces not yet written: id, tokens in all and still open
        rows: list[tuple] = []

        def write(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for n, start, ids in pieces:
                doc, total, left = waiting.pop(n)
                if left > len(ids):
                    waiting[n] = doc, total, left - len(ids)
                rows.append((doc, start, len(ids), crc32(ids), total, sequence, offset, *([ids.astype(np.int32)] if with_ids else [])))
                offset += len(ids)
            sequence += 1

        def batch_of() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(x, kind.type) for x, kind in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return out

        for batch in batches:
            docs, at = batch["doc_id"].to_pylist(), 0
            for ids, offsets in encoder.encode(batch["text"]):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.empty(b - a + 1, "<u4")
                    own[:-1], own[-1] = ids[a:b], closing
                    waiting[number] = docs[at], len(own), len(own)
                    for pieces in packer.add(number, own):
                        write(pieces)
                    number, at = number + 1, at + 1
                if rows:
                    yield batch_of()
        for pieces in packer.close():
            write(pieces)
        if rows:
            yield batch_of()

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024, closing: int = 0, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``size`` ids.

    ``docs`` has ``doc_id`` and ``text``.  A document's ids end with ``closing``.  ``start`` counts its ids
    before the piece, ``offset`` the sequence's; ``with_ids`` adds the ids themselves.  ``tokenizer_dir``
    holds the vocabulary on every executor and defaults to the variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    columns = ", ".join(f"{x} long" for x in _PIECES.names) + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(folder, size, closing, with_ids), columns)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return pack_documents(read_table(spark, root, "documents"))
