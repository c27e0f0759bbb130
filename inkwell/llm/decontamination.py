"""Find benchmark items inside training documents, also when they were edited or paraphrased.

Seeds are pairs of neighbouring words of an item that at most ``RARE`` different items have, and, for items that
share pairs with many others, their rare single words.  So a question built from a common template is sought by
what sets it apart, and a document meets few items however many there are.  A document's pairs may have one more
word between them.  A copy that reaches the least score must hold a number of seeds that follows from the item's
length; passages with as many are aligned with the item by Smith-Waterman over words, which allows changed,
missing and added words.  The score is the share of the item's words that the best alignment keeps, after the cost
of edits.

The driver reads the items in blocks of bounded size; each block's seed index goes to all tasks, which read every
document whole.  Documents are never shuffled.

Edge cases: null or blank texts match nothing; an item of one or two words is too little to look for inside a text
and only matches a document that has nothing else; an item without any rare seed is sought by its rarest pairs;
repeated items and repeated rows are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tokens import LOWER, flat_texts, mix, slabs, slice_hashes, word_hashes
from inkwell.llm.windows import ragged
from inkwell.session import read_table

#: Items with fewer words than this only match a whole document.
WHOLE = 3
#: Different items that may share a seed, and seeds of an item that has no rare one.
RARE, RAREST = 3, 3
#: Items with fewer words than this are short: half of one may be an everyday phrase.
SHORT = 10
#: Half item lengths that the hits of one copy are spread over at most.
SPREAD = 4
#: Bytes of item text whose index is held by a task at once.
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


def _words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and marks, and ``n + 1`` offsets."""
    letters = LOWER[text]
    keep = (letters >= 128) | ((letters >= 97) & (letters <= 122)) | ((letters >= 48) & (letters <= 57)) | (letters <= 32)
    hashes, _, _, places = word_hashes(letters[keep], np.concatenate(([0], np.cumsum(keep)))[offsets])
    return hashes, places


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _short(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and hashes of the texts that have words, but fewer than ``WHOLE``."""
    texts = np.flatnonzero((np.diff(places) > 0) & (np.diff(places) < WHOLE))
    return texts, ~slice_hashes(words, places[texts], places[texts + 1])


def item_seeds(words: np.ndarray, places: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place in it of every seed, and the seeds that a copy of each item has at least.

    With ``k`` kept words of ``n`` and a score of ``L`` or more, at most ``k (2 - 2L) / (1 + 2L)`` of the steps from
    one kept word to the next can be anything but a pair with one added word at most, and ``k`` is ``L n`` or more.
    """
    sizes = np.diff(places)
    text = slice_hashes(words, places[:-1], places[1:])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words)) - places[owner]

    def shared(seeds: np.ndarray, items: np.ndarray) -> np.ndarray:
        """How many different texts have each seed."""
        once = np.unique(np.stack((seeds, text[items]), 1), axis=0)[:, 0] if len(seeds) else seeds
        values, counts = np.unique(once, return_counts=True)
        return counts[np.searchsorted(values, seeds)] if len(seeds) else np.empty(0, np.int64)

    long = sizes[owner] >= WHOLE
    heads = np.flatnonzero(long & (at < sizes[owner] - 1))
    pairs, items = _pair(words[heads], words[np.minimum(heads + 1, len(words) - 1)]), owner[heads]
    common = shared(pairs, items)
    many = np.bincount(items[common > RARE], minlength=len(sizes))
    single = np.flatnonzero(long & (many[owner] > 0))
    single = single[shared(words[single], owner[single]) <= RARE] if len(single) else single
    found = np.bincount(items[common <= RARE], minlength=len(sizes)) + np.bincount(owner[single], minlength=len(sizes))
    order = np.lexsort((common, items))
    rank = np.arange(len(order)) - np.searchsorted(items[order], items[order])
    chosen = common <= RARE
    chosen[order[(rank < RAREST) & (found[items[order]] == 0)]] = True
    short, whole = _short(words, places)
    least = np.ceil(needed * sizes * (4 * needed - 1) / (1 + 2 * needed) - 1 - 1e-9).astype(np.int64) - many
    return (np.concatenate((pairs[chosen], mix(words[single]), whole)), np.concatenate((items[chosen], owner[single], short)),
            np.concatenate((at[heads][chosen], at[single], np.zeros(len(short), np.int64))), np.where(sizes < WHOLE, 1, np.maximum(least, 1)))


def document_seeds(words: np.ndarray, places: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start word and document of the seeds that may be in the index; ``known`` marks the low bits of its hashes."""
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))
    found = []

    def keep(hashes: np.ndarray, starts: np.ndarray) -> None:
        maybe = known[(hashes & np.uint64(len(known) - 1)).astype(np.int64)]
        found.append((hashes[maybe], starts[maybe], owner[starts[maybe]]))

    for step in (1, 2):
        starts = np.flatnonzero(owner[:-step] == owner[step:])
        keep(_pair(words[starts], words[starts + step]), starts)
    keep(mix(words), np.arange(len(words)))
    short, whole = _short(words, places)
    keep(whole, places[short])
    return tuple(np.concatenate(x) for x in zip(*found))


def smith_waterman(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The best local alignment score of each passage with its item (both one row of word hashes; 0 pads)."""
    best = np.zeros(len(items), np.int32)
    above = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    ramp = np.arange(passages.shape[1] + 1, dtype=np.int32) * -GAP
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        now = np.zeros_like(above)
        now[:, 1:] = above[:, :-1] + np.where((passages == word) & (word != 0), MATCH, MISMATCH)
        np.maximum(now, above + GAP, out=now)
        np.maximum(now, 0, out=now)
        # Gaps along the passage cost one each: a running maximum after the cost is taken out.
        now = np.maximum.accumulate(now + ramp, axis=1) - ramp
        np.maximum(best, now.max(axis=1), out=best)
        above = now
    return best


def least_scores(sizes: np.ndarray, least: float) -> np.ndarray:
    """The score from which an item of so many words counts as found.

    A short item must be there but for one word, whose match is lost and which may cost an edit; one with
    four words or less must be there whole.
    """
    nearly = np.where(sizes <= WHOLE + 1, 1.0, (MATCH * sizes - MATCH + MISMATCH) / (MATCH * np.maximum(sizes, 1)))
    return np.where(sizes < SHORT, np.maximum(nearly, least), least)


def _slots(words: np.ndarray, documents: np.ndarray, size: int) -> np.ndarray:
    """Where a table of ``size`` (a power of two) marks that a document has a word."""
    return (mix(words + mix(documents.astype(np.uint64) + np.uint64(1))) & np.uint64(size - 1)).astype(np.int64)


def _align(ids: list[int], texts: list[str], least: float, drop: bool = False):
    """Match documents with one block of items; ``drop`` gives the documents without a match instead."""
    index: dict = {}

    def prepare() -> None:
        words, places = _words(*flat_texts(pa.array(texts, pa.string())))
        needed = least_scores(np.diff(places), least)
        hashes, item, at, hits = item_seeds(words, places, needed)
        order = np.argsort(hashes, kind="stable")
        values, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
        known = np.zeros(1 << (len(values).bit_length() + 4), bool)
        known[(values & np.uint64(len(known) - 1)).astype(np.int64)] = True
        index.update(words=words, places=places, needed=needed, hits=hits, seeds=values, first=first, count=count, item=item[order], at=at[order], known=known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare()
        sizes = np.diff(index["places"])
        needed = index["needed"]
        for batch in batches:
            data, offsets = flat_texts(batch["text"])
            numbers, items, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
            for first, last in slabs(offsets, 1 << 20):
                words, places = _words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                hashes, starts, owner = document_seeds(words, places, index["known"])
                near = np.minimum(np.searchsorted(index["seeds"], hashes), len(index["seeds"]) - 1)
                hit = np.flatnonzero(index["seeds"][near] == hashes)
                has = np.zeros(1 << (len(words).bit_length() + 4), bool)
                has[_slots(words, np.repeat(np.arange(last - first), np.diff(places)), len(has))] = True
                slots = ragged(index["first"][near[hit]], index["count"][near[hit]])
                hit = np.repeat(hit, index["count"][near[hit]])
                item, document = index["item"][slots], owner[hit]
                # Where the item would begin in the document; hits of one copy agree up to a few edits.
                begin = starts[hit] - index["at"][slots]
                # One alignment serves all hits whose begins lie in the same half item length.
                cell = begin // np.maximum(sizes[item] // 2, 4)
                order = np.lexsort((cell, item, document))
                item, document, cell = item[order], document[order], cell[order]
                new = np.ones(len(item), bool)
                new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1])
                # Edits move the hits of one copy by less than ``SPREAD`` cells.
                line = np.cumsum(new) * (len(words) + 4 * SPREAD) + cell - cell.min(initial=0)
                near_by = np.searchsorted(line, line + SPREAD, "right") - np.searchsorted(line, line - SPREAD)
                new[1:] |= cell[1:] != cell[:-1]
                heads = np.flatnonzero(new & (near_by >= index["hits"][item]))
                # Every kept word adds one word's share to the score at most.
                possible = [np.empty(0, np.int64)]
                for part in np.array_split(heads, len(heads) // 20_000 + 1):
                    if len(part):
                        n = sizes[item[part]]
                        present = has[_slots(index["words"][ragged(index["places"][item[part]], n)], np.repeat(document[part], n), len(has))]
                        possible.append(part[np.add.reduceat(present, np.cumsum(n) - n, dtype=np.int64) >= needed[item[part]] * n])
                heads = np.concatenate(possible)
                for part in np.array_split(heads, len(heads) // 500 + 1):
                    if not len(part):
                        continue
                    own, doc = item[part], document[part]
                    # A copy with the least score has at most so many words added.
                    width, added = np.maximum(sizes[own] // 2, 4), np.ceil(MATCH * sizes[own] * (1 - needed[own])).astype(np.int64)
                    low = np.maximum(cell[part] * width - added, places[doc])
                    length = np.minimum((cell[part] + 1) * width + sizes[own] + added, places[doc + 1]) - low
                    rows = [np.zeros((len(part), int(n.max())), np.uint64) for n in (length, sizes[own])]
                    for row, source, start, n in ((rows[0], words, low, length), (rows[1], index["words"], index["places"][own], sizes[own])):
                        row[np.arange(row.shape[1]) < n[:, None]] = source[ragged(start, n)]
                    score = smith_waterman(*rows) / (MATCH * sizes[own])
                    good = score >= needed[own]
                    numbers.append(doc[good] + first)
                    items.append(own[good])
                    scores.append(score[good])
            number, item, score = np.concatenate(numbers), np.concatenate(items), np.concatenate(scores)
            if drop:
                clean = np.ones(batch.num_rows, bool)
                clean[number] = False
                yield batch.filter(pa.array(clean))
                continue
            order = np.lexsort((-score, item, number))
            number, item, score = number[order], item[order], score[order]
            once = np.ones(len(number), bool)
            once[1:] = (number[1:] != number[:-1]) | (item[1:] != item[:-1])
            rows = batch.drop_columns(["text"]).take(pa.array(number[once]))
            yield rows.append_column("item_id", pa.array([ids[i] for i in item[once]], pa.int64())).append_column("score", pa.array(score[once], pa.float64()))

    return run


def _item_blocks(benchmark: DataFrame) -> list[tuple[list[int], list[str]]]:
    """The items' ids and texts, in blocks of about ``BLOCK_BYTES``."""
    blocks, size = [], BLOCK_BYTES + 1
    for row in benchmark.select("item_id", "text").filter(r"text RLIKE '[\\pL\\pN]'").toLocalIterator():
        if size > BLOCK_BYTES:
            blocks.append(([], []))
            size = 0
        blocks[-1][0].append(row.item_id)
        blocks[-1][1].append(row.text)
        size += len(row.text.encode())
    return blocks


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for every document that holds a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  ``score`` is 1 for a
    full copy; matches from ``least`` on are returned, of short items only nearly whole ones.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    columns = "doc_id long, item_id long, score double"
    blocks = _item_blocks(benchmark)
    if not blocks:
        return docs.limit(0).select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionAll, (docs.mapInArrow(_align(ids, texts, least), columns) for ids, texts in blocks))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item (see :func:`find_contamination`)."""
    for ids, texts in _item_blocks(benchmark):
        docs = docs.mapInArrow(_align(ids, texts, least, drop=True), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how much of it."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
