"""Remove passages that earlier documents already have, as stretches of words copied from them.

Texts are parsed relative to blocks of reference text: each *factor* is copied word by word from an earlier
document, as far as the copy goes.  Only factors of at least ``window`` words count.  A word goes if it lies in
such a factor; all blocks are judged on the input, not on what is left of it.

Edge cases: a null or blank text has no words and stays; a document without ``doc_id`` is compared with
nothing and stays whole; rows with the same ``doc_id`` do not remove each other's text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tokens import flat_texts, gram_hashes, word_hashes
from inkwell.llm.windows import WindowSpec, kept_pieces, mark_repeats, ragged
from inkwell.session import read_table


def factors(words: np.ndarray, ends: np.ndarray, docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse stretches of text greedily into copies from documents before their own.

    The stretches stand end to end in ``words`` and stop at ``ends``; ``docs`` has the document of each.  All of them
    are the reference block, indexed by the first ``window`` words of a copy.  Each stretch has a cursor.  Where
    an earlier document has the words at the cursor, the factor grows word by word until the texts differ or one of
    them ends; else the cursor moves on by a word.  The next factor may begin inside the last one, at the first window
    that leaves it, so no repeat across the border of two factors is missed.

    Returns where each factor begins, its length in words and the document it copies.
    """
    sizes = np.diff(ends, prepend=0)
    places = ragged(ends - sizes, np.maximum(sizes - window + 1, 0))
    grams = gram_hashes(words, window)
    owner = np.repeat(np.arange(len(ends)), sizes)
    order = np.lexsort((docs[owner[places]], grams[places]))
    keys = grams[places[order]]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    keys, first = keys[heads], places[order[heads]]

    found = []
    stretch, cursor = np.arange(len(ends)), ends - sizes
    while True:
        inside = cursor + window <= ends[stretch]
        stretch, cursor = stretch[inside], cursor[inside]
        if not len(stretch):
            break
        source = first[np.searchsorted(keys, grams[cursor])]
        length = np.zeros(len(cursor), np.int64)
        growing = np.flatnonzero(docs[owner[source]] < docs[stretch])
        room = np.minimum(ends[stretch] - cursor, ends[owner[source]] - source)
        while len(growing):
            same = words[cursor[growing] + length[growing]] == words[source[growing] + length[growing]]
            growing = growing[same]
            length[growing] += 1
            growing = growing[length[growing] < room[growing]]
        long = length >= window
        found.append((cursor[long], length[long], docs[owner[source[long]]]))
        cursor = cursor + np.where(long, length - window + 1, 1)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def first_documents(words: np.ndarray, counts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For every ``window``-word passage a document that has it: an earlier one if there is any, else its own."""
    sizes = counts + window - 1
    ends = np.cumsum(sizes)
    begins, lengths, sources = factors(words, ends, docs, window)
    answer = np.repeat(docs, sizes)
    answer[ragged(begins, lengths - window + 1)] = np.repeat(sources, lengths - window + 1)
    return answer[ragged(ends - sizes, counts)]


def _report(docs: pa.Table, mask: np.ndarray) -> pa.Table:
    data, offsets = flat_texts(docs["text"])
    _, starts, ends, word_offsets = word_hashes(data, offsets)
    removed, kept = [], []
    for at, (n, _, own) in zip(word_offsets, kept_pieces(mask, word_offsets)):
        removed.append(n)
        left = at + np.flatnonzero(~own)
        if not len(left):
            kept.append(b"")
            continue
        # Each kept word with one byte after it, which becomes the space.
        sizes = ends[left] - starts[left] + 1
        places = ragged(starts[left], sizes)
        text = data[np.minimum(places, len(data) - 1)]
        text[np.cumsum(sizes) - 1] = 32
        kept.append(text[:-1].tobytes())
    columns = [("n_words", pa.array(np.diff(word_offsets))), ("n_removed", pa.array(removed, pa.int64())), ("kept", pa.array(kept, pa.binary()))]
    for name, column in columns:
        docs = docs.append_column(name, column)
    return docs.drop_columns(["text", "home"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each row of ``docs`` with its words counted, the words removed, and the ``kept`` ones joined by spaces.

    ``docs`` has ``doc_id`` and ``text``; other columns come back in the struct ``rest``.
    """
    return mark_repeats(docs, WindowSpec("words", window, min(5, window)), first_documents, _report, "n_words long, n_removed long, kept binary")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as parts of 50-word repeats, and a digest of what is left."""
    found = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
