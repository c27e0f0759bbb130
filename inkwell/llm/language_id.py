"""Tell a text's language by how few phrases it takes to copy it from known text.

Cross-parsing reads a text as the longest phrases that also stand somewhere in a language's sample; the
phrase count, normalised by the text's length and the sample's, estimates the cross-entropy.  A suffix
automaton of the sample follows the current phrase one letter at a time.  Long texts are read in slices
side by side, so NumPy steps through thousands of them at once.

Edge cases: a null text, or one without a letter, is ``und`` with score 0; ties go to the language that
comes first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.labelled import held_out, sample_per_label
from inkwell.llm.tokens import flat_texts, slabs
from inkwell.session import read_table

#: Letters of a text that are read in one go; a phrase ends with its slice.
SLICE = 512
_DONE = np.int32(1 << 30)


def _is_letter() -> np.ndarray:
    """Bytes that count: a-z and everything outside ASCII (texts are lower-cased before)."""
    byte = np.arange(256)
    return (byte >= 128) | ((byte >= 97) & (byte <= 122))


LETTERS = _is_letter()


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters with single spaces between words, end to end, and ``n + 1`` offsets."""
    data, offsets = flat_texts(pc.utf8_lower(texts.cast(pa.large_string())))
    keep = LETTERS[data]
    out = np.where(keep, data, np.uint8(32))
    keep[1:] |= keep[:-1] & ~keep[1:]
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The states' transitions: from state 0, exactly the substrings of ``text`` can be read."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


@lru_cache(maxsize=4)
def _tables(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The symbol of each byte, and each sample's next state for every state and symbol.

    A letter that ends the phrase leads to the state after that letter alone, marked with ``_DONE``.
    """
    known = np.unique(np.frombuffer(b"".join(samples), np.uint8))
    symbol = np.zeros(256, np.int32)
    symbol[known] = np.arange(1, len(known) + 1)
    width, tables = len(known) + 1, []
    for sample in samples:
        moves = suffix_automaton(sample)
        start = np.zeros(width, np.int32)
        for byte, state in moves[0].items():
            start[symbol[byte]] = state * width
        table = np.tile(start | _DONE, (len(moves), 1))
        rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        table[rows, symbol[[b for m in moves for b in m]]] = np.array([s * width for m in moves for s in m.values()], np.int32)
        tables.append(table.ravel())
    return symbol, tables


def phrase_counts(letters: np.ndarray, offsets: np.ndarray, samples: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each document takes (row) from each sample (column)."""
    symbol, tables = _tables(samples)
    sizes = np.diff(offsets)
    slices = -(-sizes // SLICE)
    document = np.repeat(np.arange(len(sizes)), slices)
    place = np.arange(len(document)) - np.repeat(np.cumsum(slices) - slices, slices)
    start = offsets[document] + place * SLICE
    length = np.minimum(sizes[document] - place * SLICE, SLICE)
    order = np.argsort(-length, kind="stable")
    start, length, symbols = start[order], length[order], symbol[letters]
    running = len(length) - np.searchsorted(length[::-1], np.arange(SLICE), "right")
    counts = np.zeros((len(tables), len(length)), np.int32)
    states = np.zeros((len(tables), len(length)), np.int32)
    for i in range(int(length[0]) if len(length) else 0):
        n = running[i]
        now = symbols[start[:n] + i]
        for state, count, table in zip(states, counts, tables):
            after = table[state[:n] + now]
            count[:n] += after >> 30
            np.bitwise_and(after, _DONE - 1, out=state[:n])
    total = np.zeros((len(sizes), len(tables)), np.int64)
    np.add.at(total, document[order], counts.T + 1)
    return total


def _predict(languages: list[str], samples: tuple[bytes, ...]):
    scale = np.array([log(len(s) + 2) for s in samples])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            real = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            _, sizes = flat_texts(batch["text"])
            costs = []
            for first, last in slabs(sizes, 4 << 20):
                letters, offsets = letters_of(batch["text"].slice(first, last - first))
                costs.append(phrase_counts(letters, offsets, samples) * scale)
            cost = np.maximum(np.concatenate(costs), 1e-9) if costs else np.ones((0, len(samples)))
            best = cost.argmin(axis=1)
            share = (1 / cost).max(axis=1) / (1 / cost).sum(axis=1)
            names = np.where(real, np.array(languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(real, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, texts_per_language: int = 60, letters_per_language: int = 20_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    Learns from ``labelled`` (``doc_id``, ``text``, ``lang``): for each language at most
    ``texts_per_language`` texts, as far as they fill ``letters_per_language`` letters.
    """
    chosen = sample_per_label(labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang"), "lang", texts_per_language)
    # Slices of equal size keep one long text from being all that a language is known by.
    share = max(1, 4 * letters_per_language // texts_per_language)
    rows = labelled.join(chosen, ["doc_id", "lang"]).select("lang", F.substr("text", F.lit(1), F.lit(share)).alias("text"), F.xxhash64("doc_id").alias("place")).collect()
    known: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place, r.text)):
        known.setdefault(row.lang, []).append(row.text)
    samples = {lang: letters_of(pa.array([" ".join(texts)]))[0].tobytes()[:letters_per_language] for lang, texts in known.items()}
    samples = {lang: text for lang, text in samples.items() if text}
    docs = docs.select("doc_id", "text")
    if not samples:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(_predict(list(samples), tuple(samples.values())), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, docs.filter(~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
