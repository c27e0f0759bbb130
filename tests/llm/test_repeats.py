"""Repeated bytes and passages against brute force over every window."""

import hashlib
import random
import re

import numpy as np
import pytest

from inkwell.llm import lempel_ziv_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, home int"


def covered(items, window):
    """Marked symbols of each (doc_id, symbols), by looking at every window."""
    first = {}
    for doc, symbols in items:
        for i in range(len(symbols) - window + 1):
            key = tuple(symbols[i : i + window])
            first[key] = min(first.get(key, doc), doc) if doc is not None else first.get(key, float("inf"))
    out = []
    for doc, symbols in items:
        marks = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            if doc is not None and first[tuple(symbols[i : i + window])] < doc:
                marks[i : i + window] = [True] * window
        out.append(marks)
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented texts with shared passages, copies, repeats, odd characters, nulls and repeated rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abé ñ", k=rng.randint(1, 5))).strip() or "x" for _ in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [text(70), text(55), text(50)]
    texts = [text(rng.randint(0, 150)) for _ in range(40)]
    texts += [f"{text(20)} {rng.choice(shared)}\n{text(30)}\t{rng.choice(shared)}" for _ in range(40)]
    texts += [texts[45], texts[45], "again " * 120, "again " * 90, "", "  \n ", "é", text(5000), shared[0], "a\0b" * 40, "a\0b" * 41]
    out = [(i * 7 % 101 - 5, t, "en", i) for i, t in enumerate(texts)]
    return out + [out[50], (out[51][0], shared[1], None, None), (None, shared[0], "en", 1), (500, None, None, None)]


def test_bytes_match_brute_force(spark, rows):
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    items = [(r[0], (r[1] or "").encode()) for r in rows]
    expected = []
    for (doc, data), marks in zip(items, covered(items, 50)):
        runs = len(re.findall("1+", "".join("01"[m] for m in marks)))
        expected.append((doc, len(data), sum(marks), runs, bytes(b for b, m in zip(data, marks) if not m)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=key) == sorted(expected, key=key)
    assert sum(r[2] for r in expected) > 5000
    assert {r.rest.home for r in got} == {r[3] for r in rows}


def test_passages_match_brute_force(spark, rows):
    got = lempel_ziv_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")).collect()
    items = [(r[0], re.findall(rb"[^\x20\x09-\x0D]+", (r[1] or "").encode())) for r in rows]
    expected = [(doc, len(w), sum(marks), b" ".join(x for x, m in zip(w, marks) if not m)) for (doc, w), marks in zip(items, covered(items, 50))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in got), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeated_bytes(empty).collect() == []
    assert lempel_ziv_dedup.remove_repeated_passages(empty).collect() == []


def test_shards_agree_with_one_suffix_array():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 30, 200)
    text = rng.integers(97, 99, int((counts + 11).sum())).astype(np.uint8)
    docs = rng.integers(0, 50, 200)
    whole = suffix_dedup.first_documents(text, counts, docs, 12)
    assert np.array_equal(whole, suffix_dedup.first_documents(text, counts, docs, 12, shard_bytes=400))


def test_factors_copy_earlier_text_greedily():
    """Made-up words: the second text copies two pieces of the first one."""
    first, second = np.arange(1, 21), np.concatenate(([90], np.arange(3, 10), np.arange(12, 18), [91]))
    words = np.concatenate((first, second)).astype(np.uint64)
    begins, lengths, docs = lempel_ziv_dedup.factors(words, np.array([20, 35]), np.array([4, 9]), 4)
    assert sorted(zip(begins.tolist(), lengths.tolist(), docs.tolist())) == [(21, 7, 4), (28, 6, 4)]
    # The text with the higher number is the copy, wherever it stands.
    begins, _, docs = lempel_ziv_dedup.factors(words, np.array([20, 35]), np.array([9, 4]), 4)
    assert sorted(begins.tolist()) == [2, 11] and set(docs.tolist()) == {4}


def test_suffix_array_and_common_prefixes():
    text = np.frombuffer(b"banana bandana banana", np.uint8)
    words = suffix_dedup._words(text)
    order = suffix_dedup.suffix_array(words, 64)
    suffixes = [text[i:].tobytes() for i in order]
    assert suffixes == sorted(suffixes)
    shared = [len(next(a[:n] for n in range(min(len(a), len(b)), -1, -1) if a[:n] == b[:n])) for a, b in zip(suffixes, suffixes[1:])]
    assert suffix_dedup.common_prefixes(text, words, order, 64)[1:].tolist() == shared


def test_digest_query(spark, small_root):
    rows = suffix_dedup.repeated_byte_report(spark, small_root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    whole = [r for r in rows if r.n_removed == 0]
    assert whole and all(r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in whole)
