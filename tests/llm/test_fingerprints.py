"""Span hashes against plain comparison, and likeness of edited texts."""

import os

import numpy as np

from inkwell.llm.fingerprints import PrefixHashes, compare_fingerprints, fingerprint_texts, likeness, with_fingerprints
import pyarrow as pa


def test_spans_and_extensions_match_plain_comparison():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2, 400), rng.integers(0, 2, 300)
    b[100:180] = a[200:280]
    first, second = PrefixHashes(a), PrefixHashes(b)
    at, there = rng.integers(0, 400, 500), rng.integers(0, 300, 500)
    at[0], there[0] = 200, 100

    def plain(i, j):
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        return n

    assert first.common_extension(at, second, there).tolist() == [plain(i, j) for i, j in zip(at, there)]
    assert first.common_extension(at[:1], second, there[:1])[0] >= 80


def texts(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(n))


def test_likeness_follows_the_shared_share():
    a, b = texts(1, 3000), texts(2, 3000)
    half = len(a) // 2
    prints = fingerprint_texts(pa.array([a, b, a[:half] + b[half:], b[:half] + a[half:], b[:500] + a, a + a[:200], a, None, "", "ab"]))
    near = [compare_fingerprints(prints[0], p) for p in prints]
    assert near[0] == near[6] == 1 and prints[0] == prints[6] and near[1] == near[7] == near[8] == 0
    assert all(abs(near[i] - 0.5) < 0.06 for i in (2, 3)) and near[4] > 0.9 and near[5] > 0.9
    assert compare_fingerprints(prints[7], prints[8]) == 1 and compare_fingerprints(prints[9], prints[8]) == 0


def test_repetitive_and_long_texts_have_short_fingerprints():
    long = texts(3, 400_000)
    prints = fingerprint_texts(pa.array(["a" * 500_000, "ab" * 5000, long, "a line again\n" * 4000]))
    assert max(map(len, prints)) < 3000
    (cut,) = fingerprint_texts(pa.array(["a" * 300_000 + "b" * 200_000]))
    assert abs(compare_fingerprints(prints[0], cut) - 0.6) < 0.05


def test_real_documents_keep_their_columns(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    found = with_fingerprints(docs).select("*", likeness("fingerprint", "fingerprint").alias("same"))
    assert found.columns[:-2] == docs.columns and found.filter("same < 1").count() == 0
    # Equal texts and only they have equal fingerprints here.
    assert found.select("fingerprint").distinct().count() == docs.selectExpr("coalesce(text, '')").distinct().count()
    assert with_fingerprints(docs.limit(0)).collect() == []
