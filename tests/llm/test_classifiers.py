"""Held-out accuracy of the quality and toxicity scores, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from inkwell.llm.quality import document_quality, fit_non_negative, score_quality, share_of_good
from inkwell.llm.toxicity import document_toxicity, score_toxicity, text_features, triple_vectors, word_scores, words_of


@pytest.mark.parametrize(("query", "label", "least"), [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, root, query, label, least):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = query(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(tested) > 50 and np.mean([r.predicted == truth[r.doc_id] for r in tested]) >= least


def test_word_scores_are_kernel_sums():
    text, borders, places = words_of(pa.array(["An oaf, an OA-F!", None, "é x"]))
    weights = np.random.default_rng(0).normal(size=32**3).astype(np.float32)
    vectors = triple_vectors(text, borders, np.arange(len(borders)))
    scores = word_scores(text, borders, weights)
    assert places.tolist()[0] == 0 and np.allclose(scores[:4], (vectors @ weights)[:4], atol=1e-4)
    assert np.isclose(scores[1], scores[3])


def test_gapped_insults(spark):
    """Made-up sentences: one insult, later written with gaps or inserted letters."""
    rng = np.random.default_rng(1)
    clean = ["".join(rng.choice(list("aeiourstnlmd"), rng.integers(2, 9))) for _ in range(400)]
    sentence = lambda: " ".join(rng.choice(clean, 12))
    rows = [(i, f"{sentence()} scumbag {sentence()}" if i % 3 == 0 else sentence(), int(i % 3 == 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    forms = ["scumbag", "SCUMBAG!", "s.c.u.m.b.a.g", "s c u m b a g", "scuxmbag", "scumbbag"]
    fresh = [(1000 + i, f"{sentence()} {form} {sentence()}") for i, form in enumerate(forms)] + [(2000 + i, sentence()) for i in range(50)] + [(3000, ""), (3001, None), (None, "fine")]
    got = score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), known, known.select("doc_id", "toxic")).collect()
    assert {r.doc_id for r in got if r.score >= 0.5} == set(range(1000, 1000 + len(forms)))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", 5.0), (2, None, None)], "doc_id long, text string, n double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_toxicity(docs, docs, labels).collect()} == {0.0}
    assert {(r.score, r.n) for r in score_quality(docs, docs, labels).collect()} == {(0.5, 5.0), (0.5, None)}
    assert score_quality(docs.limit(0), docs, labels).collect() == []


def test_risk_learns_without_bad_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (3000, 5)), rng.normal(-1, 1, (1000, 5))
    weights = fit_non_negative(good[:1500], np.vstack((good[1500:], bad[:500])), 0.75)
    assert (good @ weights[:-1] + weights[-1] > 0).mean() > 0.95 and (bad @ weights[:-1] + weights[-1] < 0).mean() > 0.9


def test_prior_needs_no_bad_labels(spark, root):
    """Without any label for a bad text, most bad texts still fail and good ones pass."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = [r for r in score_quality(docs, docs, labels.filter("quality = 1")).collect() if truth.get(r.doc_id) is not None]
    passed = lambda quality: np.mean([r.score >= 0.5 for r in rows if truth[r.doc_id] == quality])
    assert passed(1) >= 0.97 and passed(0) <= 0.1


@pytest.mark.parametrize("share", [0.2, 0.6, 0.95])
def test_share_of_good_from_scores(share):
    rng = np.random.default_rng(0)
    mixed = np.where(rng.random(4000) < share, rng.normal(3, 1, 4000), rng.normal(-3, 1, 4000))
    assert abs(share_of_good(rng.normal(3, 1, 2000), mixed) - share) < 0.05


def test_equal_words_of_neighbouring_texts_all_count():
    """Texts of one bad word each, and one that repeats it, score the same wherever they stand."""
    scores = np.array([1.5, 1.5, 1.5, 1.5, -0.9, 1.5])
    places = np.array([0, 1, 1, 2, 4, 6, 6])
    together = text_features(scores, places)
    alone = [text_features(scores[a:b], np.array([0, b - a])) for a, b in zip(places[:-1], places[1:])]
    assert np.array_equal(together, np.vstack(alone))
