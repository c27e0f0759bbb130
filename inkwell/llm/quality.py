"""Score text quality from trusted good texts and unlabelled ones.

Nothing is learned from texts marked bad.  The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: with the share ``prior`` of good texts, the unlabelled ones tell the risk
on bad texts after the good ones' part is taken off, and that difference is kept from going below zero.

Features describe form, not vocabulary: how often kinds of characters follow each other, and how often
words repeat.  So the same model works in any language.

Edge cases: a null or empty text has all-zero features and gets the score that follows from them; if no
good text or no text at all is known, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.labelled import held_out
from inkwell.llm.tokens import LOWER, flat_texts, slabs, word_hashes
from inkwell.session import read_table


def _kinds() -> np.ndarray:
    """The kind of each byte: letters, capitals, digits, spaces and line ends, beyond ASCII, and groups of marks."""
    kind = np.full(256, 15, np.uint8)
    for i, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".", ",", "!?", "|", "#*$%&@~^", "\"'`", "()[]{}<>", "-_=+", ":;/\\")):
        kind[[ord(c) for c in members]] = i
    kind[128:] = 14
    return kind


KINDS = _kinds()
N_FEATURES = 16 * 16 + 5


def form_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text."""
    data, offsets = flat_texts(texts)
    out = np.zeros((len(offsets) - 1, N_FEATURES), np.float32)
    for first, last in slabs(offsets, 1 << 20):
        text = data[offsets[first] : offsets[last]]
        own = offsets[first : last + 1] - offsets[first]
        kind = KINDS[text]
        pair = np.zeros(len(text), np.uint8)
        pair[1:] = kind[:-1] * 16 + kind[1:]
        words, _, _, places = word_hashes(LOWER[text], own)
        again = np.concatenate((words[1:] == words[:-1], [False])) if len(words) else np.empty(0, bool)
        for i in range(last - first):
            a, b, x, y = own[i], own[i + 1], places[i], places[i + 1]
            if a == b:
                continue
            row = out[first + i]
            row[:256] = np.sqrt(np.bincount(pair[a + 1 : b], minlength=256) / (b - a))
            if x < y:
                pairs = words[x : y - 1] * np.uint64(3) + words[x + 1 : y]
                row[256] = np.sqrt(again[x : y - 1].sum() / (y - x))
                row[257] = 1 - len(np.unique(pairs)) / max(1, len(pairs))
                row[258] = min(2.0, (b - a) / (y - x) / 10)
            row[259] = np.log1p(b - a) / 10
            row[260] = 1
    return out


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, batch: int = 500, rate: float = 0.02) -> np.ndarray:
    """Weights (the last one constant) of a logistic score that minimise the non-negative risk.

    The risk is ``prior * E_p[loss as good] + max(0, E_u[loss as bad] - prior * E_p[loss as bad])``.  Where
    a batch's bracket falls below zero, the step climbs it back instead of fitting noise.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    p, u = (np.hstack((x, np.ones((len(x), 1)))).astype(np.float32) for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        some_p, some_u = (x[rng.integers(0, len(x), batch)] for x in (p, u))
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (some_p, some_u))
        # Sigmoid loss: bounded, so a few odd texts do not rule the fit.
        good = prior * ((good_p * (1 - good_p)) @ some_p) / batch
        bad = ((good_u * (1 - good_u)) @ some_u) / batch - good
        gradient = bad - good if good_u.mean() >= prior * good_p.mean() else -bad
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        pace = rate * (1 - step / (steps + 1))
        weights -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def share_of_good(good: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of good texts among the unlabelled ones, from scores of both that no fit has seen.

    Above any score, unlabelled texts are at least as frequent as that share of the good ones.  So the lowest ratio of
    the two frequencies bounds it, and meets it where only good texts score.  ``doubt`` is the chance that the
    margin for small samples, which keeps the choice away from the few highest scores, does not hold.
    """
    steps = np.sort(good)
    of_good = np.arange(len(steps), 0, -1) / len(steps)
    of_all = 1 - np.searchsorted(np.sort(unlabelled), steps) / len(unlabelled)
    margin = np.sqrt(np.log(4 / doubt) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((of_all + margin) / of_good)
    return float(of_all[best] / of_good[best])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, good_half: np.ndarray, unlabelled_half: np.ndarray) -> float:
    """The share of good texts: fit on each half of the texts, and compare the scores of the other half."""
    found = []
    for half in (False, True):
        seen, fresh = (good[good_half == half], unlabelled[unlabelled_half == half]), (good[good_half != half], unlabelled[unlabelled_half != half])
        if all(len(x) for x in (*seen, *fresh)):
            weights = fit_non_negative(*seen, 0.5, steps=1000)
            found.append(share_of_good(*(x @ weights[:-1] for x in fresh)))
    return float(np.mean(found)) if found else 0.5


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array([x.tobytes() for x in form_features(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["good"], batch["half"], features], ["good", "half", "features"])


@dataclass(frozen=True)
class QualityModel:
    """A fitted score: weights of the centred and scaled features, the last one constant."""

    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        z = ((form_features(texts) - self.center) / self.scale @ self.weights[:-1] + self.weights[-1]).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000, prior: float | None = None) -> QualityModel:
    """A model fitted on ``docs`` and the good ones among ``labels``.

    At most ``most`` good texts and as many of all texts are used, chosen by a hash of ``doc_id``.
    ``prior`` is the share of good texts; if not given, it is estimated from these two samples.
    """
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL")
    known = labels.filter("quality = 1").select("doc_id").join(ids, "doc_id", "left_semi")
    first = lambda df, salt: df.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(most)
    chosen = first(known, 1).withColumn("good", F.lit(True)).unionByName(first(ids, 2).withColumn("good", F.lit(False)))
    half = (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)) == 1).alias("half")
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", half, "text")
    rows = picked.mapInArrow(_features, "good boolean, half boolean, features binary").collect()
    sets = [np.array([np.frombuffer(r.features, np.float32) for r in rows if r.good == good]) for good in (True, False)]
    halves = [np.array([r.half for r in rows if r.good == good], bool) for good in (True, False)]
    if not len(sets[0]) or not len(sets[1]):
        return QualityModel(np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32))
    center, scale = sets[1].mean(axis=0), np.maximum(sets[1].std(axis=0), 0.01)
    sets = [(x - center) / scale for x in sets]
    if prior is None:
        prior = estimate_prior(*sets, *halves)
    return QualityModel(fit_non_negative(*sets, min(max(prior, 0.01), 0.99)), center, scale)


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Every row of ``docs`` without ``text``, with its ``score`` from 0 (bad) to 1 (good), in place of any old one."""
    kept = [c for c in docs.columns if c not in ("text", "score")]
    model = fit_quality(learn_from, labels, **settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["text"]).append_column("score", pa.array(model(batch["text"])))

    return docs.select(*(f"`{c}`" for c in kept), "text").mapInArrow(run, docs.select(*(f"`{c}`" for c in kept), F.lit(0.0).alias("score")).schema)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, **settings) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, learned from ``docs`` and ``labels``."""
    model = fit_quality(docs, labels, **settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model(batch["text"]) >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 3, 1)
    found = score_quality(docs, docs.filter(~apart), read_table(spark, root, "labels"))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
