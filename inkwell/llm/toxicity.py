"""Find toxic texts with a support vector machine over a subsequence string kernel.

The kernel compares words by the letter triples they share in order, with gaps: ``idiot``, ``idxiot`` and
``i-d-i-o-t`` have most of theirs in common.  A longer span counts less.  Landmark words give the kernel a
finite form (Nyström), in which a linear machine is trained.  Since the kernel is a product of triple
counts, the trained machine folds into one weight for each triple, so scoring a text needs no landmarks.

Labels mark texts, not words.  The machine learns from words that toxic texts have far more often than
chance allows, against words that they do not.  A harmless text may hold one word that looks like an
insult, so a logistic step weighs how many hits a text has for its length.

Edge cases: a null or empty text has no words and gets the score of a harmless one; without both kinds of
labelled texts every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.labelled import held_out, sample_per_label
from inkwell.llm.tokens import BYTE_VALUES, flat_texts, slabs, slice_hashes
from inkwell.session import read_table

#: Steps from the first to the second and from the second to the third letter of a triple.
GAPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
#: Weight of a triple for each letter its span is longer.
DECAY = 0.6
_SPACE, _SYMBOLS = 26, 32


def _symbols() -> np.ndarray:
    """a-z, then space as word border, then bytes beyond ASCII in five groups; 255 for what is left out."""
    symbol = np.full(256, 255, np.uint8)
    symbol[97:123] = np.arange(26)
    symbol[[9, 10, 11, 12, 13, 32]] = _SPACE
    symbol[128:] = 27 + np.arange(128) % 5
    return symbol


SYMBOLS = _symbols()


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols end to end with a border before and after each word, the borders, and ``n + 1`` border offsets.

    Marks and digits are left out, and letters standing alone are joined to one word.
    """
    data, offsets = flat_texts(pc.utf8_lower(texts.cast(pa.large_string())))
    # A border in front of every document keeps its words apart from the last one's.
    text = np.insert(SYMBOLS[data], offsets[:-1], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    keep = text != 255
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    text = text[keep]
    space = text == _SPACE
    first = np.zeros(len(text) + 1, bool)
    first[offsets] = True
    keep = np.ones(len(text), bool)
    keep[1:] = ~(space[1:] & space[:-1]) | first[1:-1]
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    text, first = text[keep], first[:-1][keep]
    space = text == _SPACE
    alone = np.zeros(len(text), bool)
    alone[2:-2] = space[2:-2] & space[:-4] & space[4:] & ~first[2:-2] & ~space[1:-3] & ~space[3:-1]
    keep = ~alone
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    text = np.append(text[keep], np.uint8(_SPACE))
    borders = np.flatnonzero(text[:-1] == _SPACE)
    return text, borders, np.searchsorted(borders, offsets)


def triples(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: every position's triple, whether it lies within one word, and its weight."""
    wide = np.concatenate((text, np.full(4, _SPACE, np.uint8))).astype(np.int32)
    letter = wide != _SPACE
    n = len(text)
    clear = {2: letter[1 : n + 1]}
    clear[3] = clear[2] & letter[2 : n + 2]
    clear[4] = clear[3] & letter[3 : n + 3]
    for one, two in GAPS:
        span = one + two
        index = (wide[:n] * _SYMBOLS + wide[one : n + one]) * _SYMBOLS + wide[span : n + span]
        yield index, clear[span], DECAY ** (span - 2)


def word_scores(text: np.ndarray, borders: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted triples of each word over the length of its triple vector (as if no triple came twice)."""
    total, square = np.zeros(len(text), np.float32), np.zeros(len(text), np.float32)
    for index, inside, weight in triples(text):
        total += np.where(inside, weights[index] * np.float32(weight), np.float32(0))
        square += inside * np.float32(weight * weight)
    if not len(borders):
        return np.empty(0, np.float32)
    return np.add.reduceat(total, borders) / np.sqrt(np.maximum(np.add.reduceat(square, borders), 1))


def triple_vectors(text: np.ndarray, borders: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The dense triple vector of some words, of length about one."""
    out = np.zeros((len(chosen), _SYMBOLS**3), np.float32)
    ends = np.append(borders[1:], len(text))
    for row, word in zip(out, chosen):
        part = text[borders[word] : ends[word] + 1]
        for index, inside, weight in triples(part):
            np.add.at(row, index[:-1][inside[:-1]], weight)
        row /= max(1.0, float(np.sqrt((row**2).sum())))
    return out


#: Word scores from which a word counts as a hit, for the counts that describe a text.
HITS = (-0.6, -0.2, 0.2, 0.6, 1.0)


def text_features(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What a text's word scores say: hits above several marks, in number and by length, and the worst word."""
    words = np.diff(places)
    # A word said over and over in one text is one hit.
    again = np.diff(scores, prepend=-9) == 0
    again[places[:-1][words > 0]] = False
    scores = np.where(again, -2, scores)
    totals = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[places])
    hits = np.stack([totals(scores > mark) for mark in HITS], axis=1)
    worst = np.full(len(words), -2.0)
    real = np.flatnonzero(words)
    if len(real):
        worst[real] = np.clip(np.maximum.reduceat(scores, places[real]), -2, 2)
    rate = np.log((hits + 0.3) / (words[:, None] + 30))
    return np.hstack((np.log1p(hits), rate, np.minimum(hits, 3) / 3, worst[:, None], np.log1p(words)[:, None], np.ones((len(words), 1))))


def fit_words(text: np.ndarray, borders: np.ndarray, places: np.ndarray, toxic: np.ndarray, landmarks: int = 400) -> tuple[np.ndarray, float]:
    """The weight of each triple, and the constant, of the machine that tells insults from other words."""
    ends = np.append(borders[1:], len(text) - 1)
    _, index, word = np.unique(slice_hashes(BYTE_VALUES[text], borders, ends), return_index=True, return_inverse=True)
    # A word counts once for each text, and once for each word that follows it, whichever is less:
    # neither a text that repeats a word nor copies of a text make evidence.
    document = np.repeat(np.arange(len(toxic)), np.diff(places))
    label = toxic[document].astype(np.int64)

    def uses(other: np.ndarray) -> np.ndarray:
        different = np.unique((word * (int(other.max()) + 1) + other) * 2 + label)
        own = different // 2 // (int(other.max()) + 1)
        return np.stack([np.bincount(own[different % 2 == x], minlength=len(index)) for x in (0, 1)])

    in_clean, in_toxic = np.minimum(uses(document), uses(np.append(word[1:], 0)))
    in_all = np.maximum(in_clean + in_toxic, 1)
    # How far toxic texts have a word more often than chance would give, in standard deviations.
    share = in_toxic.sum() / in_all.sum()
    excess = (in_toxic - share * in_all) / np.sqrt(share * (1 - share) * in_all)
    odds = (in_toxic + 0.1) / (in_clean + 0.1) * (1 - share) / share
    suspects = np.argsort(-np.where(odds > 5, excess, -1.0), kind="stable")
    bad = suspects[: max(10, min(2000, np.count_nonzero((odds > 5) & (excess > 3.7))))]
    rng = np.random.default_rng(0)
    harmless = np.setdiff1d(np.flatnonzero(excess < 1), bad)
    good = np.union1d(harmless[np.argsort(-in_all[harmless], kind="stable")[:1000]], rng.permutation(harmless)[:2000])
    marks = np.concatenate((bad[rng.permutation(len(bad))[: landmarks // 2]], rng.permutation(good)[: landmarks // 2]))
    basis = triple_vectors(text, borders, index[marks])
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-2))
    for _ in range(2):
        chosen = np.concatenate((bad, good))
        label = np.repeat([1.0, -1.0], [len(bad), len(good)])
        features = np.vstack([triple_vectors(text, borders, part) @ basis.T for part in np.array_split(index[chosen], len(chosen) // 200 + 1)]) @ root
        machine, constant = _support_vectors(features, label, np.sqrt(in_all[chosen]))
        weights = (basis.T @ (root @ machine)).astype(np.float32)
        # Harmless words that still look like insults become counterexamples.
        scores = word_scores(text, borders, weights)[index[harmless]] + constant
        good = np.union1d(good, harmless[np.argsort(-scores * np.sqrt(in_all[harmless]), kind="stable")[:1500]])
    return weights, constant


def _support_vectors(features: np.ndarray, label: np.ndarray, evidence: np.ndarray, cost: float = 3000.0, steps: int = 60) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps on its support vectors."""
    x = np.hstack((features, np.ones((len(features), 1))))
    weight = evidence * np.where(label > 0, 1 / evidence[label > 0].sum(), 1 / evidence[label < 0].sum()) * cost
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * 1e-2
    loss = lambda v: v @ ridge @ v + (weight * np.maximum(0, 1 - label * (x @ v)) ** 2).sum()
    for _ in range(steps):
        support = label * (x @ w) < 1
        own, own_weight = x[support], weight[support]
        step = np.linalg.solve(ridge + own.T @ (own_weight[:, None] * own), own.T @ (own_weight * label[support])) - w
        before, size = loss(w), 1.0
        while loss(w + size * step) > before and size > 1e-4:
            size /= 2
        w += size * step
        if before - loss(w) < 1e-6 * before:
            break
    return w[:-1], float(w[-1])


def _logistic(features: np.ndarray, label: np.ndarray, share: float, steps: int = 30) -> np.ndarray:
    """Logistic weights for texts of which ``share`` are toxic outside the sample, by Newton steps."""
    weight = np.where(label > 0, share / max(1, (label > 0).sum()), (1 - share) / max(1, (label == 0).sum())) * len(label)
    w = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - label)) + w
        w -= np.linalg.solve(features.T @ ((weight * p * (1 - p))[:, None] * features) + np.eye(len(w)), slope)
    return w


def fit_texts(texts: pa.Array, toxic: np.ndarray, share: float) -> tuple[np.ndarray, float, np.ndarray]:
    """Triple weights and constant of the word machine, and the weights of the text features.

    The word machine learns from one half of the texts, and its hits are weighed on the other, where it
    has not seen which words go with which label; then it learns again from all.
    """
    text, borders, places = words_of(texts)
    half = np.arange(len(toxic)) % 2 == 0
    features = np.zeros((len(toxic), text_features(np.empty(0), np.zeros(2, int)).shape[1]))
    for own in (half, ~half):
        weights, constant = fit_words(*words_of(texts.filter(pa.array(own))), toxic[own])
        features[~own] = text_features(word_scores(text, borders, weights) + constant, places)[~own]
    return *fit_words(text, borders, places, toxic), _logistic(features, toxic, share)


def _score(weights: np.ndarray, constant: float, text_weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sizes = flat_texts(batch["text"])
            found = [np.empty(0)]
            for first, last in slabs(sizes, 1 << 20):
                text, borders, places = words_of(batch["text"].slice(first, last - first))
                found.append(text_features(word_scores(text, borders, weights) + constant, places) @ text_weights)
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, most: int = 1_000, longest: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 harmless, 1 toxic) for every row of ``docs`` (``doc_id``, ``text``).

    Learns from at most ``most`` toxic and as many harmless texts of ``learn_from`` of up to ``longest``
    characters, as ``labels`` (``doc_id``, ``toxic``) marks them.
    """
    usable = learn_from.filter(F.length("text") <= longest).select("doc_id")
    marked = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).join(usable, "doc_id", "left_semi")
    chosen = sample_per_label(marked, "toxic", most)
    rows = learn_from.filter(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    toxic = np.array([r.toxic for r in rows], np.float64)
    docs = docs.select("doc_id", "text")
    if len(set(toxic)) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    rows.sort(key=lambda r: (r.toxic, r.text))
    share = marked.agg(F.avg("toxic")).first()[0]
    model = fit_texts(pa.array([r.text for r in rows]), np.sort(toxic), share)
    return docs.mapInArrow(_score(*model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    apart = held_out(F.col("doc_id"), 5, 0)
    found = score_toxicity(docs, docs.filter(~apart), read_table(spark, root, "labels"))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
