"""Embedding links against all pairs."""

import numpy as np

from inkwell.llm import embedding_join
from inkwell.llm.embedding_join import link_embeddings, near_duplicate_embeddings
from tests.llm.test_near_duplicates import groups


def expected(rows, cosine=0.98):
    ids = [r[0] for r in rows]
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = groups([(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b], ids)
    return {i: (int(n), component[i], component[i] == i) for i, n in zip(ids, near.sum(axis=1))}


def test_links_match_all_pairs(spark, monkeypatch):
    """Made-up vectors in tight and loose groups, and odd ones."""
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(30, 20))
    rows = [(i * 2 + 1, (centers[i % 30] + rng.normal(size=20) * rng.choice([0.05, 0.14])).astype(np.float32).tolist(), i % 3 % 2) for i in range(500)]
    odd = [(5001, None, 1), (5002, [0.0] * 20, 1), (5003, [float("nan")] * 20, 1), (5004, [None] * 20, 1), (5005, rows[0][1], None), (5006, [], 1), (5007, [1.0, 2.0], 1)]
    monkeypatch.setattr(embedding_join, "SHARE", 3)
    frame = spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in link_embeddings(frame).collect()]
    assert len(got) == 508
    truth = expected(rows) | {r[0]: (0, r[0], True) for r in odd}
    assert {r[0]: r[1:] for r in got} == truth and max(r[1] for r in got) > 5
    assert link_embeddings(frame.limit(0)).collect() == []


def test_given_vectors(spark, small_root):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{small_root}/embeddings.parquet").collect()]
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_embeddings(spark, small_root).collect()} == expected(rows)


def test_crowded_cells_stay_bounded(spark, monkeypatch):
    """Made-up vectors of one label, a third of them equal: no task gets more than about two tiles."""
    rng = np.random.default_rng(1)
    same = rng.normal(size=16).astype(np.float32).tolist()
    rows = [(i, same if i % 3 == 0 else (np.array(same) + rng.normal(size=16) * 0.15).astype(np.float32).tolist(), 0) for i in range(400)]
    monkeypatch.setattr(embedding_join, "SHARE", 40)
    held, link = spark.sparkContext.accumulator(0), embedding_join._link

    def watched(cosine):
        run = link(cosine)

        def count(table):
            held.add(int(len(table) > 160))
            return run(table)

        return count

    monkeypatch.setattr(embedding_join, "_link", watched)
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected(rows) and held.value == 0
