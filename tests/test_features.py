"""Stored feature-table queries against reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from inkwell.plans import features as FT
from tests.compare import rows_of_spark


def test_pca_matches_numpy_up_to_sign(spark, root, duck):
    rows = duck.execute(
        "SELECT DISTINCT name, label, features FROM feature_rows WHERE family = 'projection' AND features IS NOT NULL"
    ).fetchall()
    x = np.array([r[2] for r in rows], dtype=float)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    comps = vecs[:, np.argsort(vals)[::-1][:10]]
    want = sorted((x @ comps).tolist())
    got = [r[1] for r in rows_of_spark(FT.pca_project(spark, root))]
    got_m = np.array(sorted(got))
    assert got_m.shape == (len(rows), 10)
    # Columns may be negated as a whole: compare absolute values column by column after sorting rows by |.|.
    for j in range(10):
        a = np.sort(np.abs(got_m[:, j]))
        b = np.sort(np.abs(np.array(want)[:, j]))
        assert np.allclose(a, b, rtol=1e-6, atol=1e-8)
