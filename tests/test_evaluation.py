"""Evaluation reports against reference SQL, plus the ROC laws."""

from __future__ import annotations

import pytest

from inkwell.plans import evaluation as E
from tests.compare import assert_matches_sql, rows_of_duck, rows_of_spark

CASES = [
    ("overall_metrics", E.overall_metrics, E.OVERALL_METRICS_SQL),
    ("confusion_matrix", E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    ("class_metrics", E.class_metrics, E.CLASS_METRICS_SQL),
    ("weighted_metrics", E.weighted_metrics, E.WEIGHTED_METRICS_SQL),
    ("misclassified_rows", E.misclassified_rows, E.MISCLASSIFIED_ROWS_SQL),
    ("rank_confusions", E.rank_confusions, E.RANK_CONFUSIONS_SQL),
    ("total_errors", E.total_errors, E.TOTAL_ERRORS_SQL),
    ("distinct_label_pairs", E.distinct_label_pairs, E.DISTINCT_LABEL_PAIRS_SQL),
    ("decode_labels", E.decode_labels, E.DECODE_LABELS_SQL),
    ("preview_predictions", E.preview_predictions, E.PREVIEW_PREDICTIONS_SQL),
    ("roc_curve", E.roc_curve, E.ROC_CURVE_SQL),
    ("best_threshold", E.best_threshold, E.BEST_THRESHOLD_SQL),
    ("area_under_roc", E.area_under_roc, E.AREA_UNDER_ROC_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_binned_auc_is_close_to_exact(spark, root, duck):
    binned = rows_of_spark(E.area_under_roc_binned(spark, root))[0][0]
    exact = rows_of_duck(duck, E.AREA_UNDER_ROC_SQL)[0][0]
    assert abs(binned - exact) <= 0.01


def test_running_totals_across_many_buckets(spark):
    from inkwell.operators.cumulative import totals_from_top

    rows = [(float(i % 37), i % 3, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "score double, a long, b long").groupBy("score").sum("a", "b")
    df = df.withColumnRenamed("sum(a)", "a").withColumnRenamed("sum(b)", "b")
    got = {r["score"]: (r["ge_a"], r["ge_b"]) for r in totals_from_top(df, "score", ["a", "b"], buckets=7).collect()}
    for s in got:
        want_a = sum(r[1] for r in rows if r[0] >= s)
        want_b = sum(r[2] for r in rows if r[0] >= s)
        assert got[s] == (want_a, want_b)
