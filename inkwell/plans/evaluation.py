"""Evaluation reports over scored rows (``prediction_rows``, ``label_index``).

All reports are aggregates: per-class tables are bounded by the number of
classes, ROC tables by the number of distinct scores, and totals use scalar
subqueries rather than a join against the whole table.
"""

from __future__ import annotations

from math import inf, nextafter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators.cumulative import totals_from_top, with_bucket
from inkwell.session import read_table
from inkwell.sources.predictions import class_scores, evaluated_rows


def _evaluated(spark: SparkSession, root: str) -> DataFrame:
    return evaluated_rows(read_table(spark, root, "prediction_rows"))


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row count, accuracy and test error of the evaluated rows."""
    rows = _evaluated(spark, root)
    hit = F.when(F.col("predicted") == F.col("label"), 1.0).otherwise(0.0)
    return rows.agg(F.count("*").alias("rows"), F.avg(hit).alias("accuracy")).select(
        "rows", "accuracy", (1 - F.col("accuracy")).alias("test_error")
    )


def confusion_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("label", "predicted").agg(F.count("*").alias("count"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count of evaluated rows per (actual, predicted) class."""
    return confusion_counts(_evaluated(spark, root))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def per_class_metrics(rows: DataFrame) -> DataFrame:
    """Support, precision, recall, false-positive rate and F1 of each label class.

    One pass: every confusion cell adds its count to the support (and true
    positives) of its label's class and to the false positives of its
    predicted class; classes that never occur as a label are dropped.
    """
    cm = confusion_counts(rows)
    hit = F.col("predicted") == F.col("label")
    as_label = F.struct(
        F.col("label").alias("cls"), F.col("count").alias("support"),
        F.when(hit, F.col("count")).otherwise(0).alias("tp"), F.lit(0).cast("bigint").alias("fp"),
    )
    as_predicted = F.struct(
        F.col("predicted").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.lit(0).cast("bigint").alias("tp"),
        F.when(F.col("predicted").isNotNull() & ~hit, F.col("count")).otherwise(0).alias("fp"),
    )
    per = (
        cm.select(F.explode(F.array(as_label, as_predicted)).alias("c"))
        .select("c.*")
        .filter(F.col("cls").isNotNull())
        .groupBy(F.col("cls").alias("label"))
        .agg(F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
        .filter(F.col("support") > 0)
    )
    # One row per class: a window over all of them is bounded by the class count.
    total = F.sum("support").over(Window.partitionBy())
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("support"))
    m = per.select(
        "label",
        "support",
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.col("fp"), total - F.col("support")).alias("fpr"),
    )
    return m.withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, false-positive rate and F1 per class occurring as a label."""
    return per_class_metrics(_evaluated(spark, root))


def weighted(metrics: DataFrame) -> DataFrame:
    w = F.sum("support")
    return metrics.agg(
        *[(F.sum(F.col(m) * F.col("support")) / w).alias(f"weighted_{m}") for m in ("precision", "recall", "fpr", "f1")]
    )


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Class metrics averaged with class sizes as weights."""
    return weighted(class_metrics(spark, root))


def misclassified(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("predicted").eqNullSafe(F.col("label"))).select("name", "label", "predicted")


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every evaluated row whose predicted class differs from its label."""
    return misclassified(_evaluated(spark, root))


def rank_confusions(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent wrong (actual, predicted) pairs, largest count first."""
    counts = misclassified(_evaluated(spark, root)).groupBy("label", "predicted").agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), F.col("label").asc(), F.col("predicted").asc()]
    best = counts.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so one ordered window over them is cheap.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "label", "predicted", "count")


def total_errors(spark: SparkSession, root: str) -> DataFrame:
    """Total number of misclassified evaluated rows (0 when there are none)."""
    return misclassified(_evaluated(spark, root)).agg(F.count("*").alias("errors"))


def distinct_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (true label, predicted label text) pairs among labelled scored rows."""
    return (
        read_table(spark, root, "prediction_rows")
        .filter(F.col("label").isNotNull())
        .select("label", "predictedLabel")
        .distinct()
    )


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Map every row's predicted index back to its label text through the class index."""
    rows = read_table(spark, root, "prediction_rows")
    index = read_table(spark, root, "label_index").select(
        F.col("prediction").alias("index_prediction"), F.col("predictedLabel").alias("decoded")
    )
    return rows.join(index, rows["prediction"] == index["index_prediction"], "left").select(
        "name", "prediction", "decoded"
    )


def preview_predictions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct scored rows by name, then probability text (null first)."""
    rows = read_table(spark, root, "prediction_rows").distinct()
    order = [F.col("name").asc(), F.col("probability").asc_nulls_first(), F.col("predictedLabel"),
             F.col("prediction"), F.col("label").asc_nulls_first()]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "name", "predictedLabel", "prediction",
    )


def _scored(spark: SparkSession, root: str, positive: str = "6.0") -> DataFrame:
    return class_scores(read_table(spark, root, "prediction_rows"), read_table(spark, root, "label_index"), positive)


def _score_counts(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).groupBy("score").agg(
        F.sum("positive").cast("bigint").alias("pos"),
        F.sum(1 - F.col("positive")).cast("bigint").alias("neg"),
    )


def _with_rates(spark: SparkSession, root: str) -> DataFrame:
    counts = _score_counts(spark, root)
    cum = totals_from_top(counts, "score", ["pos", "neg"], with_totals=True)
    return cum.select(
        F.col("score").alias("threshold"),
        "pos", "neg", "ge_pos", "ge_neg",
        _ratio(F.col("ge_neg"), F.col("all_neg")).alias("fpr"),
        _ratio(F.col("ge_pos"), F.col("all_pos")).alias("tpr"),
        F.col("all_pos").alias("P"), F.col("all_neg").alias("N"),
    )


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False- and true-positive rate of digit 6 against the rest at every distinct score."""
    return _with_rates(spark, root).select("threshold", "fpr", "tpr")


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The score threshold with the highest F1 (highest threshold among ties)."""
    r = _with_rates(spark, root)
    precision = _ratio(F.col("ge_pos"), F.col("ge_pos") + F.col("ge_neg"))
    recall = _ratio(F.col("ge_pos"), F.col("P"))
    scored = r.select("threshold", precision.alias("precision"), recall.alias("recall"))
    scored = scored.withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    return scored.orderBy(F.col("f1").desc(), F.col("threshold").desc()).limit(1)


def area_under_roc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under ROC: the share of (positive, negative) pairs ranked correctly, ties half."""
    r = _with_rates(spark, root)
    below = F.col("N") - F.col("ge_neg")
    pairs = F.sum(F.col("pos") * (below + 0.5 * F.col("neg")))
    all_pairs = F.first("P").cast("double") * F.first("N").cast("double")
    return r.agg(F.when(all_pairs > 0, pairs / all_pairs).alias("auc"))


def area_under_roc_binned(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """Area under ROC with sorted scores grouped into at most ``bins`` consecutive groups.

    Groups are cut at quantiles of the positive and of the negative rows, right before and right after each
    quantile.  So a score that many rows share has a group of its own, and every other group holds a small
    share of either class.
    """
    counts = _score_counts(spark, root)
    cuts = max(1, bins // 4)
    quantiles = [
        q for side in (0, 1)
        for q in _scored(spark, root).filter(F.col("positive") == side).approxQuantile("score", [i / cuts for i in range(1, cuts)], 1e-4)
    ]
    splits = sorted({x for q in quantiles for x in (q, nextafter(q, inf))})
    binned = with_bucket(counts, "score", splits, "bin").groupBy("bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    # At most ``bins`` rows: ordered windows over them are cheap.
    top = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = binned.select(
        "bin", F.sum("pos").over(top).alias("tp"), F.sum("neg").over(top).alias("fp"),
        F.sum("pos").over(Window.partitionBy()).alias("P"), F.sum("neg").over(Window.partitionBy()).alias("N"),
    )
    prev = Window.orderBy(F.col("bin").desc())
    seg = pts.select(
        F.try_divide("fp", "N").alias("x"), F.try_divide("tp", "P").alias("y"),
        F.coalesce(F.lag(F.try_divide("fp", "N")).over(prev), F.lit(0.0)).alias("x0"),
        F.coalesce(F.lag(F.try_divide("tp", "P")).over(prev), F.lit(0.0)).alias("y0"),
        "P", "N",
    )
    area = F.sum((F.col("x") - F.col("x0")) * (F.col("y") + F.col("y0")) / 2)
    return seg.agg(F.when((F.first("P") > 0) & (F.first("N") > 0), area).alias("auc"))


# Reference SQL (DuckDB) of the reports above, over the raw tables.
EVALUATED_ROWS_SQL = """
SELECT DISTINCT name, label, predictedLabel, prediction, probability,
       TRY_CAST(predictedLabel AS DOUBLE) AS predicted
FROM prediction_rows WHERE label IS NOT NULL
"""

OVERALL_METRICS_SQL = f"""
SELECT count(*) AS rows,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS test_error
FROM ({EVALUATED_ROWS_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
SELECT label, predicted, count(*) AS count FROM ({EVALUATED_ROWS_SQL}) GROUP BY label, predicted
"""

CLASS_METRICS_SQL = f"""
WITH e AS ({EVALUATED_ROWS_SQL}),
     n AS (SELECT count(*) AS n FROM e),
     c AS (SELECT label, count(*) AS support,
                  sum(CASE WHEN predicted = label THEN 1 ELSE 0 END) AS tp FROM e GROUP BY label),
     f AS (SELECT predicted AS label, count(*) AS fp FROM e
           WHERE predicted IS NOT NULL AND predicted <> label GROUP BY predicted),
     m AS (SELECT c.label, c.support, CAST(c.tp AS DOUBLE) AS tp, CAST(coalesce(f.fp, 0) AS DOUBLE) AS fp, n.n
           FROM c LEFT JOIN f ON c.label = f.label CROSS JOIN n),
     r AS (SELECT label, support,
                  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
                  CASE WHEN n - support = 0 THEN 0.0 ELSE fp / (n - support) END AS fpr
           FROM m)
SELECT label, support, precision, recall, fpr,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

WEIGHTED_METRICS_SQL = f"""
SELECT sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(fpr * support) / sum(support) AS weighted_fpr,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM ({CLASS_METRICS_SQL})
"""

MISCLASSIFIED_ROWS_SQL = f"""
SELECT name, label, predicted FROM ({EVALUATED_ROWS_SQL}) WHERE predicted IS DISTINCT FROM label
"""

RANK_CONFUSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, label, predicted) AS INTEGER) AS rank, label, predicted, count
FROM (SELECT label, predicted, count(*) AS count FROM ({MISCLASSIFIED_ROWS_SQL}) GROUP BY label, predicted)
QUALIFY rank <= 20
"""

TOTAL_ERRORS_SQL = f"SELECT count(*) AS errors FROM ({MISCLASSIFIED_ROWS_SQL})"

DISTINCT_LABEL_PAIRS_SQL = """
SELECT DISTINCT label, predictedLabel FROM prediction_rows WHERE label IS NOT NULL
"""

DECODE_LABELS_SQL = """
SELECT r.name, r.prediction, i.predictedLabel AS decoded
FROM prediction_rows r LEFT JOIN label_index i ON r.prediction = i.prediction
"""

PREVIEW_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, probability NULLS FIRST, predictedLabel, prediction,
                                      label NULLS FIRST) AS INTEGER) AS position,
       name, predictedLabel, prediction
FROM (SELECT DISTINCT * FROM prediction_rows)
QUALIFY position <= 20
"""

CLASS_SIX_SCORES_SQL = f"""
SELECT CASE WHEN label = 6 THEN 1 ELSE 0 END AS positive,
       CAST(string_split(regexp_replace(probability, '[\\[\\]\\s]', '', 'g'), ',')[j + 1] AS DOUBLE) AS score
FROM ({EVALUATED_ROWS_SQL}) e,
     (SELECT CAST(min(prediction) AS INTEGER) AS j FROM label_index WHERE predictedLabel = '6.0') p
WHERE probability IS NOT NULL
"""

ROC_POINTS_SQL = f"""
WITH s AS ({CLASS_SIX_SCORES_SQL}),
     g AS (SELECT score, sum(positive) AS pos, sum(1 - positive) AS neg FROM s GROUP BY score),
     t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
     c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g)
SELECT score AS threshold, tp, fp, P, N,
       CASE WHEN N = 0 THEN 0.0 ELSE fp / N END AS fpr,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS tpr
FROM c CROSS JOIN t
"""

ROC_CURVE_SQL = f"SELECT threshold, fpr, tpr FROM ({ROC_POINTS_SQL})"

BEST_THRESHOLD_SQL = f"""
WITH r AS (
  SELECT threshold,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall
  FROM ({ROC_POINTS_SQL}))
SELECT threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r ORDER BY f1 DESC, threshold DESC LIMIT 1
"""

AREA_UNDER_ROC_SQL = f"""
WITH s AS ({CLASS_SIX_SCORES_SQL})
SELECT avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
FROM s p JOIN s n ON p.positive = 1 AND n.positive = 0
"""
