"""Class-template (expectation) features and the best-template classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.vectors import l2_normalize
from inkwell.operators.stages import ExpectationScaler, ExpectationScalerModel
from inkwell.plans.common import PIXELS, samples, square_samples, testing, training
from inkwell.session import persisted, run_dir
from inkwell.sources.samples_sql import KEPT_SAMPLES_SQL


def fit_templates(train: DataFrame, threshold: float = 0.0) -> ExpectationScalerModel:
    return ExpectationScaler(inputCol="features", outputCol="scores", labelCol="label",
                             threshold=threshold).fit(train)


def class_templates(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Per training class: image count and the thresholded non-zero share per pixel."""
    model = fit_templates(training(square_samples(spark, root)), threshold)
    return model.template_table(spark)


def expectation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unnormalised dot products of every 20x20 sample with each class template."""
    rows = square_samples(spark, root)
    model = fit_templates(training(rows))
    return model.transform(rows).select("name", "scores")


def _best_template(scored: DataFrame, labels: list[float]) -> DataFrame:
    """Normalise scores and pick the class with the highest one (lowest label on ties)."""
    label_arr = F.array(*[F.lit(float(x)) for x in labels])
    norm = scored.withColumn("norm", l2_normalize(F.col("scores")))
    best = F.array_max("norm")
    return norm.withColumn("score", best).withColumn(
        "predicted", F.element_at(label_arr, F.array_position(F.col("norm"), best).cast("int"))
    )


def template_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test samples with ``label, predicted, score, file`` from the best class template."""
    rows = square_samples(spark, root)
    model = fit_templates(training(rows))
    scored = model.transform(testing(rows))
    return _best_template(scored, model.getOrDefault(model.labels))


def template_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (actual, predicted) classes of the best-template classifier on test files,
    with the mean winning normalised score of each cell."""
    return (
        template_predictions(spark, root)
        .groupBy("label", "predicted")
        .agg(F.count("*").alias("count"), F.avg("score").alias("mean_score"))
    )


def nearest_template_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the best-template classifier per test file."""
    return (
        template_predictions(spark, root)
        .groupBy("file")
        .agg(
            F.count("*").alias("samples"),
            F.sum(F.when(F.col("predicted") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("samples"))
    )


def expectation_features(rows: DataFrame, model: ExpectationScalerModel) -> DataFrame:
    """``(name, label, expectation)``: L2-normalised template scores of ``rows``."""
    scored = model.transform(rows.filter(F.size("features") == len(model.getOrDefault(model.templates)[0])))
    return scored.select("name", "label", l2_normalize(F.col("scores")).alias("expectation"))


def expectation_feature_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit templates on training samples, score and normalise every sample, store the table.

    The stored table is ``(name, label, expectation)`` Parquet under ``out``
    (default: a fresh folder below the shared folder).  Returns the table.
    """
    target = out or f"{run_dir(spark, 'expectation_features')}/expectation"
    with persisted(samples(spark, root).filter(F.size("features") == PIXELS)) as rows:
        model = fit_templates(training(rows))
        expectation_features(rows, model).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB) of the template queries, over the raw tables.
SQUARE_SAMPLES_SQL = f"SELECT * FROM ({KEPT_SAMPLES_SQL}) WHERE len(features) = 400"

CLASS_TEMPLATES_SQL = f"""
WITH train AS (SELECT * FROM ({SQUARE_SAMPLES_SQL}) WHERE starts_with(file, 'train/')),
     n AS (SELECT label, count(*) AS images FROM train GROUP BY label),
     e AS (SELECT label, i, features[i] AS x FROM train, range(1, 401) t(i)),
     f AS (SELECT label, i, count(*) FILTER (WHERE x <> 0) AS nz FROM e GROUP BY label, i)
SELECT label, images,
       list(CASE WHEN nz / images > 0 THEN nz / images ELSE 0.0 END ORDER BY i) AS template
FROM f JOIN n USING (label) GROUP BY label, images
"""

TEMPLATE_CELLS_SQL = f"""
SELECT label, i, template[i] AS t FROM ({CLASS_TEMPLATES_SQL}), range(1, 401) r(i)
"""

EXPECTATION_SCORES_SQL = f"""
WITH s AS (
  SELECT q.name, c.label, sum(c.t * q.features[c.i]) AS score
  FROM ({SQUARE_SAMPLES_SQL}) q CROSS JOIN ({TEMPLATE_CELLS_SQL}) c
  GROUP BY q.name, c.label)
SELECT name, list(score ORDER BY label) AS scores FROM s GROUP BY name
"""

TEMPLATE_PREDICTIONS_SQL = f"""
WITH q AS (SELECT name, label, file, features FROM ({SQUARE_SAMPLES_SQL}) WHERE starts_with(file, 'test/')),
     s AS (
  SELECT q.name, q.label AS actual, q.file, c.label AS cls, sum(c.t * q.features[c.i]) AS score
  FROM q CROSS JOIN ({TEMPLATE_CELLS_SQL}) c
  GROUP BY q.name, q.label, q.file, c.label),
     z AS (SELECT *, sqrt(sum(score * score) OVER (PARTITION BY name)) AS norm FROM s),
     w AS (SELECT name, actual, file, cls, CASE WHEN norm = 0 THEN score ELSE score / norm END AS ns FROM z)
SELECT name, actual AS label, file, cls AS predicted, ns AS score FROM w
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ns DESC, cls) = 1
"""

TEMPLATE_CONFUSION_SQL = f"""
SELECT label, predicted, count(*) AS count, avg(score) AS mean_score
FROM ({TEMPLATE_PREDICTIONS_SQL}) GROUP BY label, predicted
"""

NEAREST_TEMPLATE_ACCURACY_SQL = f"""
SELECT file, count(*) AS samples, count(*) FILTER (WHERE predicted = label) AS correct,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM ({TEMPLATE_PREDICTIONS_SQL}) GROUP BY file
"""

EXPECTATION_FEATURE_JOB_SQL = f"""
WITH s AS (
  SELECT q.name, q.label AS actual, c.label AS cls, sum(c.t * q.features[c.i]) AS score
  FROM ({SQUARE_SAMPLES_SQL}) q CROSS JOIN ({TEMPLATE_CELLS_SQL}) c
  GROUP BY q.name, q.label, c.label),
     z AS (SELECT *, sqrt(sum(score * score) OVER (PARTITION BY name)) AS norm FROM s)
SELECT name, actual AS label, list(CASE WHEN norm = 0 THEN score ELSE score / norm END ORDER BY cls) AS expectation
FROM z GROUP BY name, actual
"""
