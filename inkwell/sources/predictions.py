"""Scored rows of a classifier and the model's class index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_probability(text: Column) -> Column:
    """``"[0.1,0.9]"`` or ``"[0.1, 0.9]"`` to ``array<double>``; null stays null."""
    body = F.regexp_replace(text, r"[\[\]\s]", "")
    return F.when(text.isNotNull(), F.split(body, ",").cast("array<double>"))


def evaluated_rows(predictions: DataFrame) -> DataFrame:
    """Rows with a true label, identical rows once, ``predicted`` = label text as a number."""
    return (
        predictions.filter(F.col("label").isNotNull())
        .distinct()
        .withColumn("predicted", F.col("predictedLabel").try_cast("double"))
    )


def class_position(label_index: DataFrame, label_text: str) -> Column:
    """Scalar subquery: the model index (0-based) of the class written ``label_text``."""
    return (
        label_index.filter(F.col("predictedLabel") == label_text)
        .select(F.min(F.col("prediction")).cast("int"))
        .scalar()
    )


def class_scores(predictions: DataFrame, label_index: DataFrame, positive: str = "6.0") -> DataFrame:
    """Evaluated rows with a probability: ``label``, ``positive`` (0/1) and ``score``,
    the probability of the ``positive`` class."""
    pos = class_position(label_index, positive)
    rows = evaluated_rows(predictions).filter(F.col("probability").isNotNull())
    target = float(positive)
    return rows.select(
        "name",
        "label",
        F.when(F.col("label") == target, 1).otherwise(0).alias("positive"),
        F.get(parse_probability(F.col("probability")), pos).alias("score"),
    )
