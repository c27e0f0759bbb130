"""Headerless ``name,label`` CSV lines to one label per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+(?![\s\S])"


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Valid label lines as ``(file, line_no, name, label)``; repeats kept.

    Valid: at least two comma-separated fields, a first field that is not
    empty after trimming spaces and tabs, and an integer second field.
    """
    fields = F.split(F.col("line"), ",")
    name = F.regexp_replace(F.get(fields, 0), r"^[ \t]+|[ \t]+$", "")
    raw_label = F.get(fields, 1)
    label = F.when(raw_label.rlike(INTEGER_PATTERN), raw_label.try_cast("int"))
    parsed = lines.select("file", "line_no", name.alias("name"), label.alias("label"), F.size(fields).alias("n"))
    return parsed.filter((F.col("n") >= 2) & (F.col("name") != "") & F.col("label").isNotNull()).drop("n")


def label_table(lines: DataFrame) -> DataFrame:
    """One ``(name, label)`` per name: the valid line with the smallest ``(file, line_no)``.

    A min-aggregate per name with a map-side partial step; later repeats and
    conflicting lines lose.
    """
    valid = parse_label_lines(lines)
    first = valid.groupBy("name").agg(F.min(F.struct("file", "line_no", "label")).alias("k"))
    return first.select("name", F.col("k.label").alias("label"))


def attach(images: DataFrame, labels: DataFrame, key: str = "name", missing: int = -1) -> DataFrame:
    """Left join images with a label table on ``key``; no label gives ``missing``."""
    lab = labels.select(F.col("name").alias("__label_name"), F.col("label").alias("__label"))
    joined = images.join(lab, images[key] == lab["__label_name"], "left")
    return joined.withColumn("label", F.coalesce(F.col("__label"), F.lit(missing)).cast("int")).drop(
        "__label_name", "__label"
    )
