"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept for testing: ``crc32`` of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_per_label(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` ids for each value of ``label``, chosen by a hash of ``doc_id``.

    Spark keeps only the first rows of each label in every task before the shuffle, so one frequent label
    does not fill a task.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return labelled.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")
