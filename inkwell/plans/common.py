"""Shared inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import read_table
from inkwell.sources.samples import kept_samples, scale_pixels

SIDE = 20
PIXELS = SIDE * SIDE
# Samples in one file of learner input.  Stored pixels take few bytes, so a scan puts many rows into one task, and each
# grows to 3 KB as a vector; with small files, a task gets some 160,000 rows at most under Spark's default settings.
FILE_ROWS = 5_000


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples (``name, label, features, file, line_no``), pixels 0..255."""
    return kept_samples(read_table(spark, root, "sample_lines"))


def square_samples(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples with exactly 400 pixels (20x20 images)."""
    return samples(spark, root).filter(F.size("features") == PIXELS)


def named_samples(spark: SparkSession, root: str, pixels: int | None = None) -> DataFrame:
    """Kept samples with pixels scaled to 0..1; optionally only ``pixels``-long rows."""
    df = samples(spark, root)
    if pixels is not None:
        df = df.filter(F.size("features") == pixels)
    return df.withColumn("features", scale_pixels(F.col("features")))


def pixel_samples(spark: SparkSession, root: str, out: str, file_rows: int = 0) -> DataFrame:
    """Kept 20x20 samples, written once below ``out`` so that each pass of a learner reads parsed rows.

    Samples of another size are in the same table, with their ``reason``, under ``<out>/samples/fits=false``.
    A file holds ``file_rows`` samples at most; 0 sets no limit.
    """
    size = F.size("features")
    reason = F.when(size != PIXELS, F.concat(size, F.lit(f" pixels instead of {PIXELS}")))
    rows = samples(spark, root).withColumn("reason", reason).withColumn("fits", F.col("reason").isNull())
    rows.write.mode("overwrite").option("maxRecordsPerFile", file_rows).partitionBy("fits").parquet(f"{out}/samples")
    return spark.read.schema(rows.schema).parquet(f"{out}/samples").filter("fits").drop("reason", "fits")


def training(df: DataFrame) -> DataFrame:
    return df.filter(F.col("file").startswith("train/"))


def testing(df: DataFrame) -> DataFrame:
    return df.filter(F.col("file").startswith("test/"))
