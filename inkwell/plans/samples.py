"""Reports and conversions over text sample files (``sample_lines``)."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.vectors import binarize as binarize_vector
from inkwell.operators.split import split_column
from inkwell.plans.common import PIXELS, named_samples, samples, square_samples
from inkwell.session import read_table, run_dir
from inkwell.sinks.text import libsvm_line, sample_line, write_lines
from inkwell.functions.features_sql import projection_sql, scaled_concat_sql
from inkwell.sources.samples_sql import KEPT_SAMPLES_SQL, VALID_LINES_SQL
from inkwell.sources.samples import (
    classify_lines,
    first_valid_per_name,
    parse_clean,
    rejected_lines,
    split_of_file,
    valid_lines,
)


def parse_samples_unscaled(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Named samples with raw 0..255 pixels, one per name (first valid line wins).

    Rejected lines and their reasons are written to ``quarantine`` as Parquet, by
    default below the shared folder.
    """
    target = quarantine or f"{run_dir(spark, 'samples')}/quarantine"
    rejected_lines(read_table(spark, root, "sample_lines")).write.mode("overwrite").parquet(target)
    return samples(spark, root).select("name", "label", "features")


def parse_named_samples(spark: SparkSession, root: str) -> DataFrame:
    """Named samples with pixels scaled to 0..1."""
    return named_samples(spark, root).select("name", "label", "features")


def parse_samples_unnamed(spark: SparkSession, root: str) -> DataFrame:
    """Anonymous ``(label, features)`` rows, unscaled, one per kept name."""
    return samples(spark, root).select("label", "features")


def count_samples(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples and those that are 20x20 images."""
    return samples(spark, root).agg(
        F.count("*").alias("samples"),
        F.count(F.when(F.size("features") == PIXELS, 1)).alias("square_400"),
    )


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples per label within the training, test and other files, with shares."""
    counts = (
        samples(spark, root)
        .withColumn("split", split_of_file(F.col("file")))
        .groupBy("split", "label")
        .agg(F.count("*").alias("samples"))
    )
    totals = counts.groupBy("split").agg(F.sum("samples").alias("split_total"))
    # One row per split (three at most): broadcasting it is free.
    return counts.join(F.broadcast(totals), "split").select(
        "split", "label", "samples", (F.col("samples") / F.col("split_total")).alias("share")
    )


def sample_line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: stored lines, valid lines, and names whose kept line lies in the file."""
    lines = read_table(spark, root, "sample_lines")
    per_file = classify_lines(lines).groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("valid"),
    )
    kept = first_valid_per_name(valid_lines(lines)).groupBy("file").agg(F.count("*").alias("kept"))
    return per_file.join(kept, "file", "left").select(
        "file", "lines", "valid", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")
    )


def duplicate_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Names on more than one valid line: line count, distinct contents, distinct labels."""
    valid = valid_lines(read_table(spark, root, "sample_lines"))
    label, pixels = parse_clean(F.col("clean"))
    content = valid.select("name", label.alias("label"), pixels.alias("pixels"))
    # Partial aggregation first: count lines and distinct contents per name
    # without gathering a name's lines in one place.
    per_content = content.groupBy("name", "label", "pixels").agg(F.count("*").alias("n"))
    return (
        per_content.groupBy("name")
        .agg(
            F.sum("n").alias("lines"),
            F.count("*").alias("distinct_contents"),
            F.count_distinct("label").alias("distinct_labels"),
        )
        .filter(F.col("lines") > 1)
    )


def count_distinct_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct pixel vectors and distinct projection vectors of 20x20 samples."""
    from inkwell.functions.projection import with_projection_features

    rows = with_projection_features(square_samples(spark, root), "features", "projection")
    return rows.agg(
        F.count("*").alias("samples"),
        F.count_distinct("features").alias("distinct_pixels"),
        F.count_distinct("projection").alias("distinct_projections"),
    )


def binarize(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Unscaled pixels thresholded: 1.0 where strictly above ``threshold``."""
    return samples(spark, root).select("name", binarize_vector(F.col("features"), threshold).alias("binary"))


def one_vs_all_labels(spark: SparkSession, root: str, target: float = 6.0) -> DataFrame:
    """Scaled samples relabelled 1.0 for the target class and 0.0 for the rest."""
    return named_samples(spark, root).select(
        "name", F.when(F.col("label") == target, 1.0).otherwise(0.0).alias("label"), "features"
    )


def split_samples(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = 1234) -> DataFrame:
    """Seeded 80/20 train/test assignment of every named sample."""
    return named_samples(spark, root).select(
        "name", split_column(F.col("name"), list(weights), seed, ["train", "test"]).alias("split")
    )


def write_sample_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Samples as ``name label v0 v1 ..`` integer text lines, written as text files."""
    lines = samples(spark, root).select("name", sample_line(F.col("name"), F.col("label"), F.col("features")).alias("line"))
    target = out or f"{run_dir(spark, 'sample_text')}/samples"
    write_lines(lines, "line", target)
    return lines


def libsvm_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write 20x20 samples as LIBSVM text and read them back as dense 400-value vectors."""
    rows = square_samples(spark, root)
    target = out or f"{run_dir(spark, 'libsvm')}/samples"
    write_lines(rows.select(libsvm_line(F.col("label"), F.col("features")).alias("line")), "line", target)
    back = spark.read.format("libsvm").option("numFeatures", PIXELS).load(target)
    dense = vector_to_array(F.col("features"))
    return back.select(libsvm_line(F.col("label"), dense).alias("line"), "label", dense.alias("features"))


# Reference SQL (DuckDB) of the queries above, over the raw tables.
PARSE_SAMPLES_UNSCALED_SQL = f"SELECT name, label, features FROM ({KEPT_SAMPLES_SQL})"

PARSE_NAMED_SAMPLES_SQL = f"""
SELECT name, label, list_transform(features, lambda x: x / 255.0) AS features FROM ({KEPT_SAMPLES_SQL})
"""

PARSE_SAMPLES_UNNAMED_SQL = f"SELECT label, features FROM ({KEPT_SAMPLES_SQL})"

COUNT_SAMPLES_SQL = f"""
SELECT count(*) AS samples, count(*) FILTER (WHERE len(features) = 400) AS square_400 FROM ({KEPT_SAMPLES_SQL})
"""

CLASS_BALANCE_SQL = f"""
WITH k AS (
  SELECT CASE WHEN starts_with(file, 'train/') THEN 'train' WHEN starts_with(file, 'test/') THEN 'test'
              ELSE 'other' END AS split, label
  FROM ({KEPT_SAMPLES_SQL})
)
SELECT split, label, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM k GROUP BY split, label
"""

SAMPLE_LINE_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT file, count(*) AS lines FROM sample_lines GROUP BY file),
     v AS (SELECT file, count(*) AS valid FROM ({VALID_LINES_SQL}) GROUP BY file),
     k AS (SELECT file, count(*) AS kept FROM ({KEPT_SAMPLES_SQL}) GROUP BY file)
SELECT l.file, l.lines, coalesce(v.valid, 0) AS valid, coalesce(k.kept, 0) AS kept
FROM l LEFT JOIN v USING (file) LEFT JOIN k USING (file)
"""

DUPLICATE_SAMPLE_REPORT_SQL = f"""
WITH v AS (
  SELECT name, label, list_transform(string_split(clean, ' ')[3:], lambda x: CAST(x AS DOUBLE)) AS pixels
  FROM ({VALID_LINES_SQL})
)
SELECT name, count(*) AS lines, count(DISTINCT (label, pixels)) AS distinct_contents,
       count(DISTINCT label) AS distinct_labels
FROM v GROUP BY name HAVING count(*) > 1
"""

BINARIZE_SQL = f"""
SELECT name, list_transform(features, lambda x: CASE WHEN x > 10 THEN 1.0 ELSE 0.0 END) AS binary
FROM ({KEPT_SAMPLES_SQL})
"""

ONE_VS_ALL_LABELS_SQL = f"""
SELECT name, CASE WHEN label = 6 THEN 1.0 ELSE 0.0 END AS label,
       list_transform(features, lambda x: x / 255.0) AS features
FROM ({KEPT_SAMPLES_SQL})
"""

WRITE_SAMPLE_TEXT_SQL = f"""
SELECT name,
       name || ' ' || CAST(CAST(label AS BIGINT) AS VARCHAR) || ' ' ||
       array_to_string(list_transform(features, lambda x: CAST(CAST(x AS BIGINT) AS VARCHAR)), ' ') AS line
FROM ({KEPT_SAMPLES_SQL})
"""

LIBSVM_ROUNDTRIP_SQL = f"""
WITH k AS (SELECT label, features FROM ({KEPT_SAMPLES_SQL}) WHERE len(features) = 400),
     p AS (
  SELECT label, features,
         list_filter(list_transform(range(1, 401), lambda i:
             CASE WHEN features[i] <> 0 THEN CAST(i AS VARCHAR) || ':' || CAST(CAST(features[i] AS BIGINT) AS VARCHAR) END),
           lambda s: s IS NOT NULL) AS pairs
  FROM k)
SELECT CASE WHEN len(pairs) > 0
            THEN CAST(CAST(label AS BIGINT) AS VARCHAR) || ' ' || array_to_string(pairs, ' ')
            ELSE CAST(CAST(label AS BIGINT) AS VARCHAR) END AS line,
       label, features
FROM p
"""

COUNT_DISTINCT_VECTORS_SQL = f"""
SELECT count(*) AS samples, count(DISTINCT features) AS distinct_pixels,
       count(DISTINCT {scaled_concat_sql('col', 'row', 'symx', 'symy')}) AS distinct_projections
FROM (SELECT *, {{}} AS col, {{}} AS row, {{}} AS symx, {{}} AS symy
      FROM ({KEPT_SAMPLES_SQL}) WHERE len(features) = 400)
""".format(*projection_sql())
