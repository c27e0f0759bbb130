"""One training set from several sources, and a check that evaluation images are not among it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.binary import low_bytes
from inkwell.plans.common import PIXELS, samples
from inkwell.plans.images import (
    INGEST_RAW_FOLDER_SQL,
    LABELLED_BITMAPS_SQL,
    raw_images_labelled,
    screened_bitmaps,
)
from inkwell.session import materialize, read_table, run_dir
from inkwell.sinks.text import sample_line, write_lines
from inkwell.sources.labels import attach, label_table
from inkwell.sources.samples_sql import KEPT_SAMPLES_SQL

#: Where an image may come from, best source first.
SOURCES = ("text", "bitmap", "raw")


def _images(spark: SparkSession, root: str) -> DataFrame:
    """Images of all sources as ``(source, path, name, label, pixels, reason)``; ``reason`` tells why one is unusable."""
    kept = samples(spark, root)
    text = kept.select(
        F.lit(0).alias("source"), F.lit("").alias("path"), "name", F.col("label").cast("int").alias("label"),
        F.col("features").cast("array<int>").alias("pixels"),
        F.when(~F.col("file").startswith("train/"), "test").when(F.size("features") != PIXELS, "size").alias("reason"),
    )
    labels = label_table(read_table(spark, root, "label_lines"))
    bitmaps = attach(screened_bitmaps(spark, root), labels).select(
        F.lit(1).alias("source"), "path", "name", "label", "pixels", F.col("reject_reason").alias("reason")
    )
    accepted, rejected = raw_images_labelled(spark, root)
    raw = accepted.select(F.lit(2).alias("source"), "path", "name", "label", "pixels", F.lit(None).cast("string").alias("reason"))
    bad = rejected.select(F.lit(2).alias("source"), "path", "name", F.lit(-1).alias("label"), F.lit(None).cast("array<int>").alias("pixels"),
                          F.col("reject_reason").alias("reason"))
    found = text.unionByName(bitmaps).unionByName(raw).unionByName(bad)
    unlabelled = F.col("reason").isNull() & ~F.col("label").between(0, 9)
    return found.withColumn("reason", F.when(unlabelled, "label").otherwise(F.col("reason")))


def training_set_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge training samples, labelled bitmaps and labelled raw images into one set with one row per name.

    Left out are images without a digit as label and every name that a sample outside the training files has.
    Of several images with one name the earliest source wins, then the smallest path.  All of it is one aggregate
    by name that combines before the shuffle.  The set is also written as sample lines, with a report of the
    images left out per source and reason: ``test``, ``size``, ``label``, ``name`` (another image has the name)
    and the reasons of the bitmap and raw readers.
    """
    target = out or run_dir(spark, "training_set")
    images = _images(spark, root)
    usable, source = F.col("reason").isNull(), F.col("source")
    per_name = images.groupBy("name").agg(
        F.max(F.when(F.col("reason") == "test", True)).alias("test"),
        F.min(F.when(usable, F.struct("source", "path", "label", "pixels"))).alias("best"),
        *[F.count(F.when(usable & (source == i), 1)).alias(s) for i, s in enumerate(SOURCES)],
    )
    merged = materialize(per_name.filter("best IS NOT NULL"), "training_set")

    names = F.array(*[F.lit(s) for s in SOURCES])
    rest = merged.select(
        F.coalesce("test", F.lit(False)).alias("test"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("source"), F.col(s).alias("n")) for i, s in enumerate(SOURCES)])).alias("e"),
        F.col("best.source").alias("winner"),
    )
    beaten = rest.select(
        F.col("e.source").alias("source"), F.when(F.col("test"), "test").otherwise("name").alias("reason"),
        (F.col("e.n") - F.when(~F.col("test") & (F.col("winner") == F.col("e.source")), 1).otherwise(0)).alias("n"),
    )
    unusable = images.filter(~usable).select("source", "reason", F.lit(1).cast("long").alias("n"))
    unusable.unionByName(beaten).groupBy(F.get(names, source).alias("source"), "reason").agg(F.sum("n").alias("images")).filter("images > 0") \
        .coalesce(1).write.mode("overwrite").parquet(f"{target}/left_out")

    kept = merged.filter("test IS NULL").select("name", "best.label", "best.pixels", F.get(names, F.col("best.source")).alias("source"))
    write_lines(kept.select(sample_line(F.col("name"), F.col("label"), F.col("pixels")).alias("line")), "line", f"{target}/samples")
    return kept


def _print(pixels: Column) -> Column:
    """A short stand-in for an image: equal for equal pixels and for no others."""
    return F.sha2(low_bytes(pixels), 256)


def evaluation_leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Test samples, bitmaps and raw images whose pixels also occur among the training samples.

    ``twins`` counts the equal training samples, ``same_label`` those with the image's label.  Training samples are
    counted per image first, so many equal ones (blank images) meet an evaluation image as one row.
    """
    square = samples(spark, root).filter(F.size("features") == PIXELS).select(
        "file", "name", F.col("label").cast("int").alias("label"), _print(F.col("features").cast("array<int>")).alias("image")
    )
    per_label = square.filter(F.col("file").startswith("train/")).groupBy("image", "label").agg(F.count("*").alias("n"))
    twins = per_label.groupBy("image").agg(F.sum("n").alias("twins"), F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"))
    bitmaps = attach(screened_bitmaps(spark, root).filter(F.col("reject_reason").isNull()), label_table(read_table(spark, root, "label_lines")))
    raw, _ = raw_images_labelled(spark, root)
    judged = square.filter(F.col("file").startswith("test/")).select(F.lit("test").alias("source"), F.col("name").alias("key"), "label", "image")
    for source, images in (("bitmap", bitmaps), ("raw", raw)):
        judged = judged.unionByName(images.select(F.lit(source).alias("source"), F.col("path").alias("key"), "label", _print(F.col("pixels")).alias("image")))
    return judged.join(twins, "image").select(
        "source", F.col("key").alias("image"), "label", "twins", F.coalesce(F.try_element_at("by_label", F.col("label")), F.lit(0).cast("long")).alias("same_label")
    )


_SQUARE_SQL = f"SELECT *, list_transform(features, lambda x: CAST(x AS INTEGER)) AS pixels FROM ({KEPT_SAMPLES_SQL}) WHERE len(features) = 400"

TRAINING_SET_JOB_SQL = f"""
WITH a AS (
  SELECT 0 AS s, 'text' AS source, '' AS path, name, CAST(label AS INTEGER) AS label, pixels
  FROM ({_SQUARE_SQL}) WHERE starts_with(file, 'train/')
  UNION ALL SELECT 1, 'bitmap', path, name, label, pixels FROM ({LABELLED_BITMAPS_SQL})
  UNION ALL SELECT 2, 'raw', path, name, label, pixels FROM ({INGEST_RAW_FOLDER_SQL}))
SELECT name, label, pixels, source FROM a
WHERE label BETWEEN 0 AND 9 AND name NOT IN (SELECT name FROM ({KEPT_SAMPLES_SQL}) WHERE NOT starts_with(file, 'train/'))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY s, path) = 1
"""

EVALUATION_LEAKAGE_REPORT_SQL = f"""
WITH k AS ({_SQUARE_SQL}), t AS (SELECT label, pixels FROM k WHERE starts_with(file, 'train/')),
     e AS (SELECT 'test' AS source, name AS image, CAST(label AS INTEGER) AS label, pixels FROM k WHERE starts_with(file, 'test/')
           UNION ALL SELECT 'bitmap', path, label, pixels FROM ({LABELLED_BITMAPS_SQL})
           UNION ALL SELECT 'raw', path, label, pixels FROM ({INGEST_RAW_FOLDER_SQL}))
SELECT source, image, e.label, count(*) AS twins, count(*) FILTER (WHERE t.label = e.label) AS same_label
FROM e JOIN t ON e.pixels = t.pixels GROUP BY ALL
"""
