"""Data-quality reports over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.plans.common import samples
from inkwell.session import read_table
from inkwell.sources.idx import image_headers, label_headers
from inkwell.sources.bitmaps import bitmap_reject_reason, decode_bitmaps
from inkwell.sources.files import file_name, folder_of
from inkwell.sources.labels import parse_label_lines
from inkwell.sources.samples import rejected_lines
from inkwell.plans.images import QUARANTINE_IMAGES_SQL
from inkwell.sources.samples_sql import CLASSIFIED_LINES_SQL, KEPT_SAMPLES_SQL


def label_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Names whose valid label lines disagree: the kept (first) label, all labels seen, line count.

    One aggregate per name with map-side partial steps; the label set per name
    is bounded by the label domain, not by the number of lines.
    """
    valid = parse_label_lines(read_table(spark, root, "label_lines"))
    per_name = valid.groupBy("name").agg(
        F.min(F.struct("file", "line_no", "label")).alias("first"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.count("*").alias("lines"),
    )
    return per_name.filter(F.size("labels") > 1).select(
        "name", F.col("first.label").alias("kept_label"), "labels", "lines"
    )


def idx_pairing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per IDX archive set: header counts, records actually stored, paired and unpaired records.

    Only the 16- and 8-byte headers and the file lengths are read; records are
    never exploded, because stored ordinals always run from 0 upwards.
    """
    archives = read_table(spark, root, "idx_archives")
    img = image_headers(archives).select(
        "set", F.col("count").alias("image_header_count"), F.col("present").alias("images_stored")
    )
    lab = label_headers(archives).select(
        "set", F.col("count").alias("label_header_count"), F.col("present").alias("labels_stored")
    )
    both = img.join(lab, "set", "full_outer")
    i, lb = F.coalesce("images_stored", F.lit(0)), F.coalesce("labels_stored", F.lit(0))
    paired = F.least(i, lb)
    return both.select(
        "set", "image_header_count", "images_stored", "label_header_count", "labels_stored",
        paired.alias("paired"), (i - paired).alias("images_without_label"), (lb - paired).alias("labels_without_image"),
    )


def raw_length_report(spark: SparkSession, root: str, complete: int = 400) -> DataFrame:
    """Raw image files per folder by byte count, to see truncation at the source.

    Every visible file counts once, as ``complete``, ``shorter``, ``longer`` or ``empty``.  Only lengths are
    shuffled, not contents.
    """
    path, length = F.col("path"), F.col("bytes")
    files = read_table(spark, root, "raw_images").filter(~file_name(path).startswith(".")).select("path", F.length("content").alias("bytes"))
    folder = F.when(path.contains("/"), F.left(path, F.length(path) - F.length(file_name(path)) - 1)).otherwise("")
    kind = F.when(length == 0, "empty").when(length < complete, "shorter").when(length > complete, "longer").otherwise("complete")
    return files.dropDuplicates(["path"]).groupBy(folder.alias("folder")).agg(
        F.count("*").alias("files"), *[F.count(F.when(kind == k, 1)).alias(k) for k in ("complete", "shorter", "longer", "empty")]
    )


def writer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Kept samples per writer (the name part before ``_``), with each writer's share and label count.

    Shows when one writer holds a large share of the data (a hot key for any
    per-writer grouping).
    """
    kept = samples(spark, root).withColumn("writer", F.substring_index("name", "_", 1))
    per = kept.groupBy("writer").agg(F.count("*").alias("samples"), F.count_distinct("label").alias("labels"))
    total = kept.select(F.count("*")).scalar()
    return per.withColumn("share", F.col("samples") / total)


def rejected_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sample lines per file and reason (the content of the quarantine output), repeats included."""
    rejected = rejected_lines(read_table(spark, root, "sample_lines"))
    return rejected.groupBy("file", "reject_reason").agg(F.count("*").alias("lines"))


def bitmap_quarantine_summary(spark: SparkSession, root: str, width: int = 20, height: int = 20) -> DataFrame:
    """Rejected bitmap files per folder and reason (``unreadable``, ``depth``, ``size``)."""
    decoded = decode_bitmaps(read_table(spark, root, "bitmap_files"))
    reason = bitmap_reject_reason(F.col("width"), F.col("height"), F.col("depth"), width, height)
    return (
        decoded.select(folder_of(F.col("path")).alias("folder"), reason.alias("reject_reason"))
        .filter(F.col("reject_reason").isNotNull())
        .groupBy("folder", "reject_reason")
        .agg(F.count("*").alias("files"))
    )


# Reference SQL (DuckDB) of the reports above, over the raw tables.
LABEL_CONFLICT_REPORT_SQL = r"""
WITH p AS (SELECT file, line_no, string_split(line, ',') AS f FROM label_lines),
     v AS (SELECT file, line_no, trim(f[1], chr(32) || chr(9)) AS name, f[2] AS lab FROM p WHERE len(f) >= 2),
     ok AS (SELECT file, line_no, name, CAST(lab AS INTEGER) AS label FROM v
            WHERE name <> '' AND regexp_full_match(lab, '[+-]?[0-9]+') AND TRY_CAST(lab AS INTEGER) IS NOT NULL)
SELECT name, arg_min(label, (file, line_no)) AS kept_label, list_sort(list(DISTINCT label)) AS labels,
       count(*) AS lines
FROM ok GROUP BY name HAVING count(DISTINCT label) > 1
"""

WRITER_BALANCE_SQL = f"""
SELECT split_part(name, '_', 1) AS writer, count(*) AS samples, count(DISTINCT label) AS labels,
       count(*) / sum(count(*)) OVER () AS share
FROM ({KEPT_SAMPLES_SQL}) GROUP BY 1
"""

REJECTED_LINE_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL})
SELECT file,
       CASE WHEN clean = '' THEN 'empty'
            WHEN contains(clean, chr(9)) THEN 'tab'
            WHEN starts_with(clean, ' ') OR contains(clean, '  ') THEN 'empty_field'
            WHEN len(string_split(clean, ' ')) < 3 THEN 'no_pixels'
            WHEN NOT regexp_full_match(split_part(clean, ' ', 2), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 OR label <> floor(label) OR label < 0 OR label > 9 THEN 'bad_label'
            ELSE 'bad_pixel' END AS reject_reason,
       count(*) AS lines
FROM c
WHERE NOT (shape_ok AND label = floor(label) AND label BETWEEN 0 AND 9)
GROUP BY ALL
"""

BITMAP_QUARANTINE_SUMMARY_SQL = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, reject_reason, count(*) AS files
FROM ({QUARANTINE_IMAGES_SQL}) WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

RAW_LENGTH_REPORT_SQL = r"""
WITH f AS (SELECT DISTINCT path, octet_length(content) AS n, regexp_extract(path, '[^/]*$') AS file FROM raw_images)
SELECT CASE WHEN contains(path, '/') THEN left(path, length(path) - length(file) - 1) ELSE '' END AS folder, count(*) AS files,
       count(*) FILTER (WHERE n = 400) AS complete, count(*) FILTER (WHERE n BETWEEN 1 AND 399) AS shorter,
       count(*) FILTER (WHERE n > 400) AS longer, count(*) FILTER (WHERE n = 0) AS empty
FROM f WHERE NOT starts_with(file, '.') GROUP BY 1
"""
