"""Image ingestion jobs: label CSVs, raw byte folders, bitmap folders, IDX archives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.binary import low_bytes
from inkwell.functions.projection import ink_counts as ink_count_columns
from inkwell.functions.projection import ink_profile
from inkwell.plans.common import SIDE, square_samples
from inkwell.session import read_table, run_dir
from inkwell.sinks.files import write_files
from inkwell.sinks.text import int_text, label_line, libsvm_line, sample_line, write_lines
from inkwell.sources.bitmaps import bitmap_reject_reason, decode_bitmaps as decode_bitmap_files, encode_bmp
from inkwell.sources.files import folder_of
from inkwell.sources.idx import paired_records, read_images, read_labels, unpaired_counts
from inkwell.sources.labels import attach, label_table
from inkwell.sources import binary_sql as B
from inkwell.sources.raw import decode_raw, raw_reject_reason


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return label_table(read_table(spark, root, "label_lines"))


def read_label_table(spark: SparkSession, root: str) -> DataFrame:
    """One label per trimmed name; the first valid line (by file, line number) wins."""
    return _labels(spark, root)


def decode_raw_images(spark: SparkSession, root: str) -> DataFrame:
    """Raw byte files as unsigned pixel arrays named by file; hidden files skipped."""
    return decode_raw(read_table(spark, root, "raw_images")).select("path", "name", "pixels")


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded raw images with the label of their file name, or -1."""
    images = decode_raw(read_table(spark, root, "raw_images")).select("path", "name")
    return attach(images, _labels(spark, root)).select("path", "name", "label")


def raw_images_labelled(spark: SparkSession, root: str, prefix: str = "", side: int = SIDE) -> tuple[DataFrame, DataFrame]:
    """Accepted ``side x side`` raw images with labels, and the rejected files."""
    decoded = decode_raw(read_table(spark, root, "raw_images")).withColumn(
        "reject_reason", raw_reject_reason(F.col("size"), side)
    )
    accepted = decoded.filter(F.col("reject_reason").isNull())
    rejected = decoded.filter(F.col("reject_reason").isNotNull()).select("path", "name", "length", "reject_reason")
    labelled = attach(accepted, _labels(spark, root), key="name").select(
        "path",
        F.concat(F.lit(prefix), F.col("name")).alias("name"),
        "label",
        "pixels",
        "modification_time",
    )
    return labelled, rejected


def ingest_raw_folder(spark: SparkSession, root: str, prefix: str = "", side: int = SIDE,
                      libsvm: bool = False, out: str | None = None) -> DataFrame:
    """Raw 20x20 byte images plus label CSVs to labelled text (or LIBSVM) samples.

    Writes the samples and the quarantined files below ``out`` (default: a
    fresh folder below the shared folder) and returns the labelled rows.
    """
    labelled, rejected = raw_images_labelled(spark, root, prefix, side)
    rows = labelled.select(
        "path", "name", "label", "pixels",
        sample_line(F.col("name"), F.col("label"), F.col("pixels")).alias("line"),
    )
    target = out or run_dir(spark, "raw_ingest")
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    if libsvm:
        write_lines(rows.select(libsvm_line(F.col("label"), F.col("pixels")).alias("line")), "line", f"{target}/libsvm")
    else:
        write_lines(rows, "line", f"{target}/samples")
    return rows


def decode_bitmaps(spark: SparkSession, root: str) -> DataFrame:
    """Listed ``*bmp`` files decoded to width, height, depth and top-down grey pixels."""
    return decode_bitmap_files(read_table(spark, root, "bitmap_files"))


def screened_bitmaps(spark: SparkSession, root: str, width: int = SIDE, height: int = SIDE) -> DataFrame:
    """Decoded bitmaps with a reject reason, null for those of the wanted size."""
    decoded = decode_bitmap_files(read_table(spark, root, "bitmap_files"))
    return decoded.withColumn(
        "reject_reason", bitmap_reject_reason(F.col("width"), F.col("height"), F.col("depth"), width, height)
    )


def write_rejected(screened: DataFrame, path: str) -> None:
    """Write the rejected files of :func:`screened_bitmaps`."""
    screened.filter(F.col("reject_reason").isNotNull()).select(
        "path", "name", "width", "height", "depth", "reject_reason"
    ).write.mode("overwrite").parquet(path)


def quarantine_images(spark: SparkSession, root: str, width: int = SIDE, height: int = SIDE,
                      out: str | None = None) -> DataFrame:
    """Every decoded bitmap with its reject reason (null when accepted).

    Accepted and rejected files are also written as separate Parquet outputs.
    """
    screened = screened_bitmaps(spark, root, width, height)
    target = out or run_dir(spark, "bitmap_quarantine")
    screened.filter(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(
        f"{target}/accepted"
    )
    write_rejected(screened, f"{target}/rejected")
    return screened.select("path", "name", "reject_reason")


def accepted_bitmaps(spark: SparkSession, root: str, width: int = SIDE, height: int = SIDE) -> DataFrame:
    """Accepted bitmaps with labels: ``path, name, label, width, height, pixels``."""
    accepted = screened_bitmaps(spark, root, width, height).filter(F.col("reject_reason").isNull())
    return attach(accepted, _labels(spark, root)).select("path", "name", "label", "width", "height", "pixels")


def ingest_bitmap_folder(spark: SparkSession, root: str, width: int = SIDE, height: int = SIDE,
                         out: str | None = None) -> DataFrame:
    """Bitmap folder plus label CSVs to labelled text samples; unusable files quarantined."""
    screened = screened_bitmaps(spark, root, width, height)
    target = out or run_dir(spark, "bitmap_ingest")
    screened.filter(F.col("reject_reason").isNotNull()).select(
        "path", "name", "width", "height", "depth", "reject_reason"
    ).write.mode("overwrite").parquet(f"{target}/quarantine")
    rows = accepted_bitmaps(spark, root, width, height).select(
        "name", "label", "pixels", sample_line(F.col("name"), F.col("label"), F.col("pixels")).alias("line")
    )
    write_lines(rows, "line", f"{target}/samples")
    return rows


def bitmap_ink_profile_job(spark: SparkSession, root: str, width: int = SIDE, height: int = SIDE,
                           out: str | None = None) -> DataFrame:
    """Accepted bitmaps to labelled ink profiles (column then row counts over their maxima)."""
    images = accepted_bitmaps(spark, root, width, height)
    profiles = images.select(
        "name", "label", ink_profile(F.col("pixels"), F.col("width"), F.col("height")).alias("profile")
    )
    target = out or run_dir(spark, "bitmap_profiles")
    write_rejected(screened_bitmaps(spark, root, width, height), f"{target}/rejected")
    text = profiles.select(
        F.concat_ws(" ", "name", F.col("label").cast("string"),
                    F.array_join(F.col("profile").cast("array<string>"), " ")).alias("line")
    )
    write_lines(text, "line", f"{target}/profiles")
    return profiles


def ink_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero pixels per column and per row of every 8-bit bitmap, any size."""
    decoded = decode_bitmap_files(read_table(spark, root, "bitmap_files")).filter(
        (F.col("depth") == 8) & F.col("pixels").isNotNull()
    )
    cols, rows = ink_count_columns(F.col("pixels"), F.col("width"), F.col("height"))
    return decoded.select("path", cols.alias("cols"), rows.alias("rows"))


def ink_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Ink counts scaled by their maxima, columns then rows."""
    decoded = decode_bitmap_files(read_table(spark, root, "bitmap_files")).filter(
        (F.col("depth") == 8) & F.col("pixels").isNotNull()
    )
    return decoded.select("path", ink_profile(F.col("pixels"), F.col("width"), F.col("height")).alias("profile"))


def export_raw_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted bitmaps as headerless raw files, one low byte per pixel."""
    images = accepted_bitmaps(spark, root).select("name", low_bytes(F.col("pixels")).alias("content"))
    target = out or f"{run_dir(spark, 'raw_export')}/raw"
    write_files(images, "name", "content", target).count()
    return images


def export_bitmaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid 20x20 sample as an 8-bit grey bitmap file named after the sample."""
    images = square_samples(spark, root).select(
        "name", F.lit(SIDE).alias("width"), F.lit(SIDE).alias("height"),
        encode_bmp(F.col("features"), SIDE, SIDE).alias("content"),
    )
    target = out or f"{run_dir(spark, 'bitmap_export')}/bmp"
    write_files(images, "name", "content", target).count()
    return images


def label_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per image folder: accepted images, how many carry a label and how many do not."""
    raw, _ = raw_images_labelled(spark, root)
    bmp = accepted_bitmaps(spark, root)
    both = raw.select("path", "label").unionByName(bmp.select("path", "label"))
    return both.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.count("*").alias("images"),
        F.count(F.when(F.col("label") != -1, 1)).alias("labelled"),
    ).withColumn("unlabelled", F.col("images") - F.col("labelled"))


def _stored_names(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store).select("name")
    except AnalysisException:
        return None


def file_by_label(spark: SparkSession, images: DataFrame, store: str) -> None:
    """Append images to ``store`` partitioned by label, skipping names already stored.

    Rerunning with the same input adds nothing, so the job is idempotent.
    """
    one_per_name = images.groupBy("name").agg(F.min(F.struct("path", "label", "pixels")).alias("k")).select(
        "name", "k.label", "k.pixels"
    )
    stored = _stored_names(spark, store)
    new = one_per_name if stored is None else one_per_name.join(stored, "name", "left_anti")
    new.write.mode("append").partitionBy("label").parquet(store)


def partition_images_by_label(spark: SparkSession, root: str, cutoff: str = "2026-01-01",
                              store: str | None = None) -> DataFrame:
    """File raw images under their label's folder in two runs: files before ``cutoff``, then all."""
    target = store or f"{run_dir(spark, 'by_label')}/images"
    images, _ = raw_images_labelled(spark, root)
    file_by_label(spark, images.filter(F.col("modification_time") < F.lit(cutoff).cast("timestamp")), target)
    file_by_label(spark, images, target)
    return spark.read.parquet(target).select(F.col("label").cast("int").alias("label"), "name", "pixels")


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "idx_archives")


def read_idx_images(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored image of the IDX image archives."""
    return read_images(_archives(spark, root))


def read_idx_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored label of the IDX label archives."""
    return read_labels(_archives(spark, root))


def _record_name() -> Column:
    return F.concat_ws("_", "set", F.col("ordinal").cast("string"))


def pair_idx_records(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Image ``i`` paired with label ``i`` of its set, named ``<set>_<i>``.

    Records present on one side only are counted per set in a side report.
    """
    archives = _archives(spark, root)
    unpaired_counts(archives).write.mode("overwrite").parquet(report or f"{run_dir(spark, 'idx_pairing')}/unpaired")
    return paired_records(archives).select(_record_name().alias("name"), "label", "pixels")


def ingest_idx_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """IDX image/label archive pairs to labelled 28x28 image rows, with a label list."""
    archives = _archives(spark, root)
    target = out or run_dir(spark, "idx_ingest")
    unpaired_counts(archives).write.mode("overwrite").parquet(f"{target}/unpaired")
    rows = paired_records(archives).select("set", "ordinal", "width", "height", "label", "pixels")
    write_lines(rows.select(label_line(_record_name(), F.col("label")).alias("line")), "line", f"{target}/labels")
    return rows


def idx_conversion_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """IDX archives to labelled sample text, LIBSVM text and one bitmap file per image.

    Every record is converted once into a stored table; the text and bitmap files are written from it.
    """
    target = out or run_dir(spark, "idx_conversion")
    label, pixels = F.col("label"), F.col("pixels")
    paired_records(_archives(spark, root)).withColumn("name", _record_name()).select(
        "name", sample_line(F.col("name"), label, pixels).alias("sample_line"), libsvm_line(label, pixels).alias("libsvm_line"),
        encode_bmp(pixels, F.col("width"), F.col("height")).alias("bitmap"),
    ).write.mode("overwrite").parquet(f"{target}/records")
    records = spark.read.parquet(f"{target}/records")
    write_lines(records, "sample_line", f"{target}/samples")
    write_lines(records, "libsvm_line", f"{target}/libsvm")
    write_files(records.select(F.concat("name", F.lit(".bmp")).alias("name"), "bitmap"), "name", "bitmap", f"{target}/bitmaps").count()
    return records


def write_label_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One ``name label`` line per paired IDX record, written as text."""
    records = paired_records(_archives(spark, root))
    name = _record_name()
    rows = records.select(name.alias("name"), label_line(name, F.col("label")).alias("line"))
    write_lines(rows, "line", out or f"{run_dir(spark, 'label_list')}/labels")
    return rows


def export_pixel_grid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each paired IDX image as text: one line of space-separated pixels per pixel row.

    Writes one text file per image and returns one row per image and pixel row.
    """
    records = paired_records(_archives(spark, root))
    name = _record_name()
    grids = records.select(
        name.alias("name"),
        F.transform(
            F.sequence(F.lit(0), F.col("height") - 1),
            lambda r: int_text(F.slice(F.col("pixels"), r * F.col("width") + 1, F.col("width"))),
        ).alias("lines"),
    )
    target = out or f"{run_dir(spark, 'pixel_grid')}/grids"
    files = grids.select("name", F.encode(F.array_join("lines", "\n"), "UTF-8").alias("content"))
    write_files(files, "name", "content", target).count()
    return grids.select("name", F.posexplode("lines").alias("row", "line")).select(
        "name", F.col("row").cast("int").alias("row"), "line"
    )


# Reference SQL (DuckDB) of the ingestion queries, over the raw tables.
READ_LABEL_TABLE_SQL = r"""
WITH p AS (SELECT file, line_no, string_split(line, ',') AS f FROM label_lines),
     v AS (SELECT file, line_no, trim(f[1], chr(32) || chr(9)) AS name, f[2] AS lab FROM p WHERE len(f) >= 2)
SELECT name, CAST(lab AS INTEGER) AS label FROM v
WHERE name <> '' AND regexp_full_match(lab, '[+-]?[0-9]+') AND TRY_CAST(lab AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file, line_no) = 1
"""

DECODE_RAW_IMAGES_SQL = f"""
SELECT path, {B.file_name('path')} AS name, {B.unsigned_bytes('content')} AS pixels
FROM (SELECT DISTINCT path, content FROM raw_images)
WHERE NOT starts_with({B.file_name('path')}, '.')
"""

ATTACH_LABELS_SQL = f"""
SELECT d.path, d.name, coalesce(l.label, -1) AS label
FROM ({DECODE_RAW_IMAGES_SQL}) d LEFT JOIN ({READ_LABEL_TABLE_SQL}) l ON d.name = l.name
"""

INGEST_RAW_FOLDER_SQL = f"""
SELECT d.path, d.name, coalesce(l.label, -1) AS label, d.pixels,
       d.name || ' ' || CAST(coalesce(l.label, -1) AS VARCHAR) || ' ' ||
       array_to_string(list_transform(d.pixels, lambda x: CAST(x AS VARCHAR)), ' ') AS line
FROM ({DECODE_RAW_IMAGES_SQL}) d LEFT JOIN ({READ_LABEL_TABLE_SQL}) l ON d.name = l.name
WHERE len(d.pixels) = 400
"""

PARTITION_IMAGES_BY_LABEL_SQL = f"""
WITH a AS (
  SELECT i.label, i.name, i.pixels, i.path, r.modification_time < TIMESTAMP '2026-01-01' AS early
  FROM ({INGEST_RAW_FOLDER_SQL}) i JOIN (SELECT DISTINCT path, modification_time FROM raw_images) r USING (path)),
     first_run AS (SELECT * FROM a WHERE early QUALIFY row_number() OVER (PARTITION BY name ORDER BY path) = 1),
     second_run AS (SELECT * FROM a WHERE name NOT IN (SELECT name FROM first_run)
                    QUALIFY row_number() OVER (PARTITION BY name ORDER BY path) = 1)
SELECT label, name, pixels FROM first_run UNION ALL SELECT label, name, pixels FROM second_run
"""

_IDX_IMAGE_HEADERS = f"""
SELECT path, hx, octet_length(content) AS n,
       regexp_replace({B.file_name('path')}, '-images-idx3-ubyte$', '') AS set,
       {B.be32('hx', 0)} AS magic, {B.be32('hx', 4)} AS cnt, {B.be32('hx', 8)} AS h, {B.be32('hx', 12)} AS w
FROM (SELECT path, content, hex(content) AS hx FROM idx_archives WHERE ends_with(path, '-images-idx3-ubyte'))
WHERE octet_length(content) >= 16
"""

READ_IDX_IMAGES_SQL = f"""
SELECT set, CAST(i AS BIGINT) AS ordinal, CAST(w AS INTEGER) AS width, CAST(h AS INTEGER) AS height,
       list_transform(range(0, h * w), lambda j: CAST({B.u8('hx', '16 + i * h * w + j')} AS INTEGER)) AS pixels
FROM ({_IDX_IMAGE_HEADERS}) f, range(0, CASE WHEN magic = 2051 AND h * w > 0
                                             THEN greatest(least(cnt, (n - 16) // (h * w)), 0) ELSE 0 END) t(i)
"""

READ_IDX_LABELS_SQL = f"""
SELECT set, CAST(i AS BIGINT) AS ordinal, CAST({B.u8('hx', '8 + i')} AS INTEGER) AS label
FROM (SELECT hx, octet_length(content) AS n,
             regexp_replace({B.file_name('path')}, '-labels-idx1-ubyte$', '') AS set,
             {B.be32('hx', 0)} AS magic, {B.be32('hx', 4)} AS cnt
      FROM (SELECT path, content, hex(content) AS hx FROM idx_archives WHERE ends_with(path, '-labels-idx1-ubyte'))
      WHERE octet_length(content) >= 8) f,
     range(0, CASE WHEN magic = 2049 THEN greatest(least(cnt, n - 8), 0) ELSE 0 END) t(i)
"""

INGEST_IDX_ARCHIVES_SQL = f"""
SELECT i.set, i.ordinal, i.width, i.height, l.label, i.pixels
FROM ({READ_IDX_IMAGES_SQL}) i JOIN ({READ_IDX_LABELS_SQL}) l USING (set, ordinal)
"""

PAIR_IDX_RECORDS_SQL = f"""
SELECT set || '_' || CAST(ordinal AS VARCHAR) AS name, label, pixels FROM ({INGEST_IDX_ARCHIVES_SQL})
"""

WRITE_LABEL_LIST_SQL = f"""
SELECT set || '_' || CAST(ordinal AS VARCHAR) AS name,
       set || '_' || CAST(ordinal AS VARCHAR) || ' ' || CAST(label AS VARCHAR) AS line
FROM ({INGEST_IDX_ARCHIVES_SQL})
"""

IDX_CONVERSION_JOB_SQL = f"""
SELECT n AS name, n || ' ' || CAST(label AS VARCHAR) || ' ' || array_to_string(list_transform(pixels, lambda x: CAST(x AS VARCHAR)), ' ')
         AS sample_line,
       array_to_string(list_concat([CAST(label AS VARCHAR)], list_filter(list_transform(range(1, len(pixels) + 1), lambda i:
         CASE WHEN pixels[i] <> 0 THEN CAST(i AS VARCHAR) || ':' || CAST(pixels[i] AS VARCHAR) END), lambda x: x IS NOT NULL)), ' ') AS libsvm_line
FROM (SELECT *, set || '_' || CAST(ordinal AS VARCHAR) AS n FROM ({INGEST_IDX_ARCHIVES_SQL}))
"""

EXPORT_PIXEL_GRID_SQL = f"""
SELECT set || '_' || CAST(ordinal AS VARCHAR) AS name, CAST(r AS INTEGER) AS row,
       array_to_string(list_transform(pixels[r * width + 1 : (r + 1) * width], lambda x: CAST(x AS VARCHAR)), ' ')
         AS line
FROM ({INGEST_IDX_ARCHIVES_SQL}), range(0, height) t(r)
"""


def _bmp_header_sql() -> str:
    hx = "hx"
    return f"""
SELECT path, hx, n, name,
       CASE WHEN n < 26 OR substr(hx, 1, 4) <> '424D' THEN NULL
            WHEN {B.le32(hx, 14)} = 12 THEN {B.le16(hx, 18)}
            WHEN {B.le32(hx, 14)} >= 40 AND n >= 34 THEN {B.le32_signed(hx, 18)} END AS w,
       CASE WHEN n < 26 OR substr(hx, 1, 4) <> '424D' THEN NULL
            WHEN {B.le32(hx, 14)} = 12 THEN {B.le16(hx, 20)}
            WHEN {B.le32(hx, 14)} >= 40 AND n >= 34 THEN {B.le32_signed(hx, 22)} END AS hs,
       CASE WHEN n < 26 OR substr(hx, 1, 4) <> '424D' THEN NULL
            WHEN {B.le32(hx, 14)} = 12 THEN {B.le16(hx, 24)}
            WHEN {B.le32(hx, 14)} >= 40 AND n >= 34 THEN {B.le16(hx, 28)} END AS depth,
       CASE WHEN {B.le32(hx, 14)} >= 40 AND n >= 34 THEN {B.le32(hx, 30)} ELSE 0 END AS compression,
       CASE WHEN n >= 14 THEN {B.le32(hx, 10)} END AS pix_off
FROM (SELECT DISTINCT path, hex(content) AS hx, octet_length(content) AS n,
             substr({B.file_name('path')}, 1, length({B.file_name('path')}) - 4) AS name
      FROM bitmap_files WHERE ends_with(path, 'bmp'))
"""


DECODE_BITMAPS_SQL = f"""
WITH h AS ({_bmp_header_sql()}),
     s AS (SELECT *, abs(hs) AS ht, (w * depth + 31) // 32 * 4 AS stride,
                  w IS NULL OR w <= 0 OR hs = 0 OR depth = 0 AS bad FROM h),
     t AS (SELECT *, bad OR pix_off + stride * ht > n OR (depth = 8 AND compression <> 0) AS unreadable FROM s)
SELECT path, name,
       CAST(CASE WHEN unreadable THEN -1 ELSE w END AS INTEGER) AS width,
       CAST(CASE WHEN unreadable THEN -1 ELSE ht END AS INTEGER) AS height,
       CAST(CASE WHEN unreadable THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN NOT unreadable AND depth = 8 THEN
         list_transform(range(0, ht * w), lambda k: CAST({B.u8('hx', 'pix_off + (CASE WHEN hs > 0 THEN ht - 1 - k // w ELSE k // w END) * stride + k % w')} AS INTEGER))
       END AS pixels
FROM t
"""

QUARANTINE_IMAGES_SQL = f"""
SELECT path, name,
       CASE WHEN width = -1 THEN 'unreadable' WHEN depth IS NULL OR depth <> 8 THEN 'depth'
            WHEN width <> 20 OR height <> 20 THEN 'size' END AS reject_reason
FROM ({DECODE_BITMAPS_SQL})
"""

LABELLED_BITMAPS_SQL = f"""
SELECT d.path, d.name, coalesce(l.label, -1) AS label, d.width, d.height, d.pixels
FROM ({DECODE_BITMAPS_SQL}) d LEFT JOIN ({READ_LABEL_TABLE_SQL}) l ON d.name = l.name
WHERE d.width = 20 AND d.height = 20 AND d.depth = 8
"""

INGEST_BITMAP_FOLDER_SQL = f"""
SELECT name, label, pixels,
       name || ' ' || CAST(label AS VARCHAR) || ' ' ||
       array_to_string(list_transform(pixels, lambda x: CAST(x AS VARCHAR)), ' ') AS line
FROM ({LABELLED_BITMAPS_SQL})
"""

INK_COUNTS_SQL = f"""
SELECT path,
       list_transform(range(0, width), lambda c: CAST(len(list_filter(range(0, height), lambda r: pixels[r * width + c + 1] <> 0)) AS INTEGER)) AS cols,
       list_transform(range(0, height), lambda r: CAST(len(list_filter(range(0, width), lambda c: pixels[r * width + c + 1] <> 0)) AS INTEGER)) AS rows
FROM ({DECODE_BITMAPS_SQL}) WHERE depth = 8 AND pixels IS NOT NULL
"""

INK_PROFILES_SQL = f"""
SELECT path, list_concat(
         list_transform(cols, lambda x: CASE WHEN list_max(cols) = 0 THEN 0.0 ELSE x / list_max(cols) END),
         list_transform(rows, lambda x: CASE WHEN list_max(rows) = 0 THEN 0.0 ELSE x / list_max(rows) END)) AS profile
FROM ({INK_COUNTS_SQL})
"""

BITMAP_INK_PROFILE_JOB_SQL = f"""
SELECT a.name, a.label, p.profile FROM ({LABELLED_BITMAPS_SQL}) a JOIN ({INK_PROFILES_SQL}) p USING (path)
"""

EXPORT_RAW_IMAGES_SQL = f"""
SELECT name, unhex(array_to_string(list_transform(pixels, lambda x: lpad(hex(x % 256), 2, '0')), '')) AS content
FROM ({LABELLED_BITMAPS_SQL})
"""

LABEL_COVERAGE_REPORT_SQL = f"""
WITH a AS (SELECT path, label FROM ({INGEST_RAW_FOLDER_SQL}) UNION ALL SELECT path, label FROM ({LABELLED_BITMAPS_SQL}))
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS images,
       count(*) FILTER (WHERE label <> -1) AS labelled, count(*) FILTER (WHERE label = -1) AS unlabelled
FROM a GROUP BY 1
"""
