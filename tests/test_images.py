"""Label, raw, bitmap and IDX ingestion against reference SQL, plus literal byte cases."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.functions.binary import unsigned_bytes
from inkwell.plans import images as I
from inkwell.sources.idx import read_images, read_labels
from tests.compare import assert_matches_sql

CASES = [
    ("read_label_table", I.read_label_table, I.READ_LABEL_TABLE_SQL),
    ("decode_raw_images", I.decode_raw_images, I.DECODE_RAW_IMAGES_SQL),
    ("attach_labels", I.attach_labels, I.ATTACH_LABELS_SQL),
    ("ingest_raw_folder", I.ingest_raw_folder, I.INGEST_RAW_FOLDER_SQL),
    ("partition_images_by_label", I.partition_images_by_label, I.PARTITION_IMAGES_BY_LABEL_SQL),
    ("read_idx_images", I.read_idx_images, I.READ_IDX_IMAGES_SQL),
    ("read_idx_labels", I.read_idx_labels, I.READ_IDX_LABELS_SQL),
    ("pair_idx_records", I.pair_idx_records, I.PAIR_IDX_RECORDS_SQL),
    ("ingest_idx_archives", I.ingest_idx_archives, I.INGEST_IDX_ARCHIVES_SQL),
    ("write_label_list", I.write_label_list, I.WRITE_LABEL_LIST_SQL),
    ("export_pixel_grid", I.export_pixel_grid, I.EXPORT_PIXEL_GRID_SQL),
    ("decode_bitmaps", I.decode_bitmaps, I.DECODE_BITMAPS_SQL),
    ("quarantine_images", I.quarantine_images, I.QUARANTINE_IMAGES_SQL),
    ("ingest_bitmap_folder", I.ingest_bitmap_folder, I.INGEST_BITMAP_FOLDER_SQL),
    ("ink_counts", I.ink_counts, I.INK_COUNTS_SQL),
    ("ink_profiles", I.ink_profiles, I.INK_PROFILES_SQL),
    ("bitmap_ink_profile_job", I.bitmap_ink_profile_job, I.BITMAP_INK_PROFILE_JOB_SQL),
    ("export_raw_images", I.export_raw_images, I.EXPORT_RAW_IMAGES_SQL),
    ("label_coverage_report", I.label_coverage_report, I.LABEL_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_idx_literal_bytes(spark):
    # A made-up archive pair: one 2x2 image [0, 128, 255, 0] with label 7.
    images = bytes.fromhex("00000803 00000001 00000002 00000002 0080FF00".replace(" ", ""))
    labels = bytes.fromhex("00000801 00000001 07".replace(" ", ""))
    df = spark.createDataFrame(
        [("idx/t-images-idx3-ubyte", images), ("idx/t-labels-idx1-ubyte", labels)], "path string, content binary"
    )
    img = read_images(df).first()
    assert (img["set"], img["ordinal"], img["width"], img["height"], img["pixels"]) == ("t", 0, 2, 2, [0, 128, 255, 0])
    lab = read_labels(df).first()
    assert (lab["set"], lab["ordinal"], lab["label"]) == ("t", 0, 7)


def test_idx_counts_beyond_stored_bytes(spark):
    # Header claims 3 images of 1x2 but only 2 are stored; a wrong magic yields nothing.
    images = struct.pack(">IIII", 2051, 3, 1, 2) + bytes([1, 2, 3, 4])
    wrong = struct.pack(">IIII", 2050, 1, 1, 2) + bytes([9, 9])
    df = spark.createDataFrame(
        [("a-images-idx3-ubyte", images), ("b-images-idx3-ubyte", wrong)], "path string, content binary"
    )
    rows = sorted((r["set"], r["ordinal"], r["pixels"]) for r in read_images(df).collect())
    assert rows == [("a", 0, [1, 2]), ("a", 1, [3, 4])]


def test_filing_by_label_keeps_first_run_and_is_idempotent(spark, tmp_path):
    import datetime as dt

    from inkwell.plans.images import file_by_label, partition_images_by_label

    early, late = dt.datetime(2025, 5, 1), dt.datetime(2026, 3, 1)
    # Made-up listings: name x exists in two inboxes; the later-dated copy sorts first by path.
    raw = [("raw/inbox_b/x", early, 400, bytes([1] * 400)), ("raw/inbox_a/x", late, 400, bytes([2] * 400)),
           ("raw/inbox_a/y", late, 400, bytes([3] * 400))]
    spark.createDataFrame(raw, "path string, modification_time timestamp, length long, content binary") \
        .write.parquet(str(tmp_path / "raw_images.parquet"))
    spark.createDataFrame([("labels/a.csv", 1, "x,4")], "file string, line_no long, line string") \
        .write.parquet(str(tmp_path / "label_lines.parquet"))
    store = str(tmp_path / "store")
    got = {r["name"]: (r["label"], r["pixels"][0]) for r in
           partition_images_by_label(spark, str(tmp_path), store=store).collect()}
    assert got == {"x": (4, 1), "y": (-1, 3)}
    images = spark.read.parquet(store)
    before = images.count()
    file_by_label(spark, images.withColumn("path", F.lit("p")), store)
    assert spark.read.parquet(store).count() == before


def _python_steps(df) -> int:
    """Steps of the plan that send rows to Python workers."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(plan.count(step) for step in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow"))


def test_every_byte_is_an_unsigned_number(spark):
    values = [bytes(range(256)), b"", b"\x00", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(values)], "i int, content binary").select("i", unsigned_bytes(F.col("content")).alias("n"))
    assert [r.n for r in df.orderBy("i").collect()] == [None if x is None else list(x) for x in values]
    assert _python_steps(df) == 0
