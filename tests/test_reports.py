"""Data-quality reports against reference SQL and header arithmetic."""

from __future__ import annotations

import struct

from inkwell.plans import reports as R
from tests.compare import assert_matches_sql


def test_label_conflicts(spark, root, duck):
    assert_matches_sql(R.label_conflict_report(spark, root), duck, R.LABEL_CONFLICT_REPORT_SQL)


def test_writer_balance(spark, root, duck):
    assert_matches_sql(R.writer_balance(spark, root), duck, R.WRITER_BALANCE_SQL)


def test_idx_pairing_report_agrees_with_records(spark, root):
    from inkwell.plans.images import read_idx_images, read_idx_labels

    rep = {r["set"]: r for r in R.idx_pairing_report(spark, root).collect()}
    images = read_idx_images(spark, root).groupBy("set").count().collect()
    labels = read_idx_labels(spark, root).groupBy("set").count().collect()
    for r in images:
        assert rep[r["set"]]["images_stored"] == r["count"]
    for r in labels:
        assert rep[r["set"]]["labels_stored"] == r["count"]


def test_idx_pairing_report_on_made_up_archives(spark, tmp_path):
    # Made-up archives: header says 3 images but 2 are stored; the label file holds 1 label.
    images = struct.pack(">IIII", 2051, 3, 1, 2) + bytes([1, 2, 3, 4])
    labels = struct.pack(">II", 2049, 1) + bytes([5])
    df = spark.createDataFrame(
        [("idx/s-images-idx3-ubyte", images), ("idx/s-labels-idx1-ubyte", labels)], "path string, content binary"
    )
    df.write.parquet(str(tmp_path / "idx_archives.parquet"))
    row = R.idx_pairing_report(spark, str(tmp_path)).first()
    assert (row["image_header_count"], row["images_stored"], row["labels_stored"], row["paired"],
            row["images_without_label"], row["labels_without_image"]) == (3, 2, 1, 1, 1, 0)


def test_rejected_line_report(spark, root, duck):
    assert_matches_sql(R.rejected_line_report(spark, root), duck, R.REJECTED_LINE_REPORT_SQL)


def test_bitmap_quarantine_summary(spark, root, duck):
    assert_matches_sql(R.bitmap_quarantine_summary(spark, root), duck, R.BITMAP_QUARANTINE_SUMMARY_SQL)
