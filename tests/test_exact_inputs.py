"""Small made-up tables with the rare inputs that full tables seldom hold."""

import struct

import pytest

from inkwell.plans import evaluation
from inkwell.sources.idx import paired_records
from inkwell.sources.labels import label_table
from inkwell.sources.samples import classify_lines


def test_line_breaks_inside_a_line_are_rejected(spark):
    lines = spark.createDataFrame([("f", 1, "n1 7 1 2\r"), ("f", 2, "n2 7 1 2\n"), ("f", 3, "n3 7 1 2 ")], "file string, line_no long, line string")
    assert [r.line_no for r in classify_lines(lines).filter("reject_reason IS NULL").collect()] == [3]
    labels = spark.createDataFrame([("f", 1, "x,5\r"), ("f", 2, "x,6")], "file string, line_no long, line string")
    assert [tuple(r) for r in label_table(labels).collect()] == [("x", 6)]


def test_archives_pair_by_folder_and_survive_corrupt_headers(spark):
    rows = []
    for folder, value in (("p", 1), ("q", 2)):
        rows.append((f"idx/{folder}/s-images-idx3-ubyte", struct.pack(">4I", 2051, 1, 2, 2) + bytes([value] * 4)))
        rows.append((f"idx/{folder}/s-labels-idx1-ubyte", struct.pack(">2I", 2049, 1) + bytes([value])))
    rows.append(("idx/bad-images-idx3-ubyte", struct.pack(">4I", 2051, 9, 2**32 - 1, 2**32 - 1) + b"xx"))
    archives = spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")
    paired = paired_records(archives).collect()
    assert sorted((r.set, r.label, r.pixels[0]) for r in paired) == [("p/s", 1, 1), ("q/s", 2, 2)]


def scored_rows(spark, folder, rows):
    """Write prediction rows with a label and a score for class 6.0 each."""
    spark.createDataFrame([("6.0", 0.0), ("1.0", 1.0)], "predictedLabel string, prediction double").write.parquet(f"{folder}/label_index.parquet")
    data = [(str(i), label, "6.0", 0.0, f"[{score},{1 - score}]") for i, (label, score) in enumerate(rows)]
    spark.createDataFrame(data, "name string, label double, predictedLabel string, prediction double, probability string").write.parquet(
        f"{folder}/prediction_rows.parquet"
    )
    return str(folder)


def test_roc_area_with_heavy_ties(spark, tmp_path):
    rows = [(6.0, 0.5)] * 300 + [(1.0, 0.5000001)] * 300 + [(6.0, i / 1000) for i in range(100)] + [(1.0, i / 1000 + 0.9) for i in range(50)]
    root = scored_rows(spark, tmp_path, rows)
    exact, binned = (q(spark, root).first()[0] for q in (evaluation.area_under_roc, evaluation.area_under_roc_binned))
    assert abs(exact - binned) < 0.01


def test_roc_area_of_one_class_is_null(spark, tmp_path):
    root = scored_rows(spark, tmp_path, [(6.0, 0.5), (6.0, 0.7)])
    assert evaluation.area_under_roc(spark, root).first()[0] is None
    assert evaluation.area_under_roc_binned(spark, root).first()[0] is None
