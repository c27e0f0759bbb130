"""Sample-line parsing and the sample reports against reference SQL and small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkwell.plans import samples as S
from inkwell.sources.samples import kept_samples, rejected_lines
from tests.compare import assert_matches_sql

CASES = [
    ("parse_samples_unscaled", S.parse_samples_unscaled, S.PARSE_SAMPLES_UNSCALED_SQL),
    ("parse_named_samples", S.parse_named_samples, S.PARSE_NAMED_SAMPLES_SQL),
    ("parse_samples_unnamed", S.parse_samples_unnamed, S.PARSE_SAMPLES_UNNAMED_SQL),
    ("count_samples", S.count_samples, S.COUNT_SAMPLES_SQL),
    ("class_balance", S.class_balance, S.CLASS_BALANCE_SQL),
    ("sample_line_quality_report", S.sample_line_quality_report, S.SAMPLE_LINE_QUALITY_REPORT_SQL),
    ("duplicate_sample_report", S.duplicate_sample_report, S.DUPLICATE_SAMPLE_REPORT_SQL),
    ("binarize", S.binarize, S.BINARIZE_SQL),
    ("one_vs_all_labels", S.one_vs_all_labels, S.ONE_VS_ALL_LABELS_SQL),
    ("write_sample_text", S.write_sample_text, S.WRITE_SAMPLE_TEXT_SQL),
    ("libsvm_roundtrip", S.libsvm_roundtrip, S.LIBSVM_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_line_rules_on_odd_lines(spark):
    # Made-up lines covering each validity rule.
    lines = [
        ("a.txt", 1, "\ufeffn1 7 0 1 255"),      # byte-order mark is dropped
        ("a.txt", 2, "n2 7.0 3 4   "),          # trailing spaces are dropped; 7.0 reads as 7
        ("a.txt", 3, "n3\t7 1 2"),               # tab: rejected
        ("a.txt", 4, "n4  7 1 2"),               # empty field: rejected
        ("a.txt", 5, "n5 12 1 2"),               # label out of 0..9: rejected
        ("a.txt", 6, "n6 seven 1 2"),            # label not a number: rejected
        ("a.txt", 7, "n7 3 256"),                # pixel out of range: rejected
        ("a.txt", 8, "n8 3"),                    # no pixels: rejected
        ("a.txt", 9, ""),                        # empty line: rejected
        ("b.txt", 1, "n1 1 9 9 9"),              # later file: the a.txt line wins
        ("a.txt", 10, "N1 2 5"),                 # names are case-sensitive
        ("a.txt", 11, "n9 7.5 1"),               # fractional label: rejected
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    kept = {r["name"]: (r["label"], r["features"]) for r in kept_samples(df).collect()}
    assert kept == {
        "n1": (7.0, [0.0, 1.0, 255.0]),
        "n2": (7.0, [3.0, 4.0]),
        "N1": (2.0, [5.0]),
    }
    reasons = {r["line_no"]: r["reject_reason"] for r in rejected_lines(df).filter(F.col("file") == "a.txt").collect()}
    assert reasons == {3: "tab", 4: "empty_field", 5: "bad_label", 6: "bad_label", 7: "bad_pixel", 8: "no_pixels",
                       9: "empty", 11: "bad_label"}


def test_split_is_disjoint_and_near_weights(spark, root):
    df = S.split_samples(spark, root)
    rows = df.collect()
    names = [r["name"] for r in rows]
    assert len(names) == len(set(names))
    n = len(rows)
    share = sum(r["split"] == "train" for r in rows) / n
    assert abs(share - 0.8) <= 0.005 + 3 * (0.16 / n) ** 0.5
    again = {r["name"]: r["split"] for r in S.split_samples(spark, root).collect()}
    assert again == {r["name"]: r["split"] for r in rows}


def test_line_pattern_agrees_with_the_numeric_rule():
    import re

    from inkwell.sources.samples import VALID_LINE_PATTERN

    labels = ["0", "7", "9", "07", "+7", "7.", "7.0", "7.00", "-0", "-0.0", ".0", "+.0", "0.", "00",
              "10", "12", "-1", "7.5", "0.5", ".5", "", "+", "-", ".", "NaN", "seven", "1e0", "7..0"]
    pixels = ["0", "00", "000", "255", "0255", "256", "999", "-1", "1", "99", "100", "249", "250", ""]

    def whole_digit(tok):
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", tok):
            return False
        v = float(tok)
        return v == int(v) and 0 <= v <= 9

    def byte_value(tok):
        return bool(re.fullmatch(r"[0-9]+", tok)) and int(tok) <= 255

    pat = re.compile(VALID_LINE_PATTERN)
    for lab in labels:
        for px in pixels:
            line = f"name {lab} 1 {px}"
            assert bool(pat.fullmatch(line)) == (whole_digit(lab) and byte_value(px)), line
