"""Text sample files: ``name label p0 p1 ..`` lines to named samples.

A line is cleaned (trailing spaces and one leading byte-order mark removed)
and checked by a single Java regular expression, so validation runs inside
whole-stage code generation.  Of the valid lines of one name only the one with
the smallest ``(file, line_no)`` is kept; this is a hash/sort aggregate with a
map-side partial step, so a name (or a file) holding a large share of all rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A label is a plain decimal number whose value is a whole digit 0..9:
# "7", "+7", "07", "7.", "7.00", and the zero forms "-0", ".0", "-0.0".
LABEL_PATTERN = r"(?:\+?(?:0*+[1-9]|0++)(?:\.0*+)?|-0++(?:\.0*+)?|[+-]?\.0++)"
# A pixel is a decimal integer 0..255, leading zeros allowed.
PIXEL_PATTERN = r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)"
# A valid cleaned line: name, label, then at least one pixel, single spaces.
# Possessive quantifiers keep the match linear in the line length.  The end is
# spelled out, because ``$`` would also match before a final line break.
VALID_LINE_PATTERN = rf"^[^ \t]++ {LABEL_PATTERN}(?: {PIXEL_PATTERN})++(?![\s\S])"
# Any decimal number, for telling a bad label from a bad pixel.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?![\s\S])"

BOM = "\ufeff"  # byte-order mark that some writers put before the first field


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and all trailing spaces."""
    unmarked = F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)
    return F.rtrim(unmarked)


def is_valid(clean: Column) -> Column:
    """One regular expression decides validity, evaluated once per line."""
    return clean.rlike(VALID_LINE_PATTERN)


def reject_reason(clean: Column) -> Column:
    """Why a cleaned sample line is unusable, or null when it is valid."""
    token = F.regexp_extract(clean, r"^[^ ]* ([^ ]*)", 1)
    label = F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))
    return (
        F.when(is_valid(clean), F.lit(None).cast("string"))
        .when(clean == "", F.lit("empty"))
        .when(clean.contains("\t"), F.lit("tab"))
        .when(clean.startswith(" ") | clean.contains("  "), F.lit("empty_field"))
        .when(F.size(F.split(clean, " ")) < 3, F.lit("no_pixels"))
        .when(
            label.isNull() | (label != F.floor(label)) | (label < 0) | (label > 9),
            F.lit("bad_label"),
        )
        .otherwise(F.lit("bad_pixel"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean`` and ``reject_reason`` to raw ``(file, line_no, line)`` rows."""
    clean = clean_line(F.col("line"))
    return lines.withColumn("clean", clean).withColumn("reject_reason", reject_reason(F.col("clean")))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``file, line_no, name, clean``; repeats kept."""
    cleaned = lines.select("file", "line_no", clean_line(F.col("line")).alias("clean"))
    return cleaned.filter(is_valid(F.col("clean"))).select(
        "file", "line_no", F.substring_index("clean", " ", 1).alias("name"), "clean"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for the quarantine output."""
    return classify_lines(lines).filter(F.col("reject_reason").isNotNull()).select(
        "file", "line_no", "line", "reject_reason"
    )


def first_valid_per_name(valid: DataFrame) -> DataFrame:
    """One row per name: the valid line with the smallest ``(file, line_no)``."""
    kept = valid.groupBy("name").agg(F.min(F.struct("file", "line_no", "clean")).alias("k"))
    return kept.select("name", "k.file", "k.line_no", "k.clean")


def parse_clean(clean: Column) -> tuple[Column, Column]:
    """Label and pixel array (doubles) of a valid cleaned line."""
    fields = F.split(clean, " ")
    label = fields[1].cast("double")
    pixels = F.slice(fields, 3, F.size(fields) - 2).cast("array<double>")
    return label, pixels


def kept_samples(lines: DataFrame) -> DataFrame:
    """Named samples with raw 0..255 pixel values and the location of the kept line.

    Columns: ``name, label, features, file, line_no``.
    """
    kept = first_valid_per_name(valid_lines(lines))
    label, pixels = parse_clean(F.col("clean"))
    return kept.select("name", label.alias("label"), pixels.alias("features"), "file", "line_no")


def scale_pixels(features: Column, scale: float = 255.0) -> Column:
    """Divide every pixel by ``scale`` (0..255 becomes 0..1)."""
    return F.transform(features, lambda x: x / F.lit(scale))


def split_of_file(file: Column) -> Column:
    """``train`` / ``test`` / ``other`` from the folder of a sample file."""
    return (
        F.when(file.startswith("train/"), F.lit("train"))
        .when(file.startswith("test/"), F.lit("test"))
        .otherwise(F.lit("other"))
    )
