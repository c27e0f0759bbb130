"""Line-oriented text formats of samples, labels and pixel grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def int_text(values: Column) -> Column:
    """Space-separated integers of a numeric array."""
    return F.array_join(values.cast("array<bigint>").cast("array<string>"), " ")


def sample_line(name: Column | None, label: Column, values: Column) -> Column:
    """``name label v0 v1 ..`` in integer form; without a name, ``label v0 ..``."""
    parts = [label.cast("bigint").cast("string"), int_text(values)]
    if name is not None:
        parts.insert(0, name)
    return F.concat_ws(" ", *parts)


def libsvm_line(label: Column, values: Column) -> Column:
    """``label i:v ..`` with 1-based indices, integer values and the zeros left out."""
    pairs = F.transform(
        values, lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"), v.cast("bigint").cast("string")))
    )
    kept = F.filter(pairs, lambda p: p.isNotNull())
    head = label.cast("bigint").cast("string")
    return F.when(F.size(kept) > 0, F.concat_ws(" ", head, F.array_join(kept, " "))).otherwise(head)


def label_line(name: Column, label: Column) -> Column:
    """``name label``."""
    return F.concat_ws(" ", name, label.cast("bigint").cast("string"))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
