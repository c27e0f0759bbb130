"""Key-level table operators: one-row-per-key selection and key-wise merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    An aggregate of ``max(struct(order..., columns...))`` has a map-side partial
    step, so a key with very many rows is reduced before the shuffle.
    """
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in columns])


def merge_by_key(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key; other stored rows stay."""
    untouched = stored.join(updates.select(*keys), keys, "left_anti")
    return untouched.unionByName(updates)
