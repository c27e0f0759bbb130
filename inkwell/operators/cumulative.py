"""Distributed running totals over a sorted key.

A window ordered over a whole table runs in one task.  Here the key range is
cut into buckets at approximate quantiles (only the bucket boundaries reach
the driver), each bucket computes its own running totals with a window
partitioned by bucket, and the totals of the buckets above it are added from a
small per-bucket table.  Work per task is bounded by the bucket size, however
many rows the table has.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_splits(df: DataFrame, key: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(key, probs, 1.0 / (4 * buckets))
    return sorted(set(b for b in bounds if b is not None))


def with_bucket(df: DataFrame, key: str, splits: list[float], out: str) -> DataFrame:
    """Add ``out``: the number of split points ``<= key`` (a binary search per row)."""
    if not splits:
        return df.withColumn(out, F.lit(0.0))
    edges = [float("-inf"), *splits, float("inf")]
    tmp = f"{out}_key"
    keyed = df.withColumn(tmp, F.col(key).cast("double"))
    return Bucketizer(splits=edges, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(keyed).drop(tmp)


def totals_from_top(df: DataFrame, key: str, values: list[str], buckets: int | None = None,
                    prefix: str = "ge_", with_totals: bool = False) -> DataFrame:
    """Add ``ge_<v>``: the sum of ``v`` over rows whose ``key`` is >= this row's key.

    With ``with_totals`` also add ``all_<v>``, the sum of ``v`` over all rows.

    ``df`` must hold one row per distinct ``key`` (aggregate first), so a hot key
    is a single row and buckets stay balanced.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = _bucket_splits(df, key, buckets)
    keyed = with_bucket(df, key, splits, "__bucket")
    per_bucket = keyed.groupBy("__bucket").agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    # At most len(splits)+1 rows: a window over all of them is cheap.
    above = Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "__bucket",
        *[F.coalesce(F.sum(f"__tot_{v}").over(above), F.lit(0)).alias(f"__off_{v}") for v in values],
        *[F.sum(f"__tot_{v}").over(everything).alias(f"all_{v}") for v in values],
    )
    inside = Window.partitionBy("__bucket").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = keyed.select("*", *[F.sum(v).over(inside).alias(f"__run_{v}") for v in values])
    joined = running.join(F.broadcast(offsets), "__bucket")
    totals = [F.col(f"all_{v}") for v in values] if with_totals else []
    return joined.select(
        *df.columns, *[(F.col(f"__run_{v}") + F.col(f"__off_{v}")).alias(f"{prefix}{v}") for v in values], *totals
    )
