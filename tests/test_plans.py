"""Plan shape and hot-key behaviour: partial aggregation, no whole-table windows, Arrow-batched UDFs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from inkwell.sources.labels import label_table
from inkwell.sources.samples import kept_samples


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_line_per_name_is_a_partial_aggregate(spark):
    df = spark.createDataFrame([("f", 1, "a 1 2 3")], "file string, line_no long, line string")
    plan = _plan(kept_samples(df))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_hot_name_keeps_its_first_line(spark):
    # A made-up hot name holding most lines, spread over files and line numbers in random order.
    rng = random.Random(5)
    lines = [(f"f{rng.randrange(20):02d}", rng.randrange(1, 10_000), f"hot {rng.randrange(10)} 1 2") for _ in range(6000)]
    lines += [(f"f{i:02d}", i + 1, f"cold{i} 3 4 5") for i in range(50)]
    df = spark.createDataFrame(lines, "file string, line_no long, line string").repartition(16)
    first = min((f, n, line) for f, n, line in lines if line.startswith("hot "))
    got = kept_samples(df).filter(F.col("name") == "hot").first()
    assert (got["file"], got["line_no"], got["label"]) == (first[0], first[1], float(first[2].split()[1]))
    assert kept_samples(df).count() == 51


def test_hot_label_name_keeps_first_valid_line(spark):
    rows = [("l.csv", i, f"hot,{i % 10}") for i in range(2, 5000)] + [("l.csv", 1, "hot,x"), ("a.csv", 9, "hot,3")]
    df = spark.createDataFrame(rows, "file string, line_no long, line string").repartition(8)
    got = {r["name"]: r["label"] for r in label_table(df).collect()}
    assert got == {"hot": 3}
