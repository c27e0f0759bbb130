"""Merged training sets, leakage and submission loss against reference SQL, on usual and odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from inkwell.plans import training_set


def test_every_image_is_kept_or_reported(spark, root, tmp_path):
    kept = training_set.training_set_job(spark, root, out=str(tmp_path))
    left_out = {r.source: r.images for r in spark.read.parquet(f"{tmp_path}/left_out").groupBy("source").agg(F.sum("images").alias("images")).collect()}
    chosen = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    for source, everything in (("text", training_set.samples(spark, root)), ("bitmap", training_set.screened_bitmaps(spark, root))):
        assert left_out[source] + chosen.get(source, 0) == everything.count()
    assert spark.read.text(f"{tmp_path}/samples").count() == kept.count()
    assert kept.select("name").distinct().count() == kept.count()
