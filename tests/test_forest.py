"""Forests: passes over the rows do not grow with the nodes, and large nodes are split like small ones."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from inkwell.operators import models as M


def _rows(spark, rows: int, features: int, label):
    """Random values with a label made from them, for the test only."""
    values = [((F.xxhash64("id", F.lit(i)) % 1000 + 1000) / 2000).alias(f"x{i}") for i in range(features)]
    return spark.range(rows).select(*values).select(label.cast("double").alias("label"), array_to_vector(F.array(*[f"x{i}" for i in range(features)])).alias("features"))


def test_passes_do_not_grow_with_nodes(spark):
    noise = _rows(spark, 3000, 20, F.floor(F.col("x0") * 9973) % 10)
    spark.sparkContext.setJobGroup("forest", "count the jobs of one fit")
    try:
        model = M.random_forest(numTrees=30, maxMemoryInMB=1, seed=1).fit(noise)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.totalNumNodes > 10_000
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) < 60


def test_nodes_too_large_for_one_task_are_split(spark):
    corners = _rows(spark, 30_000, 3, 2 * (F.col("x0") > 0.5).cast("int") + (F.col("x1") > 0.25).cast("int"))
    for memory in (1, 64):
        model = M.random_forest(numTrees=5, maxDepth=6, maxMemoryInMB=memory, seed=1).fit(corners)
        right = model.transform(corners).filter("prediction = label").count()
        assert right > 0.98 * 30_000 and model.getNumTrees == 5 and model.numClasses == 4
        assert all(0 < tree.depth <= 6 for tree in model.trees)
