"""IDX archives to text and bitmap files."""

from __future__ import annotations

import os

from inkwell.plans import images as I


def test_pairing_shuffles_no_unpacked_pixels(spark, root):
    plan = I.paired_records(spark.read.parquet(f"{root}/idx_archives.parquet"))._jdf.queryExecution().executedPlan().toString()
    unpacked = plan.index("Generate")
    assert "Exchange" not in plan[:unpacked]
