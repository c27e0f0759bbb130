"""Components of several kernels against NumPy, and kernels given by their settings."""

from __future__ import annotations

import numpy as np
import pytest
from inkwell.plans import convolution as C
from tests.compare import assert_matches_sql


def test_custom_kernel_matches_reference(spark, root, duck):
    assert_matches_sql(C.custom_kernel_feature_job(spark, root), duck, C.CUSTOM_KERNEL_FEATURE_JOB_SQL)
