"""Template and per-image feature queries against reference SQL, plus exact small cases."""

from __future__ import annotations

import numpy as np
import pytest
from inkwell.plans import convolution as C
from inkwell.plans import samples as S
from inkwell.plans import templates as T
from tests.compare import assert_matches_sql

CASES = [
    ("class_templates", T.class_templates, T.CLASS_TEMPLATES_SQL),
    ("expectation_scores", T.expectation_scores, T.EXPECTATION_SCORES_SQL),
    ("template_confusion", T.template_confusion, T.TEMPLATE_CONFUSION_SQL),
    ("nearest_template_accuracy", T.nearest_template_accuracy, T.NEAREST_TEMPLATE_ACCURACY_SQL),
    ("expectation_feature_job", T.expectation_feature_job, T.EXPECTATION_FEATURE_JOB_SQL),
    ("filter_images", C.filter_images, C.FILTER_IMAGES_SQL),
    ("block_convolution", C.block_convolution, C.BLOCK_CONVOLUTION_SQL),
    ("filter_bank", C.filter_bank, C.FILTER_BANK_SQL),
    ("projection_features", C.projection_features, C.PROJECTION_FEATURES_SQL),
    ("projection_feature_job", C.projection_feature_job, C.PROJECTION_FEATURE_JOB_SQL),
    ("count_distinct_vectors", S.count_distinct_vectors, S.COUNT_DISTINCT_VECTORS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


RAMP = [float(i) for i in range(1, 26)]
ASYM = [0, 10, 200, 30, 5, 255, 0, 40, 90, 0, 120, 7, 0, 60, 15, 250]

# Expected filter outputs on the 5x5 ramp and the 4x4 asymmetric image.
EXPECTED = {
    "sharp3x3": ([7, 8, 9, 12, 13, 14, 17, 18, 19], [1260, -615, -525, 578]),
    "edge3x3": ([0] * 9, [1005, -615, -525, 458]),
    "gradientH3x3": ([30] * 9, [0, -113, -185, 30]),
    "sobelV3x3": ([-8] * 9, [-220, 403, -70, 11]),
    "emboss3x3": ([171, 172, 173, 176, 177, 178, 181, 182, 183], [608, -173, -17, 260]),
}

# Block-convolution outputs (times 255) of the asymmetric image with block 4: column-major inside the tile.
EXPECTED_BLOCK = {
    "blur3x3": [75.5556, 60.5556, 73.5556, 83],
    "edgeH3x3": [255, 210, 255, 233],
    "gradientV3x3": [225, 40, 188, 18],
    "emboss3x3": [255, 17, 173, 255],
}


def numpy_filter(img, k, side):
    x = np.asarray(img, float).reshape(side, side)
    w = np.asarray(k.weights, float).reshape(3, 3)
    out = np.array([[np.sum(w * x[r:r + 3, c:c + 3]) for c in range(side - 2)] for r in range(side - 2)])
    return (out / k.divisor + k.bias).reshape(-1)
