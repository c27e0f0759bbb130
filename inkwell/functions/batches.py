"""Run batch image functions over Arrow batches of pixel arrays.

Rows of a batch are grouped by image shape, each group is stacked into one
``(N, height, width)`` array and handed to a vectorised function; null images
and images whose length does not fit the shape give null.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def apply_by_shape(pixels: pd.Series, heights, widths, fn: Callable[[np.ndarray], object],
                   valid: Callable[[int, int], bool] = lambda h, w: h > 0 and w > 0) -> list:
    """``fn`` on every group of same-shaped images; returns one result per row (or None).

    ``fn`` returns an array with one row per image, or a tuple of such arrays.
    """
    out: list = [None] * len(pixels)
    groups: dict[tuple[int, int], list[int]] = {}
    for i, (p, h, w) in enumerate(zip(pixels, heights, widths)):
        if p is None or h is None or w is None or pd.isna(h) or pd.isna(w):
            continue
        h, w = int(h), int(w)
        if len(p) != h * w or not valid(h, w):
            continue
        groups.setdefault((h, w), []).append(i)
    for (h, w), idx in groups.items():
        stack = np.stack([np.asarray(pixels.iat[i], dtype=np.float64) for i in idx]).reshape(len(idx), h, w)
        res = fn(stack)
        if isinstance(res, tuple):
            for j, i in enumerate(idx):
                out[i] = tuple(r[j] for r in res)
        else:
            for j, i in enumerate(idx):
                out[i] = res[j]
    return out


def square_sides(pixels: pd.Series) -> list:
    """``floor(sqrt(length))`` per row (None for null)."""
    return [None if p is None else int(np.floor(np.sqrt(len(p)))) for p in pixels]


def square_crop(pixels: pd.Series) -> pd.Series:
    """Square images keep their pixels; other lengths are cut to the leading ``d*d`` pixels
    so that ``d = floor(sqrt(length))`` describes them."""
    def crop(p):
        if p is None:
            return None
        d = int(np.floor(np.sqrt(len(p))))
        return p if len(p) == d * d else p[: d * d]

    return pd.Series([crop(p) for p in pixels], dtype=object)
