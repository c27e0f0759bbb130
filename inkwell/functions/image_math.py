"""Vectorised image math on batches of equally sized images.

Every function takes an ``(N, height, width)`` array and returns one row per
image; the Spark column builders feed them whole Arrow batches, so the cost
per image is a few NumPy array operations rather than per-pixel expression
evaluation.
"""

from __future__ import annotations

import numpy as np


def filter_batch(x: np.ndarray, weights: np.ndarray, divisor: float, bias: float) -> np.ndarray:
    """Cross-correlation without padding: ``(N, h, w)`` to ``(N, (h-2)*(w-2))`` row-major."""
    n, h, w = x.shape
    out = np.zeros((n, h - 2, w - 2))
    for a in range(3):
        for b in range(3):
            if weights[a, b]:
                out += weights[a, b] * x[:, a:a + h - 2, b:b + w - 2]
    return (out / divisor + bias).reshape(n, -1)


def block_convolution_batch(x: np.ndarray, weights: np.ndarray, divisor: float, bias: float,
                            block: int) -> np.ndarray:
    """Filter each ``block x block`` tile alone; ``min(|y|, 255) / 255``.

    Tiles are emitted row by row and the values inside a tile column by column.
    """
    n_img, d, _ = x.shape
    n = d // block
    m = block - 2
    tiles = x[:, : n * block, : n * block].reshape(n_img, n, block, n, block).transpose(0, 1, 3, 2, 4)
    y = np.zeros((n_img, n, n, m, m))
    for a in range(3):
        for b in range(3):
            if weights[a, b]:
                y += weights[a, b] * tiles[..., a:a + m, b:b + m]
    y = np.minimum(np.abs(y / divisor + bias), 255.0) / 255.0
    return y.transpose(0, 1, 2, 4, 3).reshape(n_img, -1)


def _scale(v: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.divide(v, by, out=np.zeros_like(v), where=by > 0)


def projection_batch(x: np.ndarray) -> np.ndarray:
    """Ink profiles over their maxima and half-against-half asymmetry over their L2 norms."""
    ink = (x > 0).astype(np.float64)
    d = x.shape[1]
    s = np.where(np.arange(d) < d // 2, -1.0, 1.0)
    col = ink.sum(axis=1)
    row = ink.sum(axis=2)
    sym_x = np.abs(np.einsum("r,nrc->nc", s, ink))
    sym_y = np.abs(ink @ s)

    def by_max(v):
        return _scale(v, v.max(axis=1, keepdims=True))

    def by_norm(v):
        return _scale(v, np.sqrt((v * v).sum(axis=1, keepdims=True)))

    return np.concatenate([by_max(col), by_max(row), by_norm(sym_x), by_norm(sym_y)], axis=1)
