"""Reference SQL (DuckDB) expressions of the per-image features.

They restate the formulas index by index over a 1-based ``features`` list,
independently of the Spark column builders, so tests can compare the two.
"""

from __future__ import annotations

from inkwell.functions.kernels import Kernel


def filter_sql(k: Kernel, side: int, pixels: str = "features") -> str:
    """Whole-image filter of a ``side x side`` image: ``(side-2)^2`` values, row-major."""
    out = side - 2
    taps = " + ".join(
        f"({w}) * {pixels}[(k // {out} + {a}) * {side} + (k % {out}) + {b} + 1]" for a, b, w in k.taps()
    ) or "0"
    return f"list_transform(range(0, {out * out}), lambda k: ({taps}) / {float(k.divisor)} + {float(k.bias)})"


def block_convolution_sql(k: Kernel, side: int, block: int, pixels: str = "features") -> str:
    """Per-tile filter, clamped absolute value over 255; tiles row by row, values column by column."""
    n = side // block
    m = block - 2
    mm = m * m
    r = f"((k // {mm}) // {n}) * {block} + (k % {mm}) % {m}"
    c = f"((k // {mm}) % {n}) * {block} + (k % {mm}) // {m}"
    taps = " + ".join(f"({w}) * {pixels}[({r} + {a}) * {side} + ({c}) + {b} + 1]" for a, b, w in k.taps()) or "0"
    y = f"(({taps}) / {float(k.divisor)} + {float(k.bias)})"
    return f"list_transform(range(0, {n * n * mm}), lambda k: least(abs({y}), 255.0) / 255.0)"


def projection_sql(pixels: str = "features") -> tuple[str, str, str, str]:
    """Column/row ink counts and the two asymmetry profiles; ``d = floor(sqrt(len))`` per row."""
    d = f"CAST(floor(sqrt(len({pixels}))) AS BIGINT)"
    h = f"({d} // 2)"
    col = f"list_transform(range(0, {d}), lambda c: len(list_filter(range(0, {d}), lambda r: {pixels}[r * {d} + c + 1] > 0)))"
    row = f"list_transform(range(0, {d}), lambda r: len(list_filter(range(0, {d}), lambda c: {pixels}[r * {d} + c + 1] > 0)))"
    symx = (f"list_transform(range(0, {d}), lambda c: abs(list_sum(list_transform(range(0, {d}), lambda r: "
            f"CASE WHEN {pixels}[r * {d} + c + 1] > 0 THEN (CASE WHEN r < {h} THEN -1 ELSE 1 END) ELSE 0 END))))")
    symy = (f"list_transform(range(0, {d}), lambda r: abs(list_sum(list_transform(range(0, {d}), lambda c: "
            f"CASE WHEN {pixels}[r * {d} + c + 1] > 0 THEN (CASE WHEN c < {h} THEN -1 ELSE 1 END) ELSE 0 END))))")
    return col, row, symx, symy


def scaled_concat_sql(col: str, row: str, symx: str, symy: str) -> str:
    def by_max(v):
        return f"list_transform({v}, lambda x: CASE WHEN list_max({v}) = 0 THEN 0.0 ELSE x / list_max({v}) END)"

    def by_norm(v):
        n = f"sqrt(list_sum(list_transform({v}, lambda x: x * x)))"
        return f"list_transform({v}, lambda x: CASE WHEN {n} = 0 THEN 0.0 ELSE x / {n} END)"

    return f"list_concat(list_concat({by_max(col)}, {by_max(row)}), list_concat({by_norm(symx)}, {by_norm(symy)}))"
