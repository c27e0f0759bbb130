"""Byte-level helpers: unsigned bytes to pixel arrays and back, big-endian ints.

All of them are built-in Spark functions, so no image passes through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unsigned_bytes(content: Column) -> Column:
    """Each byte of a binary value as an unsigned int 0..255; null stays null."""
    # Latin-1 has one character for each byte, whose code is the byte.
    numbers = F.transform(F.split(F.decode(content, "ISO-8859-1"), ""), F.ascii)
    return F.when(F.length(content) == 0, F.array().cast("array<int>")).otherwise(numbers)


def big_endian_u32(content: Column, offset: int) -> Column:
    """Unsigned big-endian 32-bit integer at 0-based ``offset``; null if not present."""
    return F.when(
        F.length(content) >= offset + 4,
        F.conv(F.hex(F.substr(content, F.lit(offset + 1), F.lit(4))), 16, 10).cast("long"),
    )


def low_bytes(pixels: Column) -> Column:
    """Pixels as raw bytes, one low byte per pixel, in order."""
    hexed = F.transform(pixels, lambda p: F.lpad(F.hex(p.cast("int").bitwiseAND(255)), 2, "0"))
    return F.unhex(F.array_join(hexed, ""))
