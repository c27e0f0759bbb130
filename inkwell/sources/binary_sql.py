"""Reference SQL (DuckDB) expressions for reading bytes out of a hex string.

``hx`` is ``hex(content)``; offsets are 0-based byte positions.
"""

from __future__ import annotations


def u8(hx: str, offset: str) -> str:
    return f"CAST(('0x' || substr({hx}, 2 * ({offset}) + 1, 2)) AS BIGINT)"


def be32(hx: str, offset: int) -> str:
    return f"CAST(('0x' || substr({hx}, {2 * offset + 1}, 8)) AS BIGINT)"


def le16(hx: str, offset: int) -> str:
    return f"({u8(hx, str(offset))} + 256 * {u8(hx, str(offset + 1))})"


def le32(hx: str, offset: int) -> str:
    return (f"({u8(hx, str(offset))} + 256 * {u8(hx, str(offset + 1))} + 65536 * {u8(hx, str(offset + 2))}"
            f" + 16777216 * {u8(hx, str(offset + 3))})")


def le32_signed(hx: str, offset: int) -> str:
    v = le32(hx, offset)
    return f"(CASE WHEN {v} >= 2147483648 THEN {v} - 4294967296 ELSE {v} END)"


def unsigned_bytes(content: str) -> str:
    """All bytes of a blob as a list of ints."""
    return (f"list_transform(range(0, octet_length({content})), "
            f"lambda i: CAST(('0x' || substr(hex({content}), 2 * i + 1, 2)) AS INTEGER))")


def file_name(path: str) -> str:
    return f"regexp_extract({path}, '[^/]*$')"
