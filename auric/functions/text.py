"""Text helpers.

Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces would survive.
The silver layer strips the characters Python's ``str.strip()`` treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of text values: U+0009..U+000D, U+001C..U+0020, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (the full set above); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def sql_strip(expr: str) -> str:
    """The same trim as a SQL fragment, for the DuckDB statements tests compare with."""
    chars = "".join(f"chr({c})" if i == 0 else f" || chr({c})" for i, c in enumerate(WHITESPACE_CODE_POINTS))
    return f"trim({expr}, {chars})"
