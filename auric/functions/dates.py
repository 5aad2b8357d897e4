"""Tolerant date parsing for the silver layer.

A value is a timestamp when, outer white space ignored, it reads ``YYYY-MM-DD`` optionally
followed by a space or ``T`` and ``HH:MM[:SS[.fraction]]`` and names a real calendar time.
Everything else (day-first forms, compact digits, impossible days, year 0000, words) becomes
null.  Each value is judged alone, so the result never depends on row order, and the result
is ``timestamp_ntz``: the wall clock is kept whatever the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auric.functions.text import strip_ws

# Accepted shape of a timestamp text (after trimming).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

#: The parts that a declared form can name.
FIELDS = r"yyyy|MM|dd|HH|mm|ss|S+"


def is_valid_timestamp_text(col: Column | str) -> Column:
    """True when the text parses under the silver rule (false for null)."""
    return parse_timestamp(col).isNotNull()


def parse_timestamp(col: Column | str) -> Column:
    """Parse one text column to ``timestamp_ntz`` under the strict silver rule."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_ws(c)
    shaped = s.rlike(TIMESTAMP_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    # try_cast checks the calendar (2023-02-30 -> null) without raising under ANSI mode.
    return F.when(shaped, s.try_cast(T.TimestampNTZType()))


def parse_declared(col: Column | str, pattern: str) -> Column:
    """Parse text or whole numbers of one declared form to ``timestamp_ntz``; other values become null.

    ``pattern`` is made of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss``, a run of ``S`` for the
    fraction and other characters, which stand for themselves: ``dd/MM/yyyy HH:mm``, ``yyyyMMdd``.
    The session's time zone plays no part.
    """
    c = F.col(col) if isinstance(col, str) else col
    fields = re.findall(FIELDS, pattern)
    shape = re.sub(FIELDS, lambda m: f"([0-9]{{{len(m[0])}}})", re.sub(r"([^\w\s])", r"\\\1", pattern))
    if sorted(f[0] for f in fields) != sorted({f[0] for f in fields} | set("yMd")):
        raise ValueError(f"{pattern!r} has to name year, month and day, and each part once")
    part = {f[0]: f"${n}" for n, f in enumerate(fields, 1)}
    iso = (f"{part['y']}-{part['M']}-{part['d']} {part.get('H', '00')}:{part.get('m', '00')}:{part.get('s', '00')}"
           f".{part.get('S', '0')}")
    text = strip_ws(c.cast("string"))
    return F.when(text.rlike(f"^{shape}\\z"), parse_timestamp(F.regexp_replace(text, f"^{shape}\\z", iso)))


def sql_parse_timestamp(expr: str) -> str:
    """The same rule as a DuckDB SQL expression, for the SQL statements tests compare with."""
    from auric.functions.text import sql_strip

    t = sql_strip(expr)
    return (f"CASE WHEN regexp_full_match({t}, '{TIMESTAMP_PATTERN}') AND substr({t}, 1, 4) <> '0000' "
            f"THEN try_cast({t} AS TIMESTAMP) END")
