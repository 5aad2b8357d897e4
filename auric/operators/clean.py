"""The four generic silver cleaning rules, applied in this order by ``clean_table``:

1. ``normalize_columns``: names lose outer white space and are lower-cased; names that then
   collide are an error.
2. ``dedup_rows``: rows equal in every column (nulls equal) are kept once.  This happens
   before parsing and trimming, so a padded copy of a row survives beside its clean twin.
3. ``coerce_dates``: columns whose name contains ``date`` or ``timestamp`` are parsed to
   ``timestamp_ntz``; unreadable values become null.
4. ``trim_text``: every other string value loses leading and trailing white space.

The file-order column ``_row_seq`` is never compared; a deduplicated row keeps the smallest
one, the position of its first copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auric.functions.dates import parse_declared, parse_timestamp
from auric.functions.text import WHITESPACE, strip_ws
from auric.sources.tables import ROW_SEQ

DATE_KEYWORDS = ("date", "timestamp")
#: Forms that ``discover_formats`` tries.
CANDIDATE_FORMATS = ("yyyyMMdd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "dd/MM/yyyy HH:mm", "dd/MM/yyyy HH:mm:ss",
                     "MM/dd/yyyy HH:mm:ss", "dd.MM.yyyy HH:mm:ss", "dd/MM/yyyy HH:mm:ss.SSSSSS", "yyyyMMddHHmmss")


class ColumnCollisionError(ValueError):
    """Two column names become equal after normalizing."""


def q(name: str) -> F.Column:
    """A column by exact name; names may hold spaces and dots."""
    return F.col(f"`{name}`")


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ROW_SEQ]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names and lower-case them."""
    names = [c if c == ROW_SEQ else c.strip(WHITESPACE).lower() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollisionError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def dedup_rows(df: DataFrame, order_col: str | None = ROW_SEQ) -> DataFrame:
    """Keep one row of each group of rows equal in every data column (nulls equal).

    With an order column the survivor keeps the smallest order value, so "first" logic
    downstream sees the first copy.  Spark's grouping treats nulls as equal and compares
    doubles by value.  The aggregate is partial before the shuffle, so heavy repeats are
    collapsed map-side.
    """
    cols = data_columns(df)
    if order_col is None or order_col not in df.columns:
        return df.select(*[q(c) for c in cols]).dropDuplicates()
    return df.groupBy(*[q(c) for c in cols]).agg(F.min(order_col).alias(order_col))


def date_columns(df: DataFrame, keywords: Iterable[str] = DATE_KEYWORDS,
                 exclude: Iterable[str] = ()) -> list[str]:
    """Columns chosen for parsing: the lower-cased name contains one of the keywords."""
    excluded = set(exclude)
    return [
        c for c in data_columns(df)
        if c not in excluded and any(k in c.lower() for k in keywords)
    ]


def _from_epoch(nanoseconds: Column) -> Column:
    """The time so many nanoseconds after the start of 1970, cut to whole microseconds."""
    whole = F.call_function("div", nanoseconds - F.pmod(nanoseconds, F.lit(1000)), F.lit(1000))
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", whole, epoch)


def coerce_dates(df: DataFrame, keywords: Iterable[str] = DATE_KEYWORDS,
                 exclude: Iterable[str] = (), formats: Mapping[str, str] | None = None) -> DataFrame:
    """Parse date-named columns to ``timestamp_ntz`` (unreadable values become null).

    ``formats`` declares the form of some columns (see ``parse_declared``), text or whole numbers.
    Without one, text has to be in ISO form, whole numbers count nanoseconds since 1970, and
    timestamp columns pass through (as ``timestamp_ntz``).  Other columns are untouched.
    """
    declared = formats or {}
    chosen = set(date_columns(df, keywords, exclude))
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c not in chosen:
            out.append(q(c))
            continue
        t = types[c]
        if c in declared:
            out.append(parse_declared(q(c), declared[c]).alias(c))
        elif t == "string":
            out.append(parse_timestamp(q(c)).alias(c))
        elif t in ("timestamp", "timestamp_ntz", "date"):
            out.append(q(c).cast(T.TimestampNTZType()).alias(c))
        elif t in ("bigint", "int", "smallint", "tinyint"):
            out.append(_from_epoch(q(c)).alias(c))
        else:
            out.append(F.lit(None).cast(T.TimestampNTZType()).alias(c))
    return df.select(*out)


def trim_text(df: DataFrame, null_text: str | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Strip outer white space from every string column; nulls stay null.

    ``null_text`` replaces nulls in text columns with that text after trimming (for example
    ``"None"``, the text a pandas ``astype(str)`` would give); by default nulls are kept.
    """
    excluded = set(exclude)
    out = []
    for c, t in df.dtypes:
        if t == "string" and c not in excluded and c != ROW_SEQ:
            v = strip_ws(q(c))
            if null_text is not None:
                v = F.coalesce(v, F.lit(null_text))
            out.append(v.alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def discover_formats(df: DataFrame, candidates: Iterable[str] = CANDIDATE_FORMATS,
                     keywords: Iterable[str] = DATE_KEYWORDS) -> dict[str, str]:
    """The form to declare for each date-named column of text or whole numbers, from one pass over the rows.

    A column gets the form that most of its values fit, the first of ``candidates`` among equals, if
    more values fit it than would be read without a declared form.
    """
    chosen = [c for c in date_columns(df, keywords) if dict(df.dtypes)[c] in ("string", "bigint", "int")]
    tried = list(candidates)
    if not chosen:
        return {}
    counts = df.select(*[F.count(parse_declared(q(c), f)).alias(f"{i}_{n}") for i, c in enumerate(chosen) for n, f in enumerate(tried)],
                       *[F.count(parse_timestamp(q(c).cast("string"))).alias(f"{i}_plain") for i, c in enumerate(chosen)]).first()
    found = {c: max(range(len(tried)), key=lambda n: (counts[f"{i}_{n}"], -n)) for i, c in enumerate(chosen)}
    return {c: tried[n] for i, (c, n) in enumerate(found.items()) if counts[f"{i}_{n}"] > counts[f"{i}_plain"]}


def clean_values(df: DataFrame, keywords: Iterable[str] = DATE_KEYWORDS, exclude: Iterable[str] = (),
                 null_text: str | None = None, formats: Mapping[str, str] | None = None) -> DataFrame:
    """The last two silver rules, for rows that are distinct already: dates, then text."""
    return trim_text(coerce_dates(df, keywords, exclude, formats), null_text=null_text,
                     exclude=date_columns(df, keywords, exclude))


def clean_table(df: DataFrame, keywords: Iterable[str] = DATE_KEYWORDS, exclude: Iterable[str] = (),
                null_text: str | None = None, formats: Mapping[str, str] | None = None) -> DataFrame:
    """The silver rule: names, then duplicates, then dates (some in declared forms), then text."""
    return clean_values(dedup_rows(normalize_columns(df)), keywords, exclude, null_text, formats)
