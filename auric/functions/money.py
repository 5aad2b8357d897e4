"""Exact money arithmetic.

Double sums depend on the order rows arrive in, and engines round doubles differently.  Money
is therefore summed as a decimal, rounded half up where a result is rounded, and only then
returned as a double.  NaN is mapped to null first, since it would poison a double sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,8)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """The value as a decimal, NaN treated as null."""
    c = _c(col)
    return F.when(~F.isnan(c), c).cast(MONEY_TYPE)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum, nulls skipped, null when every value is null."""
    return F.sum(exact(col))


def round_money(col: Column | str, places: int = 2) -> Column:
    """Round a decimal half up and return a double."""
    return F.round(_c(col), places).cast("double")


def rounded_sum(col: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum rounded half up to ``places`` decimals, as a double."""
    return round_money(exact_sum(col), places)
