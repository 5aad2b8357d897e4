"""What was known at a moment: totals over the events that came before it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EVENT, _DAY = "__event", "__day"


def totals_before(moments: DataFrame, events: DataFrame, key: str, at: str, sums: Mapping[str, Column],
                  latest: str | None = None) -> DataFrame:
    """``moments`` with totals over the ``events`` of their ``key`` strictly before their time ``at``.

    ``sums`` maps new columns to values of ``events`` that are added up (0 if nothing came before).
    ``latest`` names a new column for the time of the last event before (null if none).

    Time runs in two steps, days and moments within a day, so the events of one very busy key are
    spread over as many tasks as there are days and only one row a day is put in line for the key.
    """
    marks = [*sums, *([latest] if latest else [])]
    values = [v.cast("long").alias(c) for c, v in sums.items()] + ([F.col(at).alias(latest)] if latest else [])
    happened = events.select(key, at, F.lit(True).alias(_EVENT), *values)
    both = moments.withColumn(_EVENT, F.lit(False)).unionByName(happened, allowMissingColumns=True).withColumn(
        _DAY, F.to_date(at))
    # At equal times moments come first, so that only earlier events count.
    today = Window.partitionBy(key, _DAY).orderBy(at, _EVENT).rowsBetween(Window.unboundedPreceding, 0)
    past = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)

    def total(column: str) -> Column:
        return F.max(column) if column == latest else F.sum(column)

    seen = both.select(*moments.columns, _EVENT, _DAY, *[total(c).over(today).alias(c) for c in marks]).where(~F.col(_EVENT))
    days = both.groupBy(key, _DAY).agg(*[total(c).alias(c) for c in marks]).select(
        key, _DAY, *[total(c).over(past).alias(f"__{c}") for c in marks])
    return seen.join(days, [key, _DAY]).select(*moments.columns, *[
        (F.coalesce(F.col(c), F.col(f"__{c}")) if c == latest else
         F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"__{c}"), F.lit(0))).alias(c) for c in marks])
