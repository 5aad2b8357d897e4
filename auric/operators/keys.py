"""Search for the columns that identify a row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auric.session import discard, store

#: The share of rows that may still conflict on a key.
TOLERATED = 0.05


def _value(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """128 bits that stand for the values of ``columns``, nulls equal and zeros equal."""
    types = dict(df.dtypes)
    values = [F.col(f"`{c}`") + F.lit(0.0) if types[c] in ("double", "float") else F.col(f"`{c}`") for c in columns]
    marked = [v for c in values for v in (c.isNull(), c)]
    return F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit("second"), *marked).alias("b"))


def find_keys(rows: DataFrame, tolerated: float = TOLERATED) -> list[tuple[tuple[str, ...], int, int]]:
    """The smallest sets of columns on which at most a share ``tolerated`` of the distinct rows conflict.

    Each comes with the number of distinct rows and of those that share their values with another row.
    Sets are tried by size, all of a size in one job, and none that holds a smaller key.  Only counts
    reach the driver; rows of equal values are counted together before they are shuffled.
    """
    names = rows.columns
    distinct = store(rows.distinct(), "distinct")
    total = distinct.count()
    keys: list[tuple[tuple[str, ...], int, int]] = []
    for size in range(1, len(names) + 1) if total else ():
        sets = [s for s in combinations(names, size) if not any(set(k) <= set(s) for k, _, _ in keys)]
        if not sets:
            break
        held = distinct.select(F.posexplode(F.array(*[_value(distinct, s) for s in sets])).alias("set", "value"))
        conflicts = held.groupBy("set", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("set").agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n"))
        keys += [(sets[i], total, n) for i, n in sorted(map(tuple, conflicts.collect())) if n <= tolerated * total]
    discard(distinct)
    return keys
