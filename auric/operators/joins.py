"""Join helpers.

Spark picks the join algorithm: a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger is shuffled (sort-merge
or shuffled hash), and adaptive execution re-plans from runtime sizes and splits skewed
partitions.  These helpers only state the join semantics.  ``broadcast`` hints are reserved
for inputs with a fixed size bound (a lookup table that does not grow with the data).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in the map of keys that ``rows_with_keys`` sends to the scan (16 MB at most).
MAP_WORDS = 1 << 20


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def left_enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                columns: Sequence[str] | None = None, null_safe: bool = True,
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join adding ``right``'s columns; unmatched left rows keep nulls.

    Keys compare null-safely by default (a null key matches a null key, as a dataframe merge
    does).  The result has the left columns in order, then the right non-key columns; a
    shared non-key name gets the suffixes.
    """
    ks = _keys(on)
    rcols = [c for c in (columns if columns is not None else right.columns) if c not in ks]
    shared = set(rcols) & (set(left.columns) - set(ks))
    lname = {c: (c + suffixes[0] if c in shared else c) for c in left.columns}
    rname = {c: (c + suffixes[1] if c in shared else c) for c in rcols}
    r = right.select(*[F.col(k).alias(f"__rk_{i}") for i, k in enumerate(ks)],
                     *[F.col(c).alias(f"__rv_{c}") for c in rcols])
    cond = None
    for i, k in enumerate(ks):
        eq = left[k].eqNullSafe(r[f"__rk_{i}"]) if null_safe else (left[k] == r[f"__rk_{i}"])
        cond = eq if cond is None else cond & eq
    joined = left.join(r, cond, "left")
    return joined.select(*[left[c].alias(lname[c]) for c in left.columns],
                         *[F.col(f"__rv_{c}").alias(rname[c]) for c in rcols])


def star_join(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner join of a fact to a dimension on one key; null keys do not match."""
    return fact.join(dim, on=on, how="inner")


def preaggregated_join(left: DataFrame, child: DataFrame, on: str | Sequence[str], *aggs) -> DataFrame:
    """Reduce ``child`` to one row per key, then left-join it, so it cannot multiply rows."""
    ks = _keys(on)
    reduced = child.where(reduce(Column.__and__, [F.col(k).isNotNull() for k in ks])).groupBy(*ks).agg(*aggs)
    return left_enrich(left, reduced, ks)


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def rows_with_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str], hashed: Sequence[str] | None = None) -> DataFrame:
    """The rows whose columns ``on`` equal some row of ``keys``, null equal to null.

    Meant for few keys and many rows.  A bit map of the keys' hashes goes to the scan, at most
    ``MAP_WORDS`` words of 64 bits whatever the number of keys, so that most other rows are never
    shuffled.  ``hashed`` names the columns to hash, if not all of ``on`` (floating-point zeros that
    are equal may have different hashes).
    """
    key = F.xxhash64(*(hashed or on))
    word, bit = F.pmod(key, F.lit(MAP_WORDS)), F.shiftrightunsigned(key, 58).cast("int")
    marks = keys.groupBy(word.alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits"))
    likely = rows.join(F.broadcast(marks), word == marks["__word"]).where(F.getbit("__bits", bit) == 1).select(*rows.columns)
    wanted = keys.select(*on)
    return likely.join(wanted, _same(likely, wanted, on), "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows whose columns ``on`` equal no row of ``keys``, null equal to null."""
    wanted = keys.select(*on)
    return rows.join(wanted, _same(rows, wanted, on), "left_anti")


def salted_lookup(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str],
                  salt_from: Sequence[str], buckets: int = 16) -> DataFrame:
    """Left join of a large, skewed table to a lookup with one row per ``key``.

    Every lookup row is replicated ``buckets`` times, once per salt value, and each left row
    takes the salt ``hash(salt_from) mod buckets``; the join is on (key, salt).  A key that
    holds a large share of the left rows is therefore spread over ``buckets`` shuffle
    partitions instead of one, whatever the session's adaptive settings.  The lookup grows
    ``buckets`` times, which is cheap for a dimension; a small one is still broadcast by
    Spark's size check.  The salt is a deterministic hash, so results never depend on
    retries or partitioning.
    """
    salt = "__salt"
    salted_left = left.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)))
    replicated = right.select(key, *columns).withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))) \
        .withColumn(salt, F.col(salt).cast("long"))
    return salted_left.join(replicated, [key, salt], "left").drop(salt)
