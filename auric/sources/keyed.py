"""Keyed tables that are changed part by part.

Rows are dealt into parts by the hash of their key, one folder each (``_part=<n>``).  ``replace_keys``
puts new rows in the place of all stored rows with the same keys: only the parts that hold those keys
are read and written, so the work follows the change and not the table.

New parts are written beside the table (``<path>.change``) and then renamed into place.  A run that
stops before the writing is done leaves the table as it was; one that stops between the renames is
finished by the next reader or change (``finish_change``).  Replaced parts are kept in
``<path>.replaced``, except those that the same run has written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.joins import rows_with_keys, rows_without_keys
from auric.session import discard, store
from auric.sources.tables import PART, filesystem, rename

#: Parts of a table; set it so that a part is a few GB.  It can't change once a table is written.
PARTS = 32

# Parts written by this process; these may be removed once they are replaced.
_WRITTEN: set[str] = set()


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def finish_change(spark: SparkSession, path: str) -> bool:
    """Move the parts of a completely written change into place; return whether the table exists."""
    fs, table, jvm = filesystem(spark, path)
    to = jvm.org.apache.hadoop.fs.Path
    if fs.exists(to(f"{path}.change/_SUCCESS")):
        fs.mkdirs(table)
        for part in fs.globStatus(to(f"{path}.change/{PART}=*")):
            name = part.getPath().getName()
            place = f"{path}/{name}"
            if fs.exists(to(place)):
                aside = f"{path}.replaced/{name}-{uuid.uuid4().hex}"
                fs.mkdirs(to(f"{path}.replaced"))
                rename(fs, to(place), to(aside))
                if place in _WRITTEN:
                    fs.delete(to(aside), True)
            rename(fs, part.getPath(), to(place))
            _WRITTEN.add(place)
    return fs.exists(table)


def stored_keys(spark: SparkSession, path: str, keys: DataFrame, parts: int = PARTS) -> DataFrame:
    """The stored rows whose key is among the rows of ``keys``, read from their parts only."""
    columns = keys.columns
    touched = [r[0] for r in keys.select(_part(columns, parts)).distinct().collect()]
    rows = spark.read.parquet(path).where(F.col(PART).isin(touched)).drop(PART)
    return rows_with_keys(rows, keys, columns)


def replace_keys(rows: DataFrame, path: str, keys: str | Sequence[str], parts: int = PARTS) -> None:
    """Store ``rows`` at ``path`` in place of the rows with their keys (null is a key like any other)."""
    spark = rows.sparkSession
    columns = [keys] if isinstance(keys, str) else list(keys)
    exists = finish_change(spark, path)
    dealt = rows.withColumn(PART, _part(columns, parts))
    new = None
    if exists:
        new = store(dealt, "change")
        touched = [r[0] for r in new.select(PART).distinct().collect()]
        old = spark.read.parquet(path).where(F.col(PART).isin(touched))
        dealt = rows_without_keys(old, new.select(*columns), columns).unionByName(new)
    else:
        # A part without rows keeps the columns of a table that has none yet.
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/{PART}=-1")
    dealt.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(f"{path}.change")
    finish_change(spark, path)
    if new is not None:
        discard(new)
