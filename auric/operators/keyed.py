"""Keyed deduplication and merges by file order.

``first_by_key`` keeps, for each key, the whole row that comes first in the order column
(``last_by_key`` the last one).  It is a ``row_number`` over a window partitioned by the key;
Spark plans it with ``WindowGroupLimit`` on both sides of the shuffle, so each map task sends
at most one row per key and a hot key cannot flood one reducer.

``merge_first`` and ``merge_last`` are the incremental forms: they fold a batch of new rows
into a stored keyed table.  ``merge_first`` inserts only keys not yet present (a dimension
that keeps its first row); ``merge_last`` replaces a stored row with a later one (current
state).  Both are idempotent: merging the same batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auric.sources.tables import ROW_SEQ

_RN = "__rn"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _pick(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*[F.col(k) for k in _keys(keys)]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = ROW_SEQ) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending)."""
    order = [F.col(c).asc() for c in _keys(order_by)]
    return _pick(df, keys, order)


def last_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str] = ROW_SEQ) -> DataFrame:
    """One row per key: the last by ``order_by``."""
    order = [F.col(c).desc() for c in _keys(order_by)]
    return _pick(df, keys, order)


def merge_first(stored: DataFrame, batch: DataFrame, keys: str | Sequence[str],
                order_by: str = ROW_SEQ) -> DataFrame:
    """Insert the first row of each key of ``batch`` that ``stored`` lacks; keep the rest."""
    ks = _keys(keys)
    fresh = first_by_key(batch, ks, order_by).join(stored.select(*ks), on=ks, how="left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def merge_last(stored: DataFrame, batch: DataFrame, keys: str | Sequence[str],
               order_by: str | Sequence[str] = ROW_SEQ) -> DataFrame:
    """Upsert: the latest row per key over stored and batch rows wins.

    Both inputs carry the order column, so a replayed batch (rows equal to stored ones) or an
    older batch cannot overwrite a newer stored row.
    """
    both = stored.unionByName(batch.select(*stored.columns))
    return last_by_key(both, keys, order_by)
