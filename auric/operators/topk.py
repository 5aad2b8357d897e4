"""Top-k, overall and per group.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no full sort or shuffle of the input happens.
``top_k_per_group`` is a ranked window; Spark inserts ``WindowGroupLimit`` before the
shuffle so each task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_desc_then_key(measure: str, tie_keys: Sequence[str]) -> list[Column]:
    """Highest measure first (nulls last), ties by key ascending (nulls last)."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in tie_keys]]


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*order_desc_then_key(measure, tie_keys)).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int,
                    tie_keys: Sequence[str], rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order_desc_then_key(measure, tie_keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
