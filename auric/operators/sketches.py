"""Approximate aggregates whose memory per group is bounded, for very large tables.

* ``approx_distinct``: a Theta sketch per group (``theta_sketch_agg``).  Below the sketch's
  nominal entries it holds every hash, so small groups are counted exactly; above it the
  relative standard error is about ``1/sqrt(2**lg_k)``.  Sketches merge map-side, so only one
  bounded sketch per group and task crosses the shuffle.
* ``approx_quantiles``: Spark's ``percentile_approx`` (a mergeable quantile summary) returns
  values from the data within ``1/accuracy`` of the requested rank.
* ``heavy_hitters``: Misra-Gries summaries.  Each task keeps at most ``capacity`` counters;
  summaries are merged by key with a grouped sum.  Counts are never over-estimated and
  under-estimated by at most ``rows / capacity``, so the shuffle carries at most ``capacity``
  rows per task however many distinct keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, lg_k: int = 14,
                    alias: str = "approx_distinct") -> DataFrame:
    return df.groupBy(*group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_k)).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str, probabilities: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    names = list(probabilities)
    agg = df.where(F.col(col).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(col, [probabilities[n] for n in names], accuracy).alias("__q"))
    return agg.select(*group, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch["key"]
            rows += len(keys)
            counts = counts.add(keys.value_counts(dropna=True), fill_value=0)
            if len(counts) > 2 * capacity:
                counts = counts.sort_values(ascending=False, kind="stable")
                cut = counts.iloc[capacity]
                counts = counts.iloc[:capacity] - cut
                counts = counts[counts > 0]
        if len(counts) > capacity:
            counts = counts.sort_values(ascending=False, kind="stable")
            cut = counts.iloc[capacity]
            counts = counts.iloc[:capacity] - cut
            counts = counts[counts > 0]
        out = pd.DataFrame({"key": counts.index.astype(object), "n": counts.values.astype("int64"),
                            "rows": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "n": [0], "rows": [rows]})], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, col: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Keys whose estimated share of rows is at least ``min_share``: (key, approx_share).

    With ``capacity`` counters per task the share is under-estimated by at most
    ``1 / capacity``; pass a ``min_share`` below the share that must be reported by that
    margin.
    """
    summaries = df.select(F.col(col).cast("string").alias("key")).mapInPandas(
        _misra_gries(capacity), "key string, n long, rows long")
    merged = summaries.groupBy("key").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    total = merged.agg(F.sum("rows")).scalar()
    share: Column = F.col("n") / total
    return merged.where(F.col("key").isNotNull()).select(
        F.col("key").alias(col), share.alias("approx_share")).where(F.col("approx_share") >= min_share)
