"""Repeatable Bernoulli sampling.

Each row is kept when a seeded 64-bit hash of its key falls below ``fraction`` of the hash
range.  The decision depends only on the key and the seed, never on partitioning or row
order, so the same seed gives the same sample on any cluster, and every stratum is sampled
independently at the same rate (no per-stratum fractions to compute first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000_000


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_BUCKETS))
    return df.where(h < F.lit(int(round(fraction * _BUCKETS))))
