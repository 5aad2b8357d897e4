"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments.  Codes within distance ``4 r + 3`` of a query agree with
it in at least one segment up to ``r`` flipped bits.  So a query looks up its segments with 0, 1,
2, ... flips, verifies the distance of every code found, and stops as soon as its k-th distance is
covered by the flips tried so far: the result is then exact.

Codes are indexed in blocks of bounded size.  Every block answers every group of queries with at
most k neighbours per query, and the best k of all blocks are kept, so no pair of codes is ever
written out.  Of equal codes only the k + 1 smallest ids can be among the answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES, BLOCK_QUERIES = 1 << 16, 1024


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)


class CodeIndex:
    """Segment tables over one block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        parts = [(codes >> np.uint64(SEGMENT_BITS * s)).astype(np.int64) & 0xFFFF for s in range(SEGMENTS)]
        self.order = [p.argsort(kind="stable") for p in parts]
        self.starts = [np.searchsorted(p[o], np.arange((1 << SEGMENT_BITS) + 1)) for p, o in zip(parts, self.order)]

    def nearest(self, own: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` codes nearest to ``code`` but for the id ``own``."""
        seen, best, far = np.zeros(len(self.codes), dtype=bool), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for radius in range(SEGMENT_BITS + 1):
            found = []
            for s in range(SEGMENTS):
                values = (int(code) >> SEGMENT_BITS * s & 0xFFFF) ^ _flips(radius)
                low, high = self.starts[s][values], self.starts[s][values + 1]
                found += [self.order[s][a:b] for a, b in zip(low[high > low], high[high > low])]
            at = np.unique(np.concatenate(found)) if found else best
            at = at[~seen[at]]
            seen[at] = True
            at = np.concatenate([best, at[self.ids[at] != own]])
            far = np.bitwise_count(self.codes[at] ^ code).astype(np.int64)
            order = np.lexsort((self.ids[at], far))[:k]
            best, far = at[order], far[order]
            if len(best) == k and far[-1] < SEGMENTS * (radius + 1):
                break
        return self.ids[best], far


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    block, index = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            def column(name, row=row, batch=batch):
                return batch.column(name)[row].values.to_numpy()
            if batch.column("block")[row].as_py() != block:
                block = batch.column("block")[row].as_py()
                index = CodeIndex(column("ids"), column("codes").view(np.uint64))
            for own, code in zip(column("queries"), column("query_codes").view(np.uint64)):
                ids, far = index.nearest(own, code, k)
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(ids), own), "neighbour_id": ids, "distance": far})


def sign_code(vector: Column) -> Column:
    """The signs of up to 64 numbers as one integer; null for a null, longer or incomplete vector."""
    bits = F.transform(vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).when(
        x <= 0, F.lit(0).cast("long")))
    return F.when(F.size(vector) <= 64, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the ``k`` codes nearest to each query.

    Both tables hold (id, code).  Ties go to the smaller id; a query's own id is no neighbour of
    it.  Rows without an id or a code take no part, repeated rows count once, and a query gets
    fewer than ``k`` neighbours only if there are no more.
    """
    equal = Window.partitionBy("code").orderBy("id")
    kept = codes.select("id", "code").dropna().distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1)
    blocks = max(1, -(-codes.count() // BLOCK_CODES))
    indexed = kept.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "code")).alias("held")).select(
        "block", F.col("held.id").alias("ids"), F.col("held.code").alias("codes"))
    asked = queries.select("id", "code").dropna().distinct()
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    grouped = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("id", "code")).alias("asked")).select(
        F.col("asked.id").alias("queries"), F.col("asked.code").alias("query_codes"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = grouped.join(indexed, "block").mapInArrow(
        lambda batches: _search(batches, k), "query_id long, neighbour_id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")


def nearest_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth vector among all ``embeddings``."""
    codes = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"))
