"""Whitening of embeddings from exact, bit-sliced cross-products.

Vectors are put on a grid of whole numbers, ``floor(scale * value) + shift``.  The covariance is
taken over the distinct grid vectors, so copies don't weigh more than once, and stays exact until
the eigenvectors are computed:

* within a task, the numbers of a dimension, less their smallest, are cut into bit planes; a plane
  packs one bit of 64 rows into a word.  The cross-product of two dimensions is the sum, over pairs
  of their planes, of the rows where both bits are set (AND and popcount), weighted by both places;
* a constant dimension of ones beside the others gives the number of rows and the sums too;
* tasks add up as decimals, and ``n * products - sums * sums`` is centred in whole numbers.

Only one number per pair of dimensions reaches the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Values count as at most this far from zero, which keeps every product within 38 digits.
FARTHEST = float(1 << 34)
#: Rows whose bit planes are held at once.
SLICE = 8192
COLUMNS = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double",
           "explained": "double", "identity_error": "double"}


def on_grid(vector: Column) -> Column:
    """The grid vector of an array of numbers; null if it is null or holds null or non-finite values."""
    whole = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    bounded = F.transform(vector.cast("array<double>"),
                          lambda c: F.greatest(F.least(c, F.lit(FARTHEST)), F.lit(-FARTHEST)))
    return F.when(~whole, F.transform(bounded, lambda c: F.floor(c * SCALE) + SHIFT))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, as Python integers."""
    low = rows.min(axis=0)
    lifted = (rows - low).astype(np.uint64)
    depth = [max(1, int(top).bit_length()) for top in lifted.max(axis=0)]
    padded = np.zeros((-(-len(rows) // 64) * 64, len(depth)), np.uint64)
    padded[:len(rows)] = lifted
    bits = np.concatenate([(padded[:, i:i + 1] >> np.arange(d, dtype=np.uint64)) & np.uint64(1)
                           for i, d in enumerate(depth)], axis=1).astype(np.uint8)
    planes = np.ascontiguousarray(np.packbits(bits, axis=0).T).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        both[i, i:] = both[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    # Two places and the count of rows fit into 63 bits for all but very wide values.
    kind = np.int64 if 2 * max(depth) + len(rows).bit_length() < 63 else object
    place = np.concatenate([[1 << b for b in range(d)] for d in depth]).astype(kind)
    starts = np.cumsum([0, *depth[:-1]])
    products = np.add.reduceat(np.add.reduceat(both.astype(kind) * place * place[:, None], starts, axis=0), starts, axis=1)
    sums, low = lifted.astype(object).sum(axis=0), low.astype(object)
    return (products.astype(object) + np.outer(sums, low) + np.outer(low, sums) + len(rows) * np.outer(low, low))


def _task_products(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((dims + 1, dims + 1), dtype=object)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            rows = _matrix(batch.column(0).slice(at, SLICE), dims)
            total += cross_products(np.insert(rows, 0, 1, axis=1))
    i, j = np.triu_indices(dims + 1)
    if total[0, 0]:
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                               pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "product"])


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Grid vectors as rows; one that is shorter than ``dims`` goes on with zero values."""
    ends = np.asarray(vectors.offsets)
    length = np.diff(ends)
    values = np.asarray(vectors.values)[ends[0]:ends[-1]]
    rows = np.full((len(vectors), dims), SHIFT, dtype=np.int64)
    rows[np.arange(dims) < length[:, None]] = values
    return rows


@dataclass
class Whitening:
    """A fitted model; arrays of numbers per dimension, and one column per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each grid vector the squared length of ``n * vector - sums``, exactly."""
        off = np.abs(rows - (self.sums // self.n).astype(np.int64)).max(initial=0)
        if len(self.sums) * (self.n * (int(off) + 1)) ** 2 < 1 << 63 and self.n * (int(np.abs(rows).max(initial=0)) + 1) < 1 << 62:
            return ((self.n * rows - self.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        return ((self.n * rows.astype(object) - self.sums) ** 2).sum(axis=1).tolist()

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Each grid vector on the components, scaled to unit variance."""
        whole = self.sums // self.n
        centred = (rows - whole.astype(np.int64)) - ((self.sums - whole * self.n) / self.n).astype(float)
        return centred @ self.axes / self.spread


def fit_whitening(vectors: DataFrame, vector: str, dims: int, components: int = COMPONENTS) -> Whitening | None:
    """The principal components of the distinct grid vectors in column ``vector``; None if there are none."""
    held = vectors.select(F.col(vector).alias("x")).where("x is not null").distinct()
    products = held.mapInArrow(lambda batches: _task_products(batches, dims), "i int, j int, product decimal(38,0)")
    total = np.zeros((dims + 1, dims + 1), dtype=object)
    for i, j, product in products.groupBy("i", "j").agg(F.sum("product").alias("product")).toLocalIterator():
        total[i, j] = total[j, i] = int(product)
    n, sums = total[0, 0], total[0, 1:]
    if not n:
        return None
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    # A direction without variance can't be scaled to any.
    varied = values > max(values[0], 0) * dims * np.finfo(float).eps
    spread = np.where(varied, np.sqrt(np.abs(values)), np.nan)
    white = (axes / spread)[:, varied]
    error = np.abs(white.T @ covariance @ white - np.eye(white.shape[1])).max(initial=0.0)
    trace = np.trace(covariance)
    return Whitening(n, sums, axes, spread, np.where(varied, values, 0) / (trace or 1), float(error))


def whitened_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    Vectors that are null or hold null or non-finite values give no row.  Repeated rows return their
    rows each; ids may be null.  A vector shorter than the longest goes on with zeros, so an empty one
    is all zeros.  ``whitened`` is null and ``explained`` 0 for components without variance, as with a
    single distinct vector.  ``deviation`` is null beyond 38 digits.  ``identity_error`` follows from
    the exact covariance: how far the whitened one is from the identity, at worst.  No vectors give no
    rows.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), on_grid(F.col(vector)).alias("x")).where("x is not null")
    dims = rows.agg(F.max(F.size("x"))).first()[0]
    model = fit_whitening(rows, "x", dims, components) if dims else None
    if model is None:
        return rows.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()]).where("false")

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def place(x: pa.Array) -> pa.Array:
        grid = _matrix(x, dims)
        white = model.whiten(grid)
        return pa.StructArray.from_arrays(
            [pa.array([Decimal(d) if d < 10**38 else None for d in model.deviations(grid)], pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(np.arange(len(grid) + 1, dtype=np.int32) * white.shape[1],
                                      pa.array(white.ravel(), from_pandas=True))],
            ["deviation", "whitened"])

    placed = rows.select("vec_id", place("x").alias("own"))
    each = placed.select("vec_id", "own.deviation", F.posexplode("own.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def whiten_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every vector of ``embeddings`` on its first 16 components; deviations beyond 64 bits are null."""
    white = whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
