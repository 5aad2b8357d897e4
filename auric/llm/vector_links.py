"""Near-duplicate vectors, found through navigable small-world graphs.

Exact copies of a vector are counted once.  The rest is dealt to shards of bounded size within
their label, and every shard gets a hierarchical small-world graph: each vector is linked to
near and varied neighbours, upper layers hold ever fewer vectors, and a search walks from the
top layer to the neighbours of a query.  Every vector of a label queries every shard of it.

A search is widened while all it found is near enough to link, so dense groups come out whole.
An audit compares some queries of each shard with a full scan; as long as one link is missing,
the beam is doubled and all queries are repeated.  Similarities are verified in double precision.

A shard reports how many vectors each query is linked to, and a spanning set of the links, not
all pairs of a group; connected components of those links name the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.graph import linked_components
from auric.session import store

SIMILARITY = 0.98
SHARD = 8192
LINKS, BEAM, AUDITED = 12, 32, 64


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels = (-np.log(1 - np.random.default_rng(0).random(len(vectors))) / np.log(LINKS)).astype(int)
        self.layers: list[dict[int, list[int]]] = [{} for _ in range(max(levels, default=0) + 1)]
        self.top = int(levels.argmax()) if len(levels) else -1
        for node in [self.top, *(i for i in range(len(vectors)) if i != self.top)] if len(levels) else []:
            self._insert(node, int(levels[node]))

    def _walk(self, query: np.ndarray, start: list[int], beam: int, layer: dict[int, list[int]]) -> list[tuple[float, int]]:
        """The ``beam`` most similar nodes that can be reached from ``start``, best first."""
        seen = set(start)
        best = [(float(self.vectors[i] @ query), i) for i in start]
        ahead = sorted((-s, i) for s, i in best)
        best.sort()
        while ahead:
            similarity, node = heappop(ahead)
            if len(best) >= beam and -similarity < best[0][0]:
                break
            fresh = [i for i in layer[node] if i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, i in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heappush(best, (s, i))
                elif s > best[0][0]:
                    heapreplace(best, (s, i))
                else:
                    continue
                heappush(ahead, (-s, i))
        return sorted(best, reverse=True)

    def _varied(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """The best neighbours that are no nearer to a better one than to the node, then others."""
        kept, rest = [], []
        for s, i in found:
            if len(kept) == most:
                break
            near = kept and float((self.vectors[kept] @ self.vectors[i]).max()) > s
            (rest if near else kept).append(i)
        return kept + rest[:most - len(kept)]

    def _insert(self, node: int, level: int) -> None:
        start = [self.top]
        for depth in range(len(self.layers) - 1, -1, -1):
            layer = self.layers[depth]
            if node != self.top:
                found = self._walk(self.vectors[node], start, BEAM if depth <= level else 1, layer)
                start = [i for _, i in found]
            if depth <= level:
                layer[node] = [] if node == self.top else self._varied(found, LINKS)
                for other in layer[node]:
                    layer[other].append(node)
                    if len(layer[other]) > 3 * LINKS:
                        near = self.vectors[layer[other]] @ self.vectors[other]
                        layer[other] = self._varied(sorted(zip(near.tolist(), layer[other]), reverse=True), 2 * LINKS)

    def near(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Nodes at least ``SIMILARITY`` from ``query``; the beam grows while all it holds are."""
        start = [self.top]
        for layer in self.layers[:0:-1]:
            start = [self._walk(query, start, 1, layer)[0][1]]
        while True:
            found = self._walk(query, start, beam, self.layers[0])
            if len(found) < beam or found[-1][0] < SIMILARITY:
                break
            start, beam = [i for _, i in found], 4 * beam
        return np.array(sorted(i for s, i in found if s >= SIMILARITY), dtype=np.int64)


def audited_links(graph: SmallWorld, queries: np.ndarray) -> list[np.ndarray]:
    """For each query the nodes near it, by the narrowest beam that passes the audit."""
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    beam = BEAM
    while beam < len(graph.vectors):
        if all(len(graph.near(queries[i], beam)) == np.count_nonzero(graph.vectors @ queries[i] >= SIMILARITY) for i in sample):
            return [graph.near(q, beam) for q in queries]
        beam *= 2
    return [np.flatnonzero(graph.vectors @ q >= SIMILARITY) for q in queries]


def _spanning(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``links`` that connect something the earlier ones do not."""
    parent: dict[int, int] = {}

    def root(x):
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[above]
        return x

    kept = []
    for a, b in links:
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            kept.append((a, b))
    return kept


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, graph = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            shard, asked = (batch.column(c)[row].values for c in ("shard", "asked"))
            ids, copies = shard.field("id").to_numpy(), shard.field("copies").to_numpy()
            if held is None or not np.array_equal(held, ids):
                held, graph = ids, SmallWorld(_unit(shard.field("vector")))
            own = asked.field("id").to_numpy()
            found = audited_links(graph, _unit(asked.field("vector")))
            counts = [int(copies[f].sum() - copies[f[ids[f] == i]].sum()) for i, f in zip(own, found)]
            links = np.array(_spanning((int(i), int(j)) for i, f in zip(own, found) for j in ids[f] if i != j),
                             dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": own, "b": pa.nulls(len(own), pa.int64()), "n": pa.array(counts, pa.int64())})
            yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1], "n": np.zeros(len(links), dtype=np.int64)})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows of equal label with a cosine similarity of at least 0.98 are linked.  A vector that is
    null, empty, zero or has a component that is null or not finite links with nothing, nor does
    a row without a label or an id, or a vector of another length.  Such a row is its own
    component.  Repeated rows count as vectors of their own.  Other columns are ignored.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.when(usable, F.struct("label", value.alias("vector"))).alias("key"))
    distinct = store(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    kind = [F.col("key.label").alias("label"), F.size("key.vector").alias("length")]
    sizes = distinct.groupBy(*kind).agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    dealt = distinct.select(*kind, "id", "copies", F.col("key.vector").alias("vector")).join(sizes, ["label", "length"]).withColumn(
        "at", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    shards = dealt.groupBy("label", "length", "shards", "at").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("shard"))
    queries = shards.select("label", "length", F.col("shard").alias("asked"), F.explode(
        F.sequence(F.lit(0), F.col("shards") - 1)).alias("at"))
    found = store(queries.join(shards, ["label", "length", "at"]).select("shard", "asked").mapInArrow(
        _query_shards, "a long, b long, n long"), "links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("of")).agg(F.sum("n").alias("linked"))
    components = linked_components(found.where("b IS NOT NULL"))
    named = distinct.join(counts, distinct["id"] == counts["of"]).join(
        components, distinct["id"] == components["vertex"], "left").select(
        F.col("key").alias("known"), (F.col("linked") + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("first"))
    return rows.join(named, rows["key"] == named["known"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
