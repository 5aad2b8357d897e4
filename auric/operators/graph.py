"""Iterative graph algorithms as DataFrame loops.

The driver runs the loop and only reads a few numbers per iteration; vertices and edges stay
distributed.  Each iteration's result is written to shared storage, which cuts the lineage so
plans do not grow with the iteration count and a lost executor only loses work since the last
iteration.

``linked_components`` takes an edge list and alternates two steps until nothing changes: the
large star links every larger neighbour of a vertex to the smallest vertex around it, the
small star does the same for the smaller neighbours.  Both keep components intact, and the
edges end as one star per component after a number of rounds that grows with the logarithm
of the component, not with its diameter.  Every step is a grouped minimum with partial
aggregation and a join against one row per vertex, so a vertex with very many links is
reduced map-side and its join can be split.

``connected_components`` takes memberships (group, member): members sharing a group are
linked, so an order holding k products needs k rows, not k*(k-1)/2 pair edges.

``pagerank`` runs power iteration over an undirected edge list until the largest change of
any rank falls below ``tol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auric.session import discard, store


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(vertex, component) for every vertex with a link; component is its smallest vertex.

    Null ends and self-links are ignored, repeated links count once.  The loop ends when a
    round changes no edge, so the labels are always final.
    """
    u, v = F.col(a), F.col(b)
    edges = store(links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(),
                  "components")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(around, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(below.withColumnRenamed("m", "v")).distinct()
        previous, edges = edges, store(small, "components")
        after = _signature(edges)
        discard(previous)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("vertex")).distinct()
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component")))


def connected_components(memberships: DataFrame, group: str = "group", member: str = "member") -> DataFrame:
    """(member, component): component is the smallest member linked to it by any path."""
    held = memberships.select(F.col(group).alias("g"), F.col(member).alias("m")).where(
        F.col("g").isNotNull() & F.col("m").isNotNull())
    first = held.groupBy("g").agg(F.min("m").alias("first"))
    components = linked_components(held.join(first, "g").select("m", "first"), "m", "first")
    members = held.select("m").distinct()
    return members.join(components, members["m"] == components["vertex"], "left").select(
        F.col("m").alias(member), F.coalesce("component", "m").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 1000, check_every: int = 10) -> DataFrame:
    """(vertex, rank) for an undirected graph; ``edges`` holds each pair once as (a, b).

    The fixed point satisfies ``rank(v) = (1-d)/N + d (sum of rank(u)/deg(u) over neighbours
    u + D/N)`` with ``D`` the rank of vertices without edges.  Rank never leaves a connected
    component, so each component's total and ``D`` are known in closed form: every isolated
    vertex has rank ``c`` and every component holds ``c/(1-d)`` per vertex, where
    ``c = 1 / (N_linked/(1-d) + N_isolated)``.  Iteration starts from exactly those totals,
    which removes the slowest mode of plain power iteration (rank moving between components)
    and makes ``D`` a constant; only the shape inside each component is iterated.

    Vertices are numbered first, so that iterations move short numbers and not names.  The steps between
    two checks run as one job, in which the links are dealt out once; apart from that an iteration only
    shuffles sums of rank, one number a vertex and task.  Vertices without
    edges take no part.  Every ``check_every`` iterations the ranks are stored and their largest
    relative change is checked.  Ranks that have not settled after ``max_iterations`` are an error,
    never a result.
    """
    spark = vertices.sparkSession
    v = store(vertices.select("vertex").where(F.col("vertex").isNotNull()).distinct().withColumn(
        "id", F.monotonically_increasing_id()), "vertices")
    numbered = edges.where(F.col("a") != F.col("b")).join(v.select(F.col("vertex").alias("a"), F.col("id").alias("src")), "a").join(
        v.select(F.col("vertex").alias("b"), F.col("id").alias("dst")), "b").select("src", "dst")
    both = store(numbered.unionByName(numbered.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "links")
    degree = store(both.groupBy("src").agg(F.count(F.lit(1)).alias("deg")), "degrees")
    n, linked = v.count(), degree.count()
    c = 1.0 / (linked / (1 - damping) + n - linked) if n else 0.0
    links = store(both.join(degree, "src"), "links")
    state = degree.select(F.col("src").alias("id"), F.lit(c / (1 - damping)).alias("rank"))

    def step(ranks: DataFrame) -> DataFrame:
        return links.join(ranks, links["src"] == ranks["id"]).groupBy(F.col("dst").alias("id")).agg(
            (F.lit(c) + F.lit(damping) * F.sum(F.col("rank") / F.col("deg"))).alias("rank"))

    stored, done, settled = None, 0, linked == 0
    while not settled and done < max_iterations:
        for _ in range(check_every - 1):
            state = step(state)
        before = state.persist()
        after = store(step(before).join(before.withColumnRenamed("rank", "old"), "id"), "ranks")
        before.unpersist()
        if stored is not None:
            discard(stored)
        stored, state, done = after, after.select("id", "rank"), done + check_every
        settled = after.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0] < tol
    discard(links)
    discard(both)
    if not settled:
        raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    return v.join(state, "id", "left").select("vertex", F.coalesce("rank", F.lit(c)).alias("rank"))
