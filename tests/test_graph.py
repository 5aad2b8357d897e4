import numpy as np

from auric.operators import graph
from auric.operators.graph import connected_components, linked_components, pagerank
from auric.plans import copurchase
from auric.plans.retail import Lake
from tests.conftest import sf_dir


def _union_find(pairs, members):
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for m in members:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_components_on_a_chain_and_singletons(spark):
    # Groups chain 'e'-'d'-'c'-'b'-'a' through shared groups, 'z' is alone.
    rows = [("g1", "e"), ("g1", "d"), ("g2", "d"), ("g2", "c"), ("g3", "c"), ("g3", "b"), ("g4", "b"),
            ("g4", "a"), ("g5", "z"), ("g6", "y"), ("g6", "x")]
    df = spark.createDataFrame(rows, "group string, member string")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z", "x": "x", "y": "x"}


def test_components_of_a_long_chain_and_repeated_or_null_links(spark):
    chain = [(i, i + 1) for i in range(1000)]
    odd = [(5, 5), (None, 3), (7, None), (0, 1), (2000, 2001), (2001, 2000)]
    got = {r[0]: r[1] for r in linked_components(spark.createDataFrame(chain + odd, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1001)} | {2000: 2000, 2001: 2000}


def test_components_of_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_copurchase_components_match_union_find(spark):
    items = Lake(spark, sf_dir("sf0.01")).silver("order_items")
    got = {r[0]: r[1] for r in copurchase.product_copurchase_components(items).collect()}
    pairs = [tuple(r) for r in copurchase.copurchase_edges(items).collect()]
    members = [r[0] for r in items.select("product_id").distinct().collect()]
    assert got == _union_find(pairs, members)


def test_pagerank_matches_dense_fixed_point(spark):
    # A triangle, a tail, a separate pair and an isolated vertex.
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("e", "f")]
    verts = ["a", "b", "c", "d", "e", "f", "g"]
    got = {r[0]: r[1] for r in pagerank(spark.createDataFrame([(v,) for v in verts], "vertex string"),
                                        spark.createDataFrame(edges, "a string, b string")).collect()}
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        dangling = r[deg == 0].sum()
        share = np.divide(r, deg, out=np.zeros(n), where=deg > 0)
        r = 0.15 / n + 0.85 * (adj.T @ share + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in verts:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-8


def test_pagerank_iterates_on_numbers_instead_of_names(spark, monkeypatch):
    kept, store = [], graph.store

    def watched(df, purpose):
        kept.append((purpose, {t for _, t in df.dtypes}))
        return store(df, purpose)

    monkeypatch.setattr(graph, "store", watched)
    ranks = pagerank(spark.createDataFrame([("a",), ("b",), ("c",)], "vertex string"), spark.createDataFrame([("a", "b")], "a string, b string"))
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
    assert ("ranks", {"bigint", "double"}) in kept
    assert not any("string" in types for purpose, types in kept if purpose != "vertices")
