import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auric.llm.mixing import apportion, mix_sources, source_targets
from tests.conftest import sf_dir


def slow_targets(sizes):
    """Reshare what is above twice a source's size until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    return target


def slow_quotas(weights, seats):
    won = dict.fromkeys(weights, 0)
    for _ in range(seats):
        won[max(won, key=lambda k: (weights[k] / (2 * won[k] + 1), -ord(k)))] += 1
    return won


def test_targets_match_resharing(spark):
    sizes = {"b": 900, "a": 10, "c": 50, None: 300, "Z": 5000, "é": 0, "d": 41}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(slow_targets(sizes))


@pytest.mark.parametrize("weights,seats", [({"a": 53.0, "b": 24.0, "c": 23.0}, 7), ({"a": 1e6, "b": 3.0, "c": 3.0}, 100),
                                           ({"a": 5.0, "b": 5.0}, 3), ({"a": 0.0, "b": 2.0}, 4), ({"a": 1.0}, 0),
                                           ({chr(97 + i): 1.0 + i % 3 for i in range(20)}, 33)])
def test_quotas_match_dealing_one_by_one(spark, weights, seats):
    rows = apportion(spark.createDataFrame(list(weights.items()), "k string, w double"), "w", F.lit(seats), "k")
    assert {r["k"]: r["quota"] for r in rows.collect()} == slow_quotas(weights, seats)


def check(rows, sizes):
    taken, target = defaultdict(int), slow_targets(sizes)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 64 + 0.01 * target[s]


def test_mix_of_documents(spark):
    docs = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet"))
    mix = mix_sources(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    sizes = defaultdict(int)
    for r in mix:
        assert r["size"] == len((r["text"] or "").encode().split())
        sizes[r["source"]] += r["size"]
    assert len(mix) == docs.count()
    check(mix, sizes)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in mix}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x y " * 400, "a"), (4, "w " * 50_000, None), (4, "w " * 50_000, None),
            (5, " ", "empty"), (6, "one", "b")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, size int")
    mix = mix_sources(docs).collect()
    assert sorted(r["size"] for r in mix) == [0, 0, 0, 1, 800, 50_000, 50_000]
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mix)
    assert mix_sources(docs.limit(0)).collect() == []
    assert {r["taken"] for r in mix_sources(docs.where("source = 'empty'")).collect()} == {0}


def test_small_sources_reach_their_targets(spark):
    sizes = {"a": 5, "b": 14, "c": 3, "d": 9000}
    docs = spark.createDataFrame([(i, "w " * (n // 3 if part else n - 2 * (n // 3)), s) for i, (s, n, part) in enumerate(
        (s, n, part) for s, n in sizes.items() for part in range(3))], "doc_id long, text string, source string")
    mix = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = defaultdict(int), slow_targets(sizes)
    for r in mix:
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 + 0.01 * target[s] for s in sizes)
