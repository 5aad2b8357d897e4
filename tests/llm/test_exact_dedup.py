import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from auric.llm import exact_dedup
from auric.llm.exact_dedup import FuseFilter, exact_duplicates


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000, 200_000])
def test_filters_hold_their_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, 2 * n + 20_000).astype(np.uint64)
    made = FuseFilter.of(np.repeat(keys[:n], 2))
    assert made.may_hold(keys[:n]).all()
    assert made.may_hold(keys[n:]).mean() < 0.01
    assert len(made.table) < 1.35 * n + 200


# Texts made up for the test: copies, near copies, odd characters, empty and very long ones.
TEXTS = ["a b", "a b", "a b ", "A b", None, "", "é", "é", "x" * 1_000_000, "x" * 1_000_000, "once", "a b"]


def expected(rows):
    groups = defaultdict(list)
    for n, (i, text) in enumerate(rows):
        groups[text or ""].append((-1 if i is None else i, n))
    return sorted(
        (i, None if (top := max(held))[0] < 0 else top[0], len(held), i == top[0], hashlib.sha256(text.encode()).hexdigest())
        for text, held in groups.items() for i, _ in held)


@pytest.mark.parametrize("batches", [1, 2, 3])
def test_duplicates_match_plain_grouping(spark, monkeypatch, batches):
    monkeypatch.setattr(exact_dedup, "BUCKET", 3)
    monkeypatch.setattr(exact_dedup, "HOT_GROUPS", 5)
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame([(*r, "clash", 5) for r in rows], "doc_id long, text string, digest string, batch int")
    got = exact_duplicates(docs.repartition(4), F.col("doc_id") % batches, batches).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "same"), (None, "none"), (None, "none"), (7, "other")],
                                 "doc_id long, text string")
    got = exact_duplicates(docs, F.lit(0), 1).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in got) == [
        ("7", "7", 1, True), ("7", "7", 3, False), ("7", "7", 3, True), ("None", "7", 3, False),
        ("None", "None", 2, False), ("None", "None", 2, True)]
    assert exact_duplicates(docs.limit(0), F.lit(0), 2).collect() == []
