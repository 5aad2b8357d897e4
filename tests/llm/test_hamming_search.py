import numpy as np
from pyspark.sql import functions as F

from auric.llm import hamming_search
from auric.llm.hamming_search import nearest_codes, sign_code


def brute(rows, queries, k):
    out = set()
    for q, code in set(queries):
        far = sorted(((c ^ code) & (2**64 - 1)).bit_count() * 10**9 + i for i, c in set(rows) if i != q)[:k]
        out |= {(q, n, x % 10**9, x // 10**9) for n, x in enumerate(far, 1)}
    return out


def test_search_matches_all_distances(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63, 8)
    rows = [(i, int(base[i % 8] ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 20), replace=False)))) for i in range(1500)]
    rows += [(2000 + i, int(base[0])) for i in range(60)] + rows[:5]
    data = spark.createDataFrame([*rows, (None, 3), (9999, None)], "id long, code long")
    for block in (1 << 16, 400):
        monkeypatch.setattr(hamming_search, "BLOCK_CODES", block)
        got = nearest_codes(data, data.where("id % 100 = 0"), 7).collect()
        assert {tuple(r) for r in got} == brute(rows, [r for r in rows if r[0] % 100 == 0], 7)
    assert nearest_codes(data.limit(0), data.limit(0)).collect() == []


def test_sign_codes(spark):
    rows = [([1.0, -1.0, 0.5],), ([0.0] * 63 + [1.0],), (None,), ([1.0, None],), ([1.0] * 65,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(sign_code(F.col("v"))).collect()
    assert [r[0] for r in got] == [5, -2**63, None, None, None, 0]
