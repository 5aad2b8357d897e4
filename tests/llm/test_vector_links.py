import math

import numpy as np

from auric.llm import vector_links
from auric.llm.vector_links import near_vectors


def brute(rows):
    unit = {}
    for n, (i, v, label) in enumerate(rows):
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            unit[n] = np.array(v, dtype=np.float32).astype(float) / np.linalg.norm(np.array(v, dtype=np.float32).astype(float))
    links = {n: [m for m in unit if m != n and rows[m][2] == rows[n][2] and len(unit[m]) == len(unit[n])
                 and unit[m] @ unit[n] >= 0.98] if n in unit else [] for n in range(len(rows))}
    out = []
    for n, (i, _, _) in enumerate(rows):
        reached, ahead = {n}, [n]
        while ahead:
            ahead = [m for a in ahead for m in links[a] if m not in reached and not reached.add(m)]
        first = min((rows[m][0] for m in reached if rows[m][0] is not None), default=None)
        out.append((i, len(links[n]), first, i is not None and i == first))
    return sorted(out, key=str)


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for label in range(2):
        for group in range(60):
            centre = rng.normal(size=16)
            rows += [(centre + rng.normal(scale=0.08, size=16), label) for _ in range([1, 2, 5, 90][group % 20 // 5 if group < 20 else 0])]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    rows += [(5000, rows[3][1], 0), (5001, rows[3][1], 0), (5001, rows[3][1], 0), (None, rows[3][1], 0), (6000, None, 1), (6001, [], 1),
             (6002, [0.0] * 16, 1), (6003, [math.nan] * 16, 1), (6004, [None, 1.0], 1), (6005, [1.0, 2.0], 1), (6006, rows[3][1], None)]
    data = spark.createDataFrame([(*r, True) for r in rows], "vec_id long, embedding array<float>, label int, kept boolean")
    want = brute(rows)
    for shard in (8192, 100):
        monkeypatch.setattr(vector_links, "SHARD", shard)
        assert sorted(map(tuple, near_vectors(data).collect()), key=str) == want
    assert near_vectors(data.limit(0)).collect() == []
