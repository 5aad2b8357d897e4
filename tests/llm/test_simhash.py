from itertools import combinations

import numpy as np
import xxhash

from auric.llm import simhash
from auric.llm.simhash import POSTINGS, fingerprint, near_duplicates, spanning_links


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, ids):
    label = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and label[i] != label[j]:
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    best = {}
    for x, i in zip(label, ids):
        if i is not None:
            best[x] = min(best.get(x, i), i)
    return [best.get(x) for x in label]


def test_every_four_positions_hold_a_posting():
    assert len(POSTINGS) == 20
    assert all(any(set(t) <= set(four) for t in POSTINGS) for four in combinations(range(8), 4))


def test_fingerprint_matches_plain_counting():
    texts = [None, "", " \n", "One", "a b c", "a b c d", "A b c d e", "é É b c d e f", "x y " * 9000]
    assert [fingerprint(t and t.encode(), 4) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_spanning_links_join_what_pairs_join():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**63, 4, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))) for _ in range(400)]
    prints = np.unique([base[i % 4] ^ f for i, f in enumerate(flips)])
    links = spanning_links(prints)
    assert len(links) < len(prints)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    label = {int(p): int(p) for p in prints}
    for a, b in links:
        old, new = label[b], label[a]
        label = {k: new if v == old else v for k, v in label.items()}
    want = components([int(p) for p in prints], range(len(prints)))
    pairs = dict.fromkeys(zip(want, label.values()))
    assert len(pairs) == len(set(want)) == len(set(label.values()))


def near_texts():
    """Texts made up for the test: copies, copies with one changed word, and unrelated ones."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        body = list(rng.choice(words, 300))
        texts += [" ".join(body), " ".join(body).upper(), " ".join([*body[:150], "changed", *body[151:]]),
                  " ".join([*body, "end"])]
    return texts + [None, "", "short", "short", "two words"]


def test_components_match_all_pairs(spark, monkeypatch):
    texts = near_texts()
    ids = [*range(100, 100 + len(texts))]
    rows = [(i, t, 1) for i, t in zip(ids, texts)] + [(None, texts[0], 2), (100, texts[0], 3), (None, "alone here", 4)]
    want = components([slow_fingerprint(r[1]) for r in rows], [r[0] for r in rows])
    want = sorted(((r[0], f"{slow_fingerprint(r[1]):016x}", c) for r, c in zip(rows, want)), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    for block in (4096, 2):  # the small block splits every list
        monkeypatch.setattr(simhash, "BLOCK", block)
        assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == want


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
