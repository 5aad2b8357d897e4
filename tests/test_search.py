"""Keys, nearest words and largest products, against trying everything."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from auric.operators.keys import find_keys
from auric.operators.spelling import nearest_words
from auric.plans.order_history import city_names, repaired_cities


def slow_keys(rows, names, tolerated):
    rows, found = list(set(rows)), []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            held = Counter(tuple(r[c] for c in columns) for r in rows)
            conflicts = sum(n for n in held.values() if n > 1)
            if conflicts <= tolerated * len(rows) and not any(set(k) <= set(columns) for k, _ in found):
                found.append((columns, conflicts))
    return sorted((tuple(names[c] for c in columns), len(rows), n) for columns, n in found)


def test_keys_match_trying_all_sets(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab") if i % 9 else None, i // 4, rng.choice([0.0, -0.0, 1.5, None]), str(i % 40), i % 4) for i in range(120)]
    rows += rows[:10]
    names = ["kind", "group", "x", "name", "place"]
    df = spark.createDataFrame(rows, "kind string, group long, x double, name string, place int")
    for tolerated in (0.0, 0.05, 0.5):
        assert sorted(find_keys(df, tolerated)) == slow_keys(rows, names, tolerated)
    assert find_keys(df.limit(0)) == []
    assert find_keys(df.limit(1)) == [((c,), 1, 0) for c in names]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_words_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    made = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(0, 7))) for _ in range(90)})
    known, words = made[::3], made
    groups = ["x", None]
    got = nearest_words(spark.createDataFrame([(g, w) for g in groups for w in words], "g string, w string"),
                        spark.createDataFrame([("x", w) for w in known] + [(None, known[5]), (None, known[5])], "g string, w string"), "g", "w")
    want = set()
    for g, held in (("x", known), (None, [known[5]])):
        for w in words:
            near = sorted((distance(w, k), k) for k in held)
            if near[0][0] <= 2 and (len(near) == 1 or near[1][0] > near[0][0]):
                want.add((g, w, near[0][1], near[0][0]))
    assert {tuple(r) for r in got.collect()} == want


def test_misspelled_cities_get_the_agreed_spelling(spark):
    # Spellings made up for the test.
    known = spark.createDataFrame([("SP", "São Paulo"), ("SP", "São Paulo"), ("SP", "SAO PAULO"), ("SP", "Santos"), ("RJ", "Santas"),
                                   ("SP", "Santar")], "state string, spelling string")
    places = spark.createDataFrame([("SP", "Sao  Palo"), ("SP", "sao palo"), ("SP", "sao palo"), ("SP", "Santo"), ("SP", "Santo s"),
                                    ("RJ", "Santos"), ("RJ", "São Paulo"), ("SP", None), (None, "Santos")], "state string, spelling string")
    got = sorted(map(tuple, repaired_cities(places, known, city_names(known)).collect()), key=str)
    assert got == sorted([
        ("SP", "Sao  Palo", "São Paulo", 1, 1), ("SP", "sao palo", "São Paulo", 1, 2), ("SP", "Santo", "Santos", 1, 1),
        ("SP", "Santo s", "Santos", 1, 1), ("RJ", "Santos", "Santas", 1, 1), ("RJ", "São Paulo", None, None, 1),
        ("SP", None, None, None, 1), (None, "Santos", None, None, 1)], key=str)
