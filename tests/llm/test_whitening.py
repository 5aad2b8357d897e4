from fractions import Fraction

import numpy as np
import pytest

from auric.llm.whitening import cross_products, whitened_vectors

NAN = float("nan")


def test_cross_products_are_exact():
    rng = np.random.default_rng(5)
    for low, high, rows in ((-30, 30, 1), (0, 2, 64), (999_000, 1_001_000, 1000), (-2**40, 2**40, 130)):
        x = rng.integers(low, high, (rows, 5))
        whole = x.astype(object)
        assert (cross_products(x) == whole.T @ whole).all()


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def made_up_vectors():
    """Correlated vectors made up for the test, a copy of one, and some that can't be used."""
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(mixed.astype(np.float32))]
    return rows + [(500, rows[0][1], "copy"), (0, rows[0][1], "copy")], [
        (600, None, None), (601, [1.0, None, 0.0], None), (602, [NAN, 0.0], None),
        (603, [float("-inf"), 0.0], None)]


def test_whitening_matches_plain_covariance(spark):
    good, bad = made_up_vectors()
    got = whitened_vectors(vectors(spark, good + bad).repartition(5), components=4).toPandas()
    grid = {i: np.floor(64 * np.array(v, dtype=float)).astype(int) + 1_000_000 for i, v, _ in good}
    fit = np.unique(np.array(list(grid.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float) - 1e6, bias=True))
    assert len(got) == 4 * len(good) and set(got["n"]) == {300} and set(got["component"]) == {1, 2, 3, 4}
    assert got["identity_error"].max() < 1e-9
    signs = {}
    for row in got.itertuples():
        off = grid[row.vec_id] - fit.mean(axis=0)
        want = off @ axes[:, -row.component] / np.sqrt(values[-row.component])
        sign = signs.setdefault(row.component, np.sign(want * row.whitened))
        assert row.whitened == pytest.approx(sign * want, abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
        mean = [Fraction(int(s), 300) for s in fit.sum(axis=0)]
        assert row.deviation == sum((300 * (int(x) - m)) ** 2 for x, m in zip(grid[row.vec_id], mean))


def test_odd_tables(spark):
    none = vectors(spark, [(1, None, None), (2, [NAN], None)])
    assert whitened_vectors(none).collect() == [] == whitened_vectors(none.limit(0)).collect()
    alone = whitened_vectors(vectors(spark, [(None, [1.0, 2.0], "a"), (None, [1.0, 2.0], "a")])).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alone] == [
        (1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    uneven = whitened_vectors(vectors(spark, [(1, [], "a"), (2, [1.0], "a"), (3, [0.0, 1e30], "a")])).collect()
    assert len(uneven) == 6 and {r["n"] for r in uneven} == {3}
