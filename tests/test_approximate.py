import math

from pyspark.sql import functions as F

from auric.operators.sketches import approx_distinct, heavy_hitters
from auric.plans import approximate
from auric.plans.retail import Lake
from tests.conftest import sf_dir


def test_distinct_buyers_within_five_percent_and_exact_when_small(spark):
    lake = Lake(spark, sf_dir("sf0.1"))
    dim = lake.dim_customers()
    approx = {r[0]: r[1] for r in approximate.approx_distinct_buyers_by_state(dim).collect()}
    exact = {r[0]: r[1] for r in dim.groupBy("customer_state").agg(F.countDistinct("customer_unique_id")).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        if n < 100:
            assert approx[state] == n
        assert abs(approx[state] - n) <= 0.05 * n


def test_theta_estimate_on_a_large_group(spark):
    df = spark.range(200_000).select(F.lit("g").alias("g"), (F.col("id") % 150_000).cast("string").alias("v"))
    est = approx_distinct(df, ["g"], "v").collect()[0][1]
    assert abs(est - 150_000) <= 0.05 * 150_000


def test_price_quantiles_are_data_values_near_the_exact_rank(spark):
    lake = Lake(spark, sf_dir("sf0.01"))
    fact, products = lake.fact_order_items(), lake.dim_products()
    got = {r[0]: (r[1], r[2]) for r in approximate.approx_price_quantiles_by_category(fact, products).collect()}
    rows = fact.join(products.select("product_id", "product_category_name_english"), "product_id", "left")
    groups = {}
    for r in rows.where(F.col("price").isNotNull()).select("product_category_name_english", "price").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert got.keys() == groups.keys()

    def exact(vals, q):
        vals = sorted(vals)
        k = max(1, math.ceil(q * len(vals) - 1e-12))
        return vals[k - 1]

    for cat, vals in groups.items():
        for q, v in zip((0.5, 0.9), got[cat]):
            assert v in vals
            assert exact(vals, max(q - 0.01, 0)) <= v <= exact(vals, min(q + 0.01, 1))


def test_heavy_hitters_report_every_frequent_key(spark):
    # Made-up keys: one holds 30% of rows, two hold 1.2% and 0.9%, the rest are rare.
    rows = [("hot",)] * 3000 + [("warm",)] * 120 + [("mild",)] * 90 + [(f"k{i}",) for i in range(6790)]
    df = spark.createDataFrame(rows, "product_id string").repartition(4)
    got = {r[0]: r[1] for r in heavy_hitters(df, "product_id", 0.009, capacity=500).collect()}
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 0.3) <= 0.03
    assert all(not k.startswith("k") for k in got)


def test_top_products_contract_on_items(spark):
    items = Lake(spark, sf_dir("sf0.1")).silver("order_items")
    got = {r[0]: r[1] for r in approximate.approx_top_products(items).collect()}
    total = items.count()
    exact = {r[0]: r[1] / total for r in items.groupBy("product_id").count().collect()}
    for p, share in exact.items():
        if share >= 0.01:
            assert p in got and abs(got[p] - share) <= 0.1 * share
        if share < 0.008:
            assert p not in got
    best = max(exact, key=exact.get)
    assert best in got


def test_stratified_sample_is_repeatable_and_within_bounds(spark):
    lake = Lake(spark, sf_dir("sf0.1"))
    current, customers = lake.orders_current_state(), lake.dim_customers()
    a = approximate.stratified_order_sample(current, customers, seed=7)
    b = approximate.stratified_order_sample(current.repartition(5), customers, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    population = current.join(customers, "customer_id").groupBy("customer_state").count().collect()
    kept = {r[0]: r[1] for r in a.groupBy("customer_state").count().collect()}
    for state, n in population:
        k = kept.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
