"""Approximate reports and sampling over the gold layer (see ``auric.operators.sketches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from auric.operators.sampling import bernoulli_by_key
from auric.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from auric.plans.analytics import with_category
from auric.plans.retail import Lake

# Products at or above this estimated share are reported.  The summary under-estimates a
# share by at most 1/capacity = 0.0005, so every product with a true share of 1% clears it and
# none below 0.8% can.
TOP_PRODUCT_MIN_SHARE = 0.009
TOP_PRODUCT_CAPACITY = 2000


def approx_distinct_buyers_by_state(customers: DataFrame) -> DataFrame:
    return approx_distinct(customers, ["customer_state"], "customer_unique_id", lg_k=14, alias="approx_buyers")


def approx_price_quantiles_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_category(fact.select("order_id", "order_item_id", "product_id", "price"), products)
    return approx_quantiles(rows, ["product_category_name_english"], "price", {"p50": 0.5, "p90": 0.9})


def approx_top_products(items: DataFrame) -> DataFrame:
    return heavy_hitters(items, "product_id", TOP_PRODUCT_MIN_SHARE, TOP_PRODUCT_CAPACITY)


def stratified_order_sample(current_orders: DataFrame, customers: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    population = current_orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), on="customer_id", how="inner")
    return bernoulli_by_key(population, "order_id", fraction, seed).select("order_id", "customer_state")


def approx_distinct_buyers_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_by_state(Lake(spark, root).dim_customers())


def approx_price_quantiles_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return approx_price_quantiles_by_category(lake.fact_order_items(), lake.dim_products())


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(Lake(spark, root).silver("order_items"))


def stratified_order_sample_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return stratified_order_sample(lake.orders_current_state(), lake.dim_customers())


