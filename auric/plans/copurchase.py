"""The co-purchase graph of products: two products are linked when one order holds both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.graph import connected_components, pagerank
from auric.plans.retail import Lake


def _held(items: DataFrame) -> DataFrame:
    return items.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()


def product_copurchase_components(items: DataFrame) -> DataFrame:
    """(product_id, component_id): the smallest product id of the connected component."""
    held = _held(items)
    comps = connected_components(held, group="order_id", member="product_id")
    return comps.select("product_id", F.col("component").alias("component_id"))


def copurchase_edges(items: DataFrame) -> DataFrame:
    """Each linked pair of products once, as (a, b) with a < b."""
    held = _held(items)
    a = held.select("order_id", F.col("product_id").alias("a"))
    b = held.select("order_id", F.col("product_id").alias("b"))
    return a.join(b, "order_id").where(F.col("a") < F.col("b")).select("a", "b").distinct()


def product_pagerank(items: DataFrame, damping: float = 0.85) -> DataFrame:
    vertices = _held(items).select(F.col("product_id").alias("vertex")).distinct()
    ranks = pagerank(vertices, copurchase_edges(items), damping=damping)
    return ranks.select(F.col("vertex").alias("product_id"), "rank")


def product_copurchase_components_job(spark: SparkSession, root: str) -> DataFrame:
    return product_copurchase_components(Lake(spark, root).silver("order_items"))


def product_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return product_pagerank(Lake(spark, root).silver("order_items"))
