"""Features for models: what was known about buyer and seller when an order was placed.

Nothing that happened at or after the purchase counts, nor anything of the order itself, so a model
that learns from these features sees what it will see in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.history import totals_before
from auric.plans.retail import GOLD_LAYER_SQL, Lake

MICROSECONDS_A_DAY = 86_400_000_000


def purchase_time_features(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order and seller in it, with the history of both at the time of purchase.

    ``orders`` holds one row per order and ``customers`` one per customer; items and reviews are silver
    tables.  Orders without a purchase time or a known customer are left out, also from the histories.
    An unknown buyer has no history.
    """
    placed = orders.where("order_purchase_timestamp is not null").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "order_id", F.col("customer_unique_id").alias("buyer"), F.col("order_purchase_timestamp").alias("at"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.coalesce(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), F.lit(False)).alias("late"))
    known = placed.where("buyer is not null").select("order_id", "buyer", "at")
    buyers = totals_before(known, known, "buyer", "at", {"buyer_prior_orders": F.lit(1)}, latest="last")

    sold = items.select("order_id", "seller_id").where("seller_id is not null").distinct().join(placed, "order_id")
    answers = reviews.where("review_answer_timestamp is not null").select(
        "order_id", F.col("review_answer_timestamp").alias("answered"), "review_score")
    # An order that seems delivered or reviewed before its purchase must not tell about itself.
    own = placed.select("order_id", "at").join(answers, "order_id").where("answered < at").groupBy("order_id").agg(
        F.count("review_score").alias("own_scores"), F.sum("review_score").alias("own_score"))
    deliveries = sold.where("delivered is not null").select("seller_id", F.col("delivered").alias("at"), "late")
    scores = sold.select("order_id", "seller_id").join(answers, "order_id").select(
        "seller_id", F.col("answered").alias("at"), "review_score")
    moments = sold.select("order_id", "seller_id", "at", "late", F.coalesce(F.col("delivered") < F.col("at"), F.lit(False)).alias("own"))
    seen = totals_before(moments, deliveries, "seller_id", "at", {"deliveries": F.lit(1), "late_deliveries": F.col("late")})
    seen = totals_before(seen, scores, "seller_id", "at", {
        "scores": F.when(F.col("review_score").isNotNull(), 1), "score": F.col("review_score")})

    def less(total: str, part: Column) -> Column:
        return F.col(total) - F.coalesce(part.cast("long"), F.lit(0))

    delivered = less("deliveries", F.col("own"))
    return seen.join(buyers.select("order_id", "buyer_prior_orders", "last"), "order_id", "left").join(own, "order_id", "left").select(
        "order_id", "seller_id", F.coalesce("buyer_prior_orders", F.lit(0)).alias("buyer_prior_orders"),
        (F.timestamp_diff("MICROSECOND", "last", "at") / MICROSECONDS_A_DAY).alias("buyer_days_since_last"),
        delivered.alias("seller_prior_deliveries"),
        F.try_divide(less("late_deliveries", F.col("own") & F.col("late")), delivered).alias("seller_prior_late_share"),
        F.try_divide(less("score", F.col("own_score")), less("scores", F.col("own_scores"))).alias("seller_prior_score"))


def purchase_time_features_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return purchase_time_features(lake.orders_current_state(), lake.dim_customers(), lake.silver("order_items"),
                                  lake.silver("order_reviews"))


# The same features, counted order by order.
PURCHASE_TIME_FEATURES_SQL = f"""WITH {GOLD_LAYER_SQL},
placed AS (SELECT o.*, o.order_purchase_timestamp AS at, c.customer_unique_id AS buyer
  FROM orders_current_state o JOIN dim_customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
sold AS (SELECT p.*, s.seller_id FROM placed p JOIN (SELECT DISTINCT order_id, seller_id FROM silver_order_items) s USING (order_id)
  WHERE s.seller_id IS NOT NULL),
buyers AS (SELECT p.order_id, count(e.order_id) AS n, max(e.at) AS last
  FROM placed p LEFT JOIN placed e ON e.buyer = p.buyer AND e.at < p.at GROUP BY 1),
deliveries AS (SELECT p.order_id, p.seller_id, count(e.order_id) AS n,
    count(*) FILTER (WHERE CAST(e.order_delivered_customer_date AS DATE) > CAST(e.order_estimated_delivery_date AS DATE)) AS late
  FROM sold p LEFT JOIN sold e ON e.seller_id = p.seller_id AND e.order_id <> p.order_id AND e.order_delivered_customer_date < p.at
  GROUP BY 1, 2),
scores AS (SELECT p.order_id, p.seller_id, avg(r.review_score) AS score
  FROM sold p LEFT JOIN (SELECT s.seller_id, r.* FROM sold s JOIN silver_order_reviews r USING (order_id)) r
    ON r.seller_id = p.seller_id AND r.order_id <> p.order_id AND r.review_answer_timestamp < p.at
  GROUP BY 1, 2)
SELECT d.order_id, d.seller_id, b.n, (epoch_us(p.at) - epoch_us(b.last)) / {MICROSECONDS_A_DAY}, d.n,
  CASE WHEN d.n > 0 THEN d.late / d.n END, s.score
FROM deliveries d JOIN scores s USING (order_id, seller_id) JOIN buyers b USING (order_id) JOIN placed p USING (order_id)"""
