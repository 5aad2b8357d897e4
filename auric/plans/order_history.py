"""Order-level gold tables and reports that follow buyers, sellers and cities over time.

* ``fact_orders``: one row per order with its items, payments, delivery and reviews, each
  reduced to one row per order before the join, so none multiplies another;
* ``item_payments``: the payments of each order, split over its items to the cent;
* ``dim_buyers_history``: where each buyer lived, and from when to when;
* ``seller_cohort_retention``: sellers by month of their first sale, and how many keep selling;
* ``city_names``: one agreed spelling for every spelling of a city.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auric.functions.money import MONEY_TYPE, exact, rounded_sum
from auric.operators.spelling import nearest_words
from auric.plans.retail import GOLD_LAYER_SQL as _G
from auric.plans.retail import Lake
from auric.session import store


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, rollup: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per row of ``orders`` (the current state of each), also for orders without items."""
    def day(column: str):
        return F.to_date(column)

    # Sellers are counted from one row per order and seller, which merges partial results early.
    per_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(28,8)")).alias("value"),
        F.sum(F.col("freight_value").cast("decimal(28,8)")).alias("freight"))
    totals = per_seller.groupBy("order_id").agg(
        F.sum("n").alias("items"), F.count("seller_id").alias("sellers"),
        F.round(F.sum("value"), 2).cast("double").alias("item_value"), F.round(F.sum("freight"), 2).cast("double").alias("freight"))
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(totals, "order_id", "left").join(rollup, "order_id", "left").join(scores, "order_id", "left").join(
        buyers, "customer_id", "left").select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
        F.coalesce("items", F.lit(0)).alias("items"), F.coalesce("sellers", F.lit(0)).alias("sellers"), "item_value", "freight",
        "total_payment_value", "payment_type",
        (day("order_delivered_customer_date") > day("order_estimated_delivery_date")).alias("late"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_score")


def item_payments(items: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every item with the amount due for it and its share of what was paid for its order.

    Shares follow the amounts due (equal ones if nothing is due) and add up to the payments exactly:
    each is rounded down to a cent, and the cents left over go to the items that lost most.  Without
    payments ``amount_paid`` is null.
    """
    def cents(amount) -> Column:
        return (F.round(amount, 2) * 100).cast("decimal(18,0)")

    order = Window.partitionBy("order_id")
    zero = F.lit(0).cast(MONEY_TYPE)
    due = items.select("order_id", "order_item_id", "product_id", "seller_id", cents(
        F.coalesce(exact("price"), zero) + F.coalesce(exact("freight_value"), zero)).alias("due"))
    paid = due.join(rollup.select("order_id", cents(exact("total_payment_value")).alias("total")), "order_id", "left")
    some = F.max(F.greatest("due", F.lit(0))).over(order) > 0
    weighed = paid.withColumn("weight", F.when(some, F.greatest("due", F.lit(0))).otherwise(F.lit(1)).cast("decimal(18,0)"))
    whole = weighed.withColumn("weights", F.sum("weight").over(order).cast("decimal(18,0)")).withColumn(
        "lost", F.pmod(F.col("total") * F.col("weight"), F.col("weights"))).withColumn(
        "share", ((F.col("total") * F.col("weight") - F.col("lost")) / F.col("weights")).cast("decimal(18,0)"))
    turn = F.row_number().over(order.orderBy(F.desc("lost"), "due", "order_item_id", "product_id", "seller_id"))
    left = F.col("total") - F.sum("share").over(order)
    return whole.select("order_id", "order_item_id", "product_id", "seller_id", (F.col("due") / 100).cast("double").alias("amount_due"),
                        ((F.col("share") + (turn <= left).cast("int")) / 100).cast("double").alias("amount_paid"))


def dim_buyers_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per buyer and stretch of orders with the same zip code prefix."""
    line = Window.partitionBy("customer_unique_id").orderBy("valid_from", "order_id")
    moves = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(customers, "customer_id").select(
        "customer_unique_id", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state",
        F.col("order_purchase_timestamp").alias("valid_from")).withColumns({
            "first": F.row_number().over(line) == 1, "before": F.lag("customer_zip_code_prefix").over(line)}).where(
        F.col("first") | ~F.col("customer_zip_code_prefix").eqNullSafe(F.col("before")))
    until = F.lead("valid_from").over(line)
    last = F.lead("order_id").over(line).isNull()
    return moves.select("customer_unique_id", F.row_number().over(line).alias("version"), "customer_zip_code_prefix",
                        "customer_city", "customer_state", "valid_from", until.alias("valid_to"), last.alias("is_current"))


def seller_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers of each first-sale month that sell again 0, 1, 2, ... months later."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    months = items.select("order_id", "seller_id").join(dated, "order_id").select("seller_id", "month").distinct()
    first = months.groupBy("seller_id").agg(F.min("month").alias("cohort_month"))
    counts = months.join(first, "seller_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_sellers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_sellers", "cohort_size",
        (F.col("active_sellers") / F.col("cohort_size")).alias("retention"))


@F.pandas_udf(T.StructType().add("composed", "string").add("plain", "string"))
def _spelling_forms(spellings: pd.Series) -> pd.DataFrame:
    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())

    return pd.DataFrame({"composed": spellings.map(lambda s: unicodedata.normalize("NFC", s)), "plain": spellings.map(plain)})


def city_names(places: DataFrame) -> DataFrame:
    """(state, spelling, city, row_count) from rows of (state, spelling).

    Spellings of a state that differ only in case, accents and white space share the ``city``
    that most rows hold, in composed form; ties go to the first in order.
    """
    counted = places.where(F.col("spelling").isNotNull()).groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    forms = store(counted.withColumn("form", _spelling_forms("spelling")).select(
        "state", "spelling", "row_count", "form.composed", "form.plain"), "spellings")
    agreed = forms.groupBy("state", "plain", "composed").agg(F.sum("row_count").alias("n")).groupBy("state", "plain").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "composed"))["composed"].alias("city")).select(
        F.col("state").alias("of"), F.col("plain").alias("like"), "city")
    return forms.join(agreed, forms["state"].eqNullSafe(agreed["of"]) & (forms["plain"] == agreed["like"])).select(
        "state", "spelling", "city", "row_count")


def repaired_cities(places: DataFrame, known: DataFrame, names: DataFrame) -> DataFrame:
    """(state, spelling, city, edits, row_count) for every spelling in ``places``.

    ``city`` is the agreed spelling, by ``names`` (see ``city_names``), of the city of ``known`` that is
    nearest in its state once case, accents and white space are ignored; ``edits`` says how near.  Both
    are null if more than two edits are needed or several cities are as near.
    """
    def plain(rows: DataFrame) -> DataFrame:
        return rows.withColumn("plain", F.when(F.col("spelling").isNotNull(), _spelling_forms(F.coalesce("spelling", F.lit("")))["plain"]))

    spelled = store(plain(places.groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count"))), "spelled")
    held = known.distinct()
    agreed = plain(names.join(held, names["state"].eqNullSafe(held["state"]) & (names["spelling"] == held["spelling"]), "left_semi"))
    cities = store(agreed.groupBy("state", "plain").agg(F.min("city").alias("city")), "cities")
    near = nearest_words(spelled.where("plain is not null"), cities, "state", "plain").select(
        F.col("state").alias("of"), F.col("plain").alias("like"), "nearest", "edits")
    found = near.join(cities, near["of"].eqNullSafe(cities["state"]) & (near["nearest"] == cities["plain"])).select(
        "of", "like", "city", "edits")
    return spelled.join(found, spelled["state"].eqNullSafe(found["of"]) & (spelled["plain"] == found["like"]), "left").select(
        "state", "spelling", "city", F.col("edits").cast("int").alias("edits"), "row_count")


def review_answer_latency_by_month(reviews: DataFrame) -> DataFrame:
    """Hours from review creation to answer per month of the answer."""
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3.6e9
    return reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()).groupBy(
        F.trunc("review_answer_timestamp", "month").alias("answer_month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))


def gold_reports(fact: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Items and revenue by month, status, payment type, category and state, as (group_value, items, revenue)."""
    def report(rows: DataFrame, group) -> DataFrame:
        return rows.groupBy(group.alias("group_value")).agg(F.sum("n").alias("items"), rounded_sum("value").alias("revenue"))

    def totals(key: str) -> DataFrame:
        # Summed by key before any lookup, so a best-seller meets its product as one row.
        return fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(28,8)")).alias("value"))

    by_month = fact.select(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"), F.lit(1).cast("long").alias("n"),
                           F.col("price").alias("value"))
    return {
        "month": report(by_month, F.col("month")),
        "status": report(totals("order_status"), F.col("order_status")),
        "payment_type": report(totals("payment_type"), F.col("payment_type")),
        "category": report(totals("product_id").join(products, "product_id", "left"), F.col("product_category_name_english")),
        "state": report(totals("customer_id").join(customers, "customer_id"), F.col("customer_state")),
    }


# ---- jobs over a folder of stored source tables ---------------------------------------------

def fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return store(fact_orders(lake.orders_current_state(), lake.dim_customers(), lake.silver("order_items"),
                             lake.payments_rollup(), lake.silver("order_reviews")), "fact_orders")


def item_payments_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return item_payments(lake.silver("order_items"), lake.payments_rollup())


def dim_buyers_history_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return store(dim_buyers_history(lake.orders_current_state(), lake.dim_customers()), "dim_buyers_history")


def seller_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return seller_cohort_retention(lake.orders_current_state(), lake.silver("order_items"))


def known_places(lake: Lake, table: str, prefix: str) -> DataFrame:
    """(state, spelling) of every silver row of a table whose city columns start with ``prefix``."""
    return lake.silver(table).select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("spelling"))


def city_names_job(spark: SparkSession, root: str) -> DataFrame:
    """City spellings over silver customers, sellers and geolocation."""
    lake = Lake(spark, root)
    held = [known_places(lake, *t) for t in (("shop_customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation"))]
    return city_names(held[0].unionAll(held[1]).unionAll(held[2]))


def review_answer_latency_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return review_answer_latency_by_month(Lake(spark, root).silver("order_reviews"))


# ---- the same results as DuckDB SQL -----------------------------------------------------------

FACT_ORDERS_SQL = f"""WITH {_G},
i AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
             CAST(round(sum(CAST(price AS DECIMAL(28,8))), 2) AS DOUBLE) AS item_value,
             CAST(round(sum(CAST(freight_value AS DECIMAL(28,8))), 2) AS DOUBLE) AS freight
      FROM silver_order_items GROUP BY 1),
r AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS avg_score FROM silver_order_reviews GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status, o.order_purchase_timestamp,
       coalesce(i.items, 0) AS items, coalesce(i.sellers, 0) AS sellers, i.item_value, i.freight,
       p.total_payment_value, p.payment_type,
       CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late,
       coalesce(r.reviews, 0) AS reviews, r.avg_score
FROM orders_current_state o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN payments_rollup p ON o.order_id = p.order_id
LEFT JOIN r ON o.order_id = r.order_id"""

ITEM_PAYMENTS_SQL = f"""WITH {_G},
i AS (SELECT order_id, order_item_id, product_id, seller_id,
             CAST(round(CAST(coalesce(price, 0) AS DECIMAL(28,8)) + CAST(coalesce(freight_value, 0) AS DECIMAL(28,8)), 2) * 100 AS HUGEINT) AS due
      FROM silver_order_items),
w AS (SELECT i.*, CAST(round(CAST(total_payment_value AS DECIMAL(28,8)), 2) * 100 AS HUGEINT) AS total,
             CASE WHEN max(due) OVER (PARTITION BY i.order_id) > 0 THEN greatest(due, 0) ELSE 1 END AS weight
      FROM i LEFT JOIN payments_rollup p ON i.order_id = p.order_id),
s AS (SELECT *, total * weight // sum(weight) OVER o AS share, total * weight % sum(weight) OVER o AS lost
      FROM w WINDOW o AS (PARTITION BY order_id))
SELECT order_id, order_item_id, product_id, seller_id, due / 100 AS amount_due,
       (share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, due, order_item_id, product_id, seller_id)
                     <= total - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) / 100 AS amount_paid
FROM s"""

DIM_BUYERS_HISTORY_SQL = f"""WITH {_G},
b AS (SELECT c.customer_unique_id, o.order_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
             o.order_purchase_timestamp AS valid_from
      FROM orders_current_state o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL),
m AS (SELECT * FROM b WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from, order_id)
      QUALIFY row_number() OVER w = 1
      OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_zip_code_prefix, customer_city,
       customer_state, valid_from, lead(valid_from) OVER w AS valid_to, lead(order_id) OVER w IS NULL AS is_current
FROM m WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from, order_id)"""

SELLER_COHORT_RETENTION_SQL = f"""WITH {_G},
m AS (SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
      FROM silver_order_items i JOIN orders_current_state o ON i.order_id = o.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT seller_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS active_sellers, any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM m JOIN f ON m.seller_id = f.seller_id JOIN s ON f.cohort_month = s.cohort_month GROUP BY 1, 2"""

CITY_NAMES_SQL = f"""WITH {_G},
p AS (SELECT customer_state AS state, customer_city AS spelling FROM silver_shop_customers
      UNION ALL SELECT seller_state, seller_city FROM silver_sellers
      UNION ALL SELECT geolocation_state, geolocation_city FROM silver_geolocation),
c AS (SELECT state, spelling, count(*) AS row_count, nfc_normalize(spelling) AS composed,
             regexp_replace(strip_accents(lower(nfc_normalize(spelling))), '\\s+', ' ', 'g') AS plain
      FROM p WHERE spelling IS NOT NULL GROUP BY 1, 2),
n AS (SELECT state, plain, composed, sum(row_count) AS n FROM c GROUP BY 1, 2, 3),
a AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY state, plain ORDER BY n DESC, composed) = 1)
SELECT c.state, c.spelling, a.composed AS city, c.row_count
FROM c JOIN a ON c.state IS NOT DISTINCT FROM a.state AND c.plain = a.plain"""

REVIEW_ANSWER_LATENCY_BY_MONTH_SQL = f"""WITH {_G},
h AS (SELECT CAST(date_trunc('month', review_answer_timestamp) AS DATE) AS answer_month,
             date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3.6e9 AS hours
      FROM silver_order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT answer_month, count(*) AS reviews, avg(hours) AS avg_hours, max(hours) AS max_hours FROM h GROUP BY 1"""

REPORT_REFRESH_SQL = f"""WITH {_G},
f AS (SELECT *, CAST(price AS DECIMAL(28,8)) AS v FROM fact_order_items),
g AS (SELECT 'month' AS report, strftime(order_purchase_timestamp, '%Y-%m') AS group_value, v FROM f
      UNION ALL SELECT 'status', order_status, v FROM f
      UNION ALL SELECT 'payment_type', payment_type, v FROM f
      UNION ALL SELECT 'category', d.product_category_name_english, v FROM f LEFT JOIN dim_products d ON f.product_id = d.product_id
      UNION ALL SELECT 'state', c.customer_state, v FROM f JOIN dim_customers c ON f.customer_id = c.customer_id)
SELECT report, group_value, count(*) AS items, CAST(round(sum(v), 2) AS DOUBLE) AS revenue FROM g GROUP BY 1, 2"""
