"""Revenue, customer, payment, delivery and review analytics over the gold layer.

Each function takes the layer DataFrames it needs and returns a lazy result; the ``*_job``
wrappers at the end take ``(spark, root)`` and build those inputs from a ``Lake``.

Scale notes.  Distinct counts are written as two grouped aggregates (first per group and
distinct key, then per group), which shuffles far less than Spark's Expand-based plan for
several ``count(distinct)`` columns.  Global values (an as-of date, a grand total) are scalar
subqueries, never cross joins or driver round trips.  Money is summed exactly as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auric.functions.geo import haversine_km
from auric.functions.money import exact, exact_sum, round_money
from auric.operators.joins import salted_lookup
from auric.operators.topk import top_k, top_k_per_group
from auric.plans.retail import GOLD_LAYER_SQL as _G
from auric.plans.retail import Lake, drop_seq

LATE = "late"


def _fact_with_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the customer's state; rows with a null or unknown customer drop out."""
    return fact.join(customers.select("customer_id", "customer_state"), on="customer_id", how="inner")


def revenue_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Item count and exact item revenue (rounded half up) for every customer state.

    The fact is first reduced to one row per customer_id (partial sums), so the join to the
    customer dimension shuffles customers rather than items.
    """
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("price").alias("rev"))
    return (
        _fact_with_state(per_customer, customers)
        .groupBy("customer_state")
        .agg(F.sum("n").alias("num_order_items"), round_money(F.sum("rev")).alias("total_revenue"))
    )


def top_states_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the highest revenue; ties by state ascending, nulls last."""
    return top_k(revenue_by_state(fact, customers), "total_revenue", k, ["customer_state"])


def average_order_value_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_order = (
        _fact_with_state(fact, customers)
        .groupBy("customer_state", "order_id")
        .agg(exact_sum("price").alias("rev"))
    )
    return (
        per_order.groupBy("customer_state")
        .agg(F.count("order_id").alias("orders"), F.sum("rev").alias("rev"))
        .select(
            "customer_state", "orders",
            round_money("rev").alias("revenue"),
            round_money(F.col("rev") / F.col("orders")).alias("avg_order_value"),
        )
    )


def freight_ratio_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_sum("price").alias("p"), exact_sum("freight_value").alias("f"))
    agg = (
        _fact_with_state(per_customer, customers)
        .groupBy("customer_state")
        .agg(F.sum("p").alias("p"), F.sum("f").alias("f"))
    )
    return agg.select(
        "customer_state",
        round_money("p").alias("price_total"),
        round_money("f").alias("freight_total"),
        F.when(F.col("p") != 0, F.col("f").cast("double") / F.col("p").cast("double")).alias("freight_ratio"),
    )


def _item_measures(df: DataFrame, keys: list[str], freight: bool = False) -> DataFrame:
    """items, orders (distinct order_id) and revenue (and freight) per key, in two aggregates."""
    per_order = df.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("price").alias("rev"),
        *([exact_sum("freight_value").alias("fr")] if freight else []),
    )
    aggs = [F.count("order_id").alias("orders"), F.sum("n").alias("items"), F.sum("rev").alias("rev")]
    if freight:
        aggs.append(F.sum("fr").alias("fr"))
    return per_order.groupBy(*keys).agg(*aggs)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    m = _item_measures(rows, ["month"], freight=True)
    return m.select("month", "orders", "items", round_money("rev").alias("revenue"),
                    round_money("fr").alias("freight"))


def with_category(rows: DataFrame, products: DataFrame, salt_from=("order_id", "order_item_id")) -> DataFrame:
    """Rows with their product's English category (null when unmatched).

    product_id is heavily skewed (a best seller holds about a tenth of all items), so the
    lookup is a salted join that spreads each product over several shuffle partitions.
    """
    return salted_lookup(rows, products, "product_id", ["product_category_name_english"], list(salt_from))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_category(fact, products)
    m = _item_measures(rows, ["product_category_name_english"])
    return m.select("product_category_name_english", "items", "orders", round_money("rev").alias("revenue"))


def seller_revenue(fact: DataFrame) -> DataFrame:
    m = _item_measures(fact, ["seller_id"])
    return m.select("seller_id", "items", "orders", round_money("rev").alias("revenue"))


def top_sellers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(seller_revenue(fact), "revenue", k, ["seller_id"])


def seller_scorecard(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("price").alias("rev"),
        exact_sum("freight_value").alias("fr"),
        F.count(exact("price")).alias("np"),
        F.min("order_purchase_timestamp").alias("first_sale"),
        F.max("order_purchase_timestamp").alias("last_sale"),
    )
    agg = per_order.groupBy("seller_id").agg(
        F.sum("n").alias("items"), F.count("order_id").alias("orders"),
        F.sum("rev").alias("rev"), F.sum("fr").alias("fr"), F.sum("np").alias("np"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
    )
    return agg.select(
        "seller_id", "items", "orders",
        round_money("rev").alias("revenue"), round_money("fr").alias("freight"),
        F.when(F.col("np") > 0, F.col("rev").cast("double") / F.col("np")).alias("avg_price"),
        "first_sale", "last_sale",
    )


def seller_rank_by_state(fact: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    rev = fact.groupBy("seller_id").agg(exact_sum("price").alias("rev"))
    states = sellers.select("seller_id", "seller_state")
    ranked = top_k_per_group(rev.join(states, on="seller_id", how="inner"),
                             ["seller_state"], "rev", k, ["seller_id"])
    return ranked.select("seller_state", F.col("rank").cast("int").alias("rank"), "seller_id",
                         round_money("rev").alias("revenue"))


def running_daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per purchase day and its running total.

    The running total is a window over the daily aggregate, one row per calendar day, so its
    single ordered partition holds a few thousand rows however large the fact grows.
    """
    daily = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.coalesce(exact_sum("price"), F.lit(0).cast("decimal(28,8)")).alias("rev"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", round_money("rev").alias("revenue"),
                        round_money(F.sum("rev").over(w)).alias("revenue_to_date"))


def revenue_rollup_state_category(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    # Summed by state and product first, so a best-seller meets its product as a few rows.
    sold = _fact_with_state(fact, customers).groupBy("customer_state", "product_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("price").alias("value"))
    rows = sold.join(products.select("product_id", "product_category_name_english"), on="product_id", how="left")
    agg = rows.rollup("customer_state", "product_category_name_english").agg(
        (F.grouping("customer_state") + F.grouping("product_category_name_english")).cast("int")
        .alias("grouping_level"),
        F.sum("n").alias("items"),
        round_money(F.sum("value")).alias("revenue"),
    )
    return agg.select("customer_state", "product_category_name_english", "grouping_level", "items", "revenue")


def basket_size_distribution(items: DataFrame) -> DataFrame:
    sizes = (
        items.select("order_id", "order_item_id").where(F.col("order_id").isNotNull()).distinct()
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("items_in_order"))
    )
    return sizes.groupBy("items_in_order").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought in one order, with the orders holding both.

    Orders hold few items, so the self-join on order_id emits a bounded number of pairs per
    order; the pair count is aggregated partially before its shuffle, so a best-selling
    product that pairs with many others spreads over many (a, b) groups.
    """
    held = items.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()
    a = held.select("order_id", F.col("product_id").alias("product_a"))
    b = held.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, on="order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def _buyer_orders(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    return current_orders.join(customers.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")


def repeat_customers(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_buyer = (
        _buyer_orders(current_orders, customers).select("customer_unique_id", "order_id").distinct()
        .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_buyer.agg(F.count(F.lit(1)).alias("buyers"),
                        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
    return agg.select("buyers", "repeat_buyers",
                      F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


def customer_rfm(current_orders: DataFrame, customers: DataFrame, rollup: DataFrame) -> DataFrame:
    as_of = current_orders.agg(F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1)).scalar()
    orders = _buyer_orders(current_orders, customers).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp")
    per_order = orders.groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_timestamp").alias("ts"))
    paid = per_order.join(rollup.select("order_id", "total_payment_value"), on="order_id", how="left")
    per_buyer = paid.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("orders"),
        F.max("ts").alias("last_purchase"),
        exact_sum("total_payment_value").alias("m"),
    )
    return per_buyer.select(
        "customer_unique_id", "orders", "last_purchase",
        F.datediff(as_of, F.to_date("last_purchase")).cast("int").alias("recency_days"),
        round_money("m").alias("monetary"),
    )


def cohort_retention(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    months = (
        _buyer_orders(current_orders.where(F.col("order_purchase_timestamp").isNotNull()), customers)
        .select("customer_unique_id",
                F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, on="customer_unique_id").select(
        "cohort_month", "customer_unique_id",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("buyers").alias("cohort_size"))
    return counts.join(sizes, on="cohort_month").select(
        "cohort_month", "month_offset", "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    total = payments.agg(exact_sum("payment_value")).scalar()
    per_order = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("payment_value").alias("v"))
    agg = per_order.groupBy("payment_type").agg(
        F.sum("n").alias("payments"),
        F.count(F.when(F.col("order_id").isNotNull(), 1)).alias("orders"),
        F.sum("v").alias("v"),
    )
    return agg.select(
        "payment_type", "payments", "orders",
        F.coalesce(round_money("v"), F.lit(0.0)).alias("value"),
        (F.col("v").cast("double") / total.cast("double")).alias("value_share"),
    )


def installments_profile(payments: DataFrame) -> DataFrame:
    card = payments.where(F.col("payment_type") == F.lit("credit_card"))
    agg = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        exact_sum("payment_value").alias("v"),
        F.count(exact("payment_value")).alias("nv"),
    )
    return agg.select(
        "payment_installments", "payments",
        F.when(F.col("nv") > 0, F.col("v").cast("double") / F.col("nv")).alias("avg_value"),
        round_money("v").alias("total_value"),
    )


def order_status_counts(current_orders: DataFrame) -> DataFrame:
    return current_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def weekday_hour_orders(current_orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return (
        current_orders.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def delivered_orders(current_orders: DataFrame) -> DataFrame:
    """Delivered current orders with both times known, flagged late or not."""
    late = F.coalesce(
        F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), F.lit(False))
    return current_orders.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).withColumn(LATE, late)


def delivery_performance_by_state(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    rows = delivered_orders(current_orders).join(
        customers.select("customer_id", "customer_state"), on="customer_id", how="inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(micros.cast("decimal(38,0)")).alias("us"),
        F.count(F.when(F.col(LATE), 1)).alias("late_orders"),
    )
    return agg.select(
        "customer_state", "delivered_orders",
        (F.col("us").cast("double") / F.col("delivered_orders") / F.lit(86_400_000_000.0)).alias("avg_delivery_days"),
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
    )


def late_delivery_by_month(current_orders: DataFrame) -> DataFrame:
    rows = delivered_orders(current_orders).withColumn(
        "month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                    F.count(F.when(F.col(LATE), 1)).alias("late_orders"))
    return agg.select("month", "delivered_orders", "late_orders",
                      (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def seller_late_delivery(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    sellers = items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    rows = delivered_orders(current_orders).select("order_id", LATE).join(sellers, on="order_id")
    agg = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                        F.count(F.when(F.col(LATE), 1)).alias("late_orders"))
    return agg.select("seller_id", "delivered_orders", "late_orders",
                      (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    cats = (
        with_category(items.select("order_id", "order_item_id", "product_id"), products)
        .select("order_id", "product_category_name_english").distinct()
    )
    rows = reviews.select("order_id", "review_score").join(cats, on="order_id", how="inner")
    return rows.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))


def review_score_vs_delay(reviews: DataFrame, current_orders: DataFrame) -> DataFrame:
    o = current_orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    d = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    bucket = (
        F.when(F.col("order_delivered_customer_date").isNull(), "not_delivered")
        .when(F.col("order_estimated_delivery_date").isNull(), "unknown")
        .when(d < 0, "early").when(d == 0, "on_time").when(d <= 7, "late_1_7").otherwise("late_8_plus")
    )
    rows = reviews.select("order_id", "review_score").join(o, on="order_id", how="inner")
    return rows.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))


# Points inside this box (degrees, inclusive) count toward a zip centroid.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    return (
        geolocation.where(inside & F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count(F.lit(1)).alias("points"), F.avg(lat).alias("lat"), F.avg(lng).alias("lng"))
    )


def seller_customer_distance(fact: DataFrame, customers: DataFrame, sellers: DataFrame,
                             centroids: DataFrame) -> DataFrame:
    pairs = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("order_id", "seller_id").agg(F.min("customer_id").alias("customer_id"))
    )
    cz = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("czip"))
    sz = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("szip"))
    cc = centroids.select(F.col("zip_code_prefix").alias("czip"), F.col("lat").alias("clat"), F.col("lng").alias("clng"))
    sc = centroids.select(F.col("zip_code_prefix").alias("szip"), F.col("lat").alias("slat"), F.col("lng").alias("slng"))
    rows = (pairs.join(cz, "customer_id", "left").join(sz, "seller_id", "left")
            .join(cc, "czip", "left").join(sc, "szip", "left"))
    return rows.select("order_id", "seller_id",
                       haversine_km(F.col("clat"), F.col("clng"), F.col("slat"), F.col("slng")).alias("distance_km"))


# Distance bands (km) for freight analysis: lower bounds, each band up to the next bound.
DISTANCE_BANDS = (0, 100, 500, 1000, 2000)


def freight_by_distance_band(fact: DataFrame, distances: DataFrame) -> DataFrame:
    """Items, freight per item and freight per kilometre by seller-to-customer distance band.

    Each fact row with a customer takes the distance of its (order_id, seller_id) pair;
    pairs without a distance form the band 'unknown'.
    """
    rows = fact.where(F.col("customer_id").isNotNull()).join(distances, ["order_id", "seller_id"], "left")
    d = F.col("distance_km")
    band = F.lit("unknown")
    for lo, hi in zip(DISTANCE_BANDS, DISTANCE_BANDS[1:] + (None,)):
        label = f"{lo}-{hi}" if hi is not None else f"{lo}+"
        cond = (d >= lo) & (d < hi) if hi is not None else (d >= lo)
        band = F.when(d.isNotNull() & cond, F.lit(label)).otherwise(band)
    agg = rows.groupBy(band.alias("distance_band")).agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum("freight_value").alias("fr"),
        F.count(exact("freight_value")).alias("nf"),
        F.sum(F.when(F.col("freight_value").isNotNull() & ~F.isnan("freight_value"), d)).alias("km"),
    )
    return agg.select(
        "distance_band", "items",
        round_money("fr").alias("freight"),
        F.when(F.col("nf") > 0, F.col("fr").cast("double") / F.col("nf")).alias("freight_per_item"),
        F.when(F.col("km") > 0, F.col("fr").cast("double") / F.col("km")).alias("freight_per_km"),
    )


def review_answer_latency(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews with both times, mean and maximum hours from creation to answer."""
    hours = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3600.0
    timed = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))


def category_seasonality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category, year and calendar month: items sold and their share of the
    category's items that year (purchases with a readable time)."""
    rows = with_category(fact.where(F.col("order_purchase_timestamp").isNotNull()), products)
    ts = F.col("order_purchase_timestamp")
    monthly = rows.groupBy("product_category_name_english", F.year(ts).alias("year"),
                           F.month(ts).alias("month")).agg(F.count(F.lit(1)).alias("items"))
    yearly = monthly.groupBy("product_category_name_english", "year").agg(F.sum("items").alias("year_items")) \
        .select(F.col("product_category_name_english").alias("__c"), F.col("year").alias("__y"), "year_items")
    joined = monthly.join(yearly, F.col("product_category_name_english").eqNullSafe(F.col("__c"))
                          & (F.col("year") == F.col("__y")))
    return joined.select("product_category_name_english", F.col("year").cast("int").alias("year"),
                         F.col("month").cast("int").alias("month"), "items",
                         (F.col("items") / F.col("year_items")).alias("share"))


# ---- jobs over a folder of source tables -------------------------------------------------

def top_states_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the five customer states with the most item revenue."""
    lake = Lake(spark, root)
    return top_states_by_revenue(lake.fact_order_items(), lake.dim_customers())


def revenue_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return revenue_by_state(lake.fact_order_items(), lake.dim_customers())


def average_order_value_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return average_order_value_by_state(lake.fact_order_items(), lake.dim_customers())


def freight_ratio_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return freight_ratio_by_state(lake.fact_order_items(), lake.dim_customers())


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(Lake(spark, root).fact_order_items())


def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return revenue_by_category(lake.fact_order_items(), lake.dim_products())


def top_sellers_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sellers_by_revenue(Lake(spark, root).fact_order_items())


def seller_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_scorecard(Lake(spark, root).fact_order_items())


def seller_rank_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return seller_rank_by_state(lake.fact_order_items(), lake.seller_states())


def running_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return running_daily_revenue(Lake(spark, root).fact_order_items())


def revenue_rollup_state_category_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return revenue_rollup_state_category(lake.fact_order_items(), lake.dim_customers(), lake.dim_products())


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(Lake(spark, root).silver("order_items"))


def product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs(Lake(spark, root).silver("order_items"))


def repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return repeat_customers(lake.orders_current_state(), lake.dim_customers())


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customer_rfm(drop_seq(lake.orders_current_state()), lake.dim_customers(), lake.payments_rollup())


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return cohort_retention(lake.orders_current_state(), lake.dim_customers())


def payment_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_type_mix(Lake(spark, root).silver("order_payments"))


def installments_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return installments_profile(Lake(spark, root).silver("order_payments"))


def order_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_counts(Lake(spark, root).orders_current_state())


def weekday_hour_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_orders(Lake(spark, root).orders_current_state())


def delivery_performance_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return delivery_performance_by_state(lake.orders_current_state(), lake.dim_customers())


def late_delivery_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery_by_month(Lake(spark, root).orders_current_state())


def seller_late_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return seller_late_delivery(lake.orders_current_state(), lake.silver("order_items"))


def review_score_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return review_score_by_category(lake.silver("order_reviews"), lake.silver("order_items"), lake.dim_products())


def review_score_vs_delay_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return review_score_vs_delay(lake.silver("order_reviews"), lake.orders_current_state())


def zip_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    return zip_centroids(Lake(spark, root).silver("geolocation"))


def seller_customer_distance_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return seller_customer_distance(lake.fact_order_items(), lake.dim_customers(), lake.seller_states(),
                                    zip_centroids(lake.silver("geolocation")))


# ---- the same results as DuckDB SQL (over the layer CTEs of auric.plans.retail) -----------

_M = "CAST(round(sum(CAST({c} AS DECIMAL(28,8))), 2) AS DOUBLE)"
_PRICE = _M.format(c="price")
_FREIGHT = _M.format(c="freight_value")
_FS = "fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id"

REVENUE_BY_STATE_SQL = f"""WITH {_G}
SELECT c.customer_state, count(*) AS num_order_items, {_PRICE} AS total_revenue
FROM {_FS} GROUP BY c.customer_state"""

TOP_STATES_BY_REVENUE_SQL = f"""{REVENUE_BY_STATE_SQL}
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 5"""

AVERAGE_ORDER_VALUE_BY_STATE_SQL = f"""WITH {_G}
SELECT c.customer_state, count(DISTINCT f.order_id) AS orders, {_PRICE} AS revenue,
       CAST(round(sum(CAST(price AS DECIMAL(28,8))) / count(DISTINCT f.order_id), 2) AS DOUBLE) AS avg_order_value
FROM {_FS} GROUP BY c.customer_state"""

FREIGHT_RATIO_BY_STATE_SQL = f"""WITH {_G}
SELECT c.customer_state, {_PRICE} AS price_total, {_FREIGHT} AS freight_total,
       CASE WHEN sum(CAST(price AS DECIMAL(28,8))) <> 0 THEN
         CAST(sum(CAST(freight_value AS DECIMAL(28,8))) AS DOUBLE) / CAST(sum(CAST(price AS DECIMAL(28,8))) AS DOUBLE) END
         AS freight_ratio
FROM {_FS} GROUP BY c.customer_state"""

MONTHLY_REVENUE_SQL = f"""WITH {_G}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS items, {_PRICE} AS revenue, {_FREIGHT} AS freight
FROM fact_order_items WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {_G}
SELECT p.product_category_name_english, count(*) AS items, count(DISTINCT f.order_id) AS orders, {_PRICE} AS revenue
FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id GROUP BY 1"""

_SELLERS = f"""SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, {_PRICE} AS revenue
FROM fact_order_items GROUP BY seller_id"""

TOP_SELLERS_BY_REVENUE_SQL = f"""WITH {_G}
{_SELLERS} ORDER BY revenue DESC NULLS LAST, seller_id ASC NULLS LAST LIMIT 10"""

SELLER_SCORECARD_SQL = f"""WITH {_G}
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, {_PRICE} AS revenue,
       {_FREIGHT} AS freight,
       CAST(sum(CAST(price AS DECIMAL(28,8))) AS DOUBLE) / count(price) AS avg_price,
       min(order_purchase_timestamp) AS first_sale, max(order_purchase_timestamp) AS last_sale
FROM fact_order_items GROUP BY seller_id"""

SELLER_RANK_BY_STATE_SQL = f"""WITH {_G},
rev AS (SELECT seller_id, sum(CAST(price AS DECIMAL(28,8))) AS r FROM fact_order_items GROUP BY seller_id),
ranked AS (SELECT s.seller_state, rev.seller_id, rev.r,
  row_number() OVER (PARTITION BY s.seller_state ORDER BY rev.r DESC NULLS LAST, rev.seller_id ASC NULLS LAST) AS k
  FROM rev JOIN seller_states s ON rev.seller_id = s.seller_id)
SELECT seller_state, CAST(k AS INTEGER) AS rank, seller_id, CAST(round(r, 2) AS DOUBLE) AS revenue
FROM ranked WHERE k <= 3"""

RUNNING_DAILY_REVENUE_SQL = f"""WITH {_G},
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day,
             coalesce(sum(CAST(price AS DECIMAL(28,8))), 0) AS r
      FROM fact_order_items WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT day, CAST(round(r, 2) AS DOUBLE) AS revenue,
       CAST(round(sum(r) OVER (ORDER BY day), 2) AS DOUBLE) AS revenue_to_date FROM d"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = f"""WITH {_G}
SELECT c.customer_state, p.product_category_name_english,
       CAST(grouping(c.customer_state) + grouping(p.product_category_name_english) AS INTEGER) AS grouping_level,
       count(*) AS items, {_PRICE} AS revenue
FROM {_FS} LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY ROLLUP (c.customer_state, p.product_category_name_english)"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {_G},
s AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM silver_order_items
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT n AS items_in_order, count(*) AS orders FROM s GROUP BY n"""

PRODUCT_PAIRS_SQL = f"""WITH {_G},
h AS (SELECT DISTINCT order_id, product_id FROM silver_order_items
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3"""

_BUYERS = """orders_current_state o JOIN dim_customers c ON o.customer_id = c.customer_id"""

REPEAT_CUSTOMERS_SQL = f"""WITH {_G},
b AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n FROM {_BUYERS} GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END AS repeat_share FROM b"""

CUSTOMER_RFM_SQL = f"""WITH {_G},
as_of_day AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 AS d FROM orders_current_state),
bo AS (SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp FROM {_BUYERS})
SELECT bo.customer_unique_id, count(DISTINCT bo.order_id) AS orders, max(order_purchase_timestamp) AS last_purchase,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), (SELECT d FROM as_of_day)) AS INTEGER) AS recency_days,
       CAST(round(sum(CAST(p.total_payment_value AS DECIMAL(28,8))), 2) AS DOUBLE) AS monetary
FROM bo LEFT JOIN payments_rollup p ON bo.order_id = p.order_id GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {_G},
m AS (SELECT DISTINCT c.customer_unique_id AS b, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
      FROM {_BUYERS} WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT b, min(month) AS cohort_month FROM m GROUP BY b),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset, m.b
      FROM m JOIN f ON m.b = f.b),
g AS (SELECT cohort_month, month_offset, count(DISTINCT b) AS buyers FROM a GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, g.buyers, s.buyers AS cohort_size, g.buyers / s.buyers AS retention
FROM g JOIN g s ON g.cohort_month = s.cohort_month AND s.month_offset = 0"""

PAYMENT_TYPE_MIX_SQL = f"""WITH {_G},
t AS (SELECT sum(CAST(payment_value AS DECIMAL(28,8))) AS v FROM silver_order_payments)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       coalesce(CAST(round(sum(CAST(payment_value AS DECIMAL(28,8))), 2) AS DOUBLE), 0.0) AS value,
       CAST(sum(CAST(payment_value AS DECIMAL(28,8))) AS DOUBLE) / CAST((SELECT v FROM t) AS DOUBLE) AS value_share
FROM silver_order_payments GROUP BY payment_type"""

INSTALLMENTS_PROFILE_SQL = f"""WITH {_G}
SELECT payment_installments, count(*) AS payments,
       CAST(sum(CAST(payment_value AS DECIMAL(28,8))) AS DOUBLE) / count(payment_value) AS avg_value,
       CAST(round(sum(CAST(payment_value AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_value
FROM silver_order_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments"""

ORDER_STATUS_COUNTS_SQL = f"""WITH {_G}
SELECT order_status, count(*) AS orders FROM orders_current_state GROUP BY order_status"""

WEEKDAY_HOUR_ORDERS_SQL = f"""WITH {_G}
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders
FROM orders_current_state WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""

_DELIVERED = """(SELECT *, coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), false) AS late
  FROM orders_current_state WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL)"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""WITH {_G}
SELECT c.customer_state, count(*) AS delivered_orders,
       CAST(sum(CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS HUGEINT)) AS DOUBLE)
         / count(*) / 86400000000.0 AS avg_delivery_days,
       count(*) FILTER (WHERE late) AS late_orders, (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM {_DELIVERED} o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1"""

LATE_DELIVERY_BY_MONTH_SQL = f"""WITH {_G}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders, (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM {_DELIVERED} GROUP BY 1"""

SELLER_LATE_DELIVERY_SQL = f"""WITH {_G},
s AS (SELECT DISTINCT order_id, seller_id FROM silver_order_items WHERE seller_id IS NOT NULL)
SELECT s.seller_id, count(DISTINCT o.order_id) AS delivered_orders,
       count(DISTINCT o.order_id) FILTER (WHERE late) AS late_orders,
       (count(DISTINCT o.order_id) FILTER (WHERE late)) / count(DISTINCT o.order_id) AS late_share
FROM {_DELIVERED} o JOIN s ON o.order_id = s.order_id GROUP BY 1"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""WITH {_G},
oc AS (SELECT DISTINCT i.order_id, p.product_category_name_english
       FROM silver_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id)
SELECT oc.product_category_name_english, count(*) AS reviews, avg(r.review_score) AS avg_score
FROM silver_order_reviews r JOIN oc ON r.order_id = oc.order_id GROUP BY 1"""

REVIEW_SCORE_VS_DELAY_SQL = f"""WITH {_G}
SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered'
            WHEN o.order_estimated_delivery_date IS NULL THEN 'unknown'
            WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) < 0 THEN 'early'
            WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) = 0 THEN 'on_time'
            WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) <= 7 THEN 'late_1_7'
            ELSE 'late_8_plus' END AS delay_bucket,
       count(*) AS reviews, avg(r.review_score) AS avg_score
FROM silver_order_reviews r JOIN orders_current_state o ON r.order_id = o.order_id GROUP BY 1"""

_ZIP_CENTROIDS = """SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM silver_geolocation
WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
  AND geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1"""

ZIP_CENTROIDS_SQL = f"WITH {_G}\n{_ZIP_CENTROIDS}"

SELLER_CUSTOMER_DISTANCE_SQL = f"""WITH {_G},
zc AS ({_ZIP_CENTROIDS}),
pr AS (SELECT order_id, seller_id, min(customer_id) AS customer_id FROM fact_order_items
       WHERE customer_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT pr.order_id, pr.seller_id, radians(a.lat) AS p1, radians(b.lat) AS p2,
             radians(b.lat) - radians(a.lat) AS dlat, radians(b.lng) - radians(a.lng) AS dlng
      FROM pr LEFT JOIN dim_customers c ON pr.customer_id = c.customer_id
      LEFT JOIN seller_states s ON pr.seller_id = s.seller_id
      LEFT JOIN zc a ON c.customer_zip_code_prefix = a.zip_code_prefix
      LEFT JOIN zc b ON s.seller_zip_code_prefix = b.zip_code_prefix)
SELECT order_id, seller_id,
       2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlng / 2), 2)))) AS distance_km
FROM x"""


def freight_by_distance_band_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    fact = lake.fact_order_items()
    distances = seller_customer_distance(fact, lake.dim_customers(), lake.seller_states(),
                                         zip_centroids(lake.silver("geolocation")))
    return freight_by_distance_band(fact, distances)


def review_answer_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return review_answer_latency(Lake(spark, root).silver("order_reviews"))


FREIGHT_BY_DISTANCE_BAND_SQL = f"""WITH {_G},
zc AS ({_ZIP_CENTROIDS}),
pr AS (SELECT order_id, seller_id, min(customer_id) AS customer_id FROM fact_order_items
       WHERE customer_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT pr.order_id, pr.seller_id, radians(a.lat) AS p1, radians(b.lat) AS p2,
             radians(b.lat) - radians(a.lat) AS dlat, radians(b.lng) - radians(a.lng) AS dlng
      FROM pr LEFT JOIN dim_customers c ON pr.customer_id = c.customer_id
      LEFT JOIN seller_states s ON pr.seller_id = s.seller_id
      LEFT JOIN zc a ON c.customer_zip_code_prefix = a.zip_code_prefix
      LEFT JOIN zc b ON s.seller_zip_code_prefix = b.zip_code_prefix),
dist AS (SELECT order_id, seller_id,
       2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlng / 2), 2)))) AS d
       FROM x),
r AS (SELECT f.freight_value, dist.d,
        CASE WHEN dist.d IS NULL THEN 'unknown' WHEN dist.d >= 2000 THEN '2000+' WHEN dist.d >= 1000 THEN '1000-2000'
             WHEN dist.d >= 500 THEN '500-1000' WHEN dist.d >= 100 THEN '100-500' WHEN dist.d >= 0 THEN '0-100'
             ELSE 'unknown' END AS distance_band
      FROM fact_order_items f LEFT JOIN dist ON f.order_id = dist.order_id AND f.seller_id = dist.seller_id
      WHERE f.customer_id IS NOT NULL)
SELECT distance_band, count(*) AS items, {_FREIGHT} AS freight,
       CAST(sum(CAST(freight_value AS DECIMAL(28,8))) AS DOUBLE) / count(freight_value) AS freight_per_item,
       CASE WHEN sum(d) FILTER (WHERE freight_value IS NOT NULL) > 0 THEN
         CAST(sum(CAST(freight_value AS DECIMAL(28,8))) AS DOUBLE) / sum(d) FILTER (WHERE freight_value IS NOT NULL) END
         AS freight_per_km
FROM r GROUP BY 1"""

REVIEW_ANSWER_LATENCY_SQL = f"""WITH {_G}
SELECT review_score, count(*) AS reviews,
       avg(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS avg_hours,
       max(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS max_hours
FROM silver_order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY 1"""


def category_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return category_seasonality(lake.fact_order_items(), lake.dim_products())


CATEGORY_SEASONALITY_SQL = f"""WITH {_G},
m AS (SELECT p.product_category_name_english AS c, CAST(year(f.order_purchase_timestamp) AS INTEGER) AS year,
             CAST(month(f.order_purchase_timestamp) AS INTEGER) AS month, count(*) AS items
      FROM fact_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
      WHERE f.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT c AS product_category_name_english, year, month, items,
       items / sum(items) OVER (PARTITION BY c, year) AS share
FROM m"""
