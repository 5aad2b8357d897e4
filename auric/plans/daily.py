"""Counts for every calendar day: open orders and active buyers.

An order is open, and a buyer counts as active, over a span of days.  A span adds one on its first day
and takes it away on the day after its last, so all spans shrink to one row per day and group before
they are summed up along the calendar.  No span is ever spread out over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auric.plans.retail import GOLD_LAYER_SQL as _G
from auric.plans.retail import Lake

#: Lengths in days of the windows in which buyers are counted.
WINDOWS = (7, 30, 90)


def spans_per_day(rows: DataFrame, spans: dict[str, tuple[Column, Column]], last: Column, since: Column,
                  by: Sequence[str] = ()) -> DataFrame:
    """For each day the spans that cover it, one column for each name in ``spans``.

    A row has one span of each name, from its first day up to, not including, its end; a null end is
    open, and a null first day or one that isn't before the end is no span.  Days run from the first
    ``since`` of each group to ``last``.
    """
    def change(day: Column, **changed: Column) -> Column:
        return F.struct(day.alias("day"), *[changed.get(n, F.lit(0)).cast("long").alias(n) for n in spans])

    changes = []
    for name, (start, end) in spans.items():
        real = start.isNotNull() & (end.isNull() | (start < end))
        changes += [F.when(real, change(start, **{name: F.lit(1)})), F.when(real, change(end, **{name: F.lit(-1)}))]
    sums = rows.select(*by, F.explode(F.array(*changes)).alias("c")).where("c.day is not null").groupBy(*by, "c.day").agg(
        *[F.sum(f"c.{n}").alias(n) for n in spans])
    calendar = rows.groupBy(*by).agg(F.min(since).alias("first")).where("first is not null").select(
        *by, F.explode(F.sequence("first", last)).alias("day"), *[F.lit(0).cast("long").alias(n) for n in spans])
    daily = sums.where(F.col("day") <= last).unionByName(calendar).groupBy(*by, "day").agg(*[F.sum(n).alias(n) for n in spans])
    # One row per day and group: as long as the calendar, however many orders there are.
    so_far = Window.partitionBy(*by).orderBy("day")
    return daily.select(*by, "day", *[F.sum(n).over(so_far).alias(n) for n in spans])


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders open, with the carrier and overdue at the end of each day, from current orders.

    Canceled and unavailable orders are left out, and delivered ones without a delivery date.
    """
    status = F.lower("order_status")
    known = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce(
        status.isin("canceled", "unavailable") | ((status == "delivered") & F.col("order_delivered_customer_date").isNull()),
        F.lit(False))).select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_delivered_carrier_date").alias("sent"),
        F.to_date("order_delivered_customer_date").alias("delivered"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"))
    bought, delivered = F.col("bought"), F.col("delivered")

    def since(day: str) -> Column:
        return F.when(F.col(day).isNotNull(), F.greatest(day, "bought"))

    return spans_per_day(known, {"open_orders": (bought, delivered), "with_carrier": (since("sent"), delivered),
                                 "overdue": (since("late"), delivered)}, known.agg(F.max("bought")).scalar(), bought)


def active_buyers_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers of the last 7, 30 and 90 days for every day and state."""
    days = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(customers, "customer_id").select(
        F.col("customer_state").alias("state"), F.col("customer_unique_id").alias("buyer"),
        F.to_date("order_purchase_timestamp").alias("day")).distinct()
    # A buyer counts until the window has passed or the next purchase takes over.
    after = F.lead("day").over(Window.partitionBy("state", "buyer").orderBy("day"))
    visits = days.where("buyer is not null").withColumn("next", after)
    spans = {f"buyers_{n}": (F.col("day"), F.least(F.date_add("day", n), "next")) for n in WINDOWS}
    counts = spans_per_day(visits, spans, days.agg(F.max("day")).scalar(), F.col("day"), ["state"])
    return counts.where(F.col(f"buyers_{WINDOWS[-1]}") > 0)


def order_backlog_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return order_backlog_daily(Lake(spark, root).orders_current_state())


def active_buyers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return active_buyers_daily(lake.orders_current_state(), lake.dim_customers())


# ---- the same results as DuckDB SQL, day by day ------------------------------------------------

ORDER_BACKLOG_DAILY_SQL = f"""WITH {_G},
o AS (SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_delivered_carrier_date AS DATE) AS c,
             CAST(order_delivered_customer_date AS DATE) AS d, CAST(order_estimated_delivery_date AS DATE) AS e
      FROM orders_current_state WHERE order_purchase_timestamp IS NOT NULL
        AND lower(order_status) NOT IN ('canceled', 'unavailable')
        AND NOT (lower(order_status) = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(p) AS open_orders, count(p) FILTER (WHERE c <= day) AS with_carrier, count(p) FILTER (WHERE e < day) AS overdue
FROM days LEFT JOIN o ON p <= day AND (d > day OR d IS NULL) GROUP BY day"""

ACTIVE_BUYERS_DAILY_SQL = f"""WITH {_G},
b AS (SELECT DISTINCT c.customer_state AS state, c.customer_unique_id AS buyer, CAST(o.order_purchase_timestamp AS DATE) AS p
      FROM orders_current_state o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT state, day, count(DISTINCT buyer) FILTER (WHERE p > day - 7) AS buyers_7,
       count(DISTINCT buyer) FILTER (WHERE p > day - 30) AS buyers_30, count(DISTINCT buyer) AS buyers_90
FROM days JOIN b ON p <= day AND p > day - 90 GROUP BY state, day HAVING count(DISTINCT buyer) > 0"""
