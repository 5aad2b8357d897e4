"""Daily counts and split payments, worked by hand on rows made up for the tests."""

import datetime as dt

from auric.plans.daily import active_buyers_daily, order_backlog_daily
from auric.plans.order_history import item_payments


def day(n, month=1):
    return dt.date(2024, month, n)


def test_backlog(spark):
    orders = spark.createDataFrame([
        ("shipped", "2024-01-01 23:00:00", "2024-01-02 01:00:00", None, "2024-01-02 00:00:00"),
        ("delivered", "2024-01-01 10:00:00", None, "2024-01-03 00:00:00", None),
        ("delivered", "2024-01-04 10:00:00", None, "2024-01-04 11:00:00", None),   # delivered the same day: never open
        ("delivered", "2024-01-09 10:00:00", None, None, None),                    # left out
        ("Canceled", "2023-01-01 10:00:00", None, None, None),                     # left out
    ], "order_status string, order_purchase_timestamp string, order_delivered_carrier_date string, "
       "order_delivered_customer_date string, order_estimated_delivery_date string")
    assert sorted(map(tuple, order_backlog_daily(orders).collect())) == [
        (day(1), 2, 0, 0), (day(2), 2, 1, 0), (day(3), 1, 1, 1), (day(4), 1, 1, 1)]
    assert order_backlog_daily(orders.limit(0)).collect() == []


def test_active_buyers(spark):
    customers = spark.createDataFrame([("c1", "u", "SP"), ("c2", "u", "SP"), ("c3", "u", None)],
                                      "customer_id string, customer_unique_id string, customer_state string")
    orders = spark.createDataFrame([("c1", "2024-01-01 10:00:00"), ("c2", "2024-01-05 10:00:00"), ("c3", "2024-05-01 00:00:00"),
                                    ("unknown", "2024-09-01 00:00:00")], "customer_id string, order_purchase_timestamp string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in active_buyers_daily(orders, customers).collect()}
    assert got["SP", day(1)] == got["SP", day(11)] == (1, 1, 1)
    assert got["SP", day(12)] == got["SP", day(3, 2)] == (0, 1, 1)
    assert got["SP", day(4, 2)] == got["SP", day(3, 4)] == (0, 0, 1)
    assert got[None, day(1, 5)] == (1, 1, 1)
    assert len(got) == 31 + 29 + 31 + 3 + 1


def test_payments_are_split_to_the_cent(spark):
    items = spark.createDataFrame([
        ("a", 1, 1.0, None), ("a", 2, 0.5, 0.5), ("a", 3, 1.0, 0.0),   # 10 over three equal items
        ("b", 1, -5.0, 0.0), ("b", 2, None, None),                     # nothing due: equal shares
        ("c", 1, 3.0, 0.0), ("c", 2, 1.0, 0.0), ("d", 1, 2.0, 0.0),
    ], "order_id string, order_item_id long, price double, freight_value double").selectExpr("*", "'p' product_id", "'s' seller_id")
    rollup = spark.createDataFrame([("a", 10.0), ("b", 0.03), ("c", 0.0)], "order_id string, total_payment_value double")
    got = {(r["order_id"], r["order_item_id"]): (r["amount_due"], r["amount_paid"]) for r in item_payments(items, rollup).collect()}
    assert got == {("a", 1): (1.0, 3.34), ("a", 2): (1.0, 3.33), ("a", 3): (1.0, 3.33), ("b", 1): (-5.0, 0.02),
                   ("b", 2): (0.0, 0.01), ("c", 1): (3.0, 0.0), ("c", 2): (1.0, 0.0), ("d", 1): (2.0, None)}
