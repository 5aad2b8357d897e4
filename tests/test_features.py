"""Purchase-time features on hand-worked rows."""

from datetime import datetime

from auric.plans.features import purchase_time_features
from tests.conftest import spark_rows


def day(n, hour=0):
    return datetime(2022, 1, n, hour)


def test_only_the_past_of_other_orders_counts(spark):
    # Made up for the test: order, customer, bought, delivered, promised.
    orders = spark.createDataFrame([
        ("a", "c1", day(1), day(5, 9), day(5)),       # on its promised day: not late
        ("b", "c2", day(5, 9), day(7), day(6)),       # bought the moment a arrives; late
        ("c", "c1", day(8), day(2), None),            # arrives before it is bought
        ("d", "c1", day(8), None, day(9)),
        ("e", "c9", day(9), None, None),              # no such customer
        ("f", "c3", None, day(1), None),              # no purchase time
    ], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
       "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2")], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(o, "s") for o in "aabcdef"] + [("d", "t")], "order_id string, seller_id string")
    reviews = spark.createDataFrame([("a", 5, day(6)), ("a", 2, day(8)), ("c", 1, day(3))],
                                    "order_id string, review_score long, review_answer_timestamp timestamp_ntz")
    got = {r[:2]: r[2:] for r in spark_rows(purchase_time_features(orders, customers, items, reviews))}
    assert got == {
        ("a", "s"): (0, None, 0, None, None),
        ("b", "s"): (1, 4.375, 1, 0.0, 1.0),
        ("c", "s"): (2, 2.625, 2, 0.5, 5.0),
        ("d", "s"): (2, 2.625, 3, 1 / 3, 3.0),
        ("d", "t"): (2, 2.625, 0, None, None),
    }
