"""Gold layer and flagship on a hand-sized marketplace (tests/helpers.py)."""

import datetime as dt

import pytest

from auric.plans import analytics, order_history, quality
from auric.plans.retail import Lake
from tests.helpers import write_fixture


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))
    return Lake(spark, write_fixture(spark, root))


def test_silver_counts(lake):
    counts = {t: lake.silver(t).count() for t in ("order_items", "shop_orders", "order_payments",
                                                  "shop_customers", "products", "category_names")}
    assert counts == {"order_items": 7, "shop_orders": 6, "order_payments": 5, "shop_customers": 5,
                      "products": 4, "category_names": 3}


def test_payments_rollup(lake):
    got = {r["order_id"]: (r["total_payment_value"], r["payment_type"]) for r in lake.payments_rollup().collect()}
    assert got == {"o1": (30.5, "voucher"), "o2": (10.5, "credit_card"), "o4": (0.0, "credit_card")}


def test_fact_order_items_grain(lake):
    fact = lake.fact_order_items()
    assert fact.columns == ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                            "freight_value", "customer_id", "order_status", "order_purchase_timestamp",
                            "order_delivered_customer_date", "total_payment_value", "payment_type"]
    rows = fact.collect()
    assert len(rows) == 9  # o2 has two order rows, so each of its two item rows appears twice
    orphan = [r for r in rows if r["order_id"] == "o9"][0]
    assert orphan["customer_id"] is None and orphan["total_payment_value"] is None
    o3 = [r for r in rows if r["order_id"] == "o3"][0]
    assert o3["order_purchase_timestamp"] is None and o3["total_payment_value"] is None
    assert sorted(r["order_status"] for r in rows if r["order_id"] == "o2") == ["canceled"] * 2 + ["delivered"] * 2


def test_fact_current_orders_has_one_row_per_item(lake):
    rows = lake.fact_current_orders().collect()
    assert len(rows) == 7
    assert {r["order_status"] for r in rows if r["order_id"] == "o2"} == {"delivered"}


def test_dimensions_keep_first_rows(lake):
    customers = {r["customer_id"]: (r["customer_state"], r["customer_city"]) for r in lake.dim_customers().collect()}
    assert customers == {"c1": ("SP", "Sao Paulo"), "c2": ("MG", "Belo\tHorizonte"), "c3": (None, "Salvador"),
                         "c4": ("BA", "Salvador")}
    products = {r["product_id"]: (r["product_category_name"], r["product_category_name_english"])
                for r in lake.dim_products().collect()}
    assert products == {"p1": ("livros", "books"), "p2": ("moveis", "furniture"), "p3": ("outros", None),
                        "p4": (None, None)}


def test_flagship_order_and_nulls(lake):
    rows = [tuple(r) for r in analytics.top_states_by_revenue(lake.fact_order_items(), lake.dim_customers()).collect()]
    assert rows == [("SP", 2, 30.5), ("MG", 4, 21.0), (None, 1, 7.0), ("BA", 1, None)]


def test_flagship_tie_breaks_by_state(spark, tmp_path):
    from tests.helpers import write_source

    root = str(tmp_path)
    write_source(spark, root, "order_items", [(f"o{i}", 1, "p", "s", "2022-01-01 00:00:00", 1.0, 0.0) for i in range(7)])
    write_source(spark, root, "shop_orders", [(f"o{i}", f"c{i}", "delivered", "2022-01-01 00:00:00", None, None, None,
                                               "2022-01-02 00:00:00") for i in range(7)])
    write_source(spark, root, "order_payments", [])
    write_source(spark, root, "shop_customers", [(f"c{i}", f"u{i}", 1, "x", s) for i, s in enumerate("GFEDCBA")])
    rows = analytics.top_states_by_revenue_job(spark, root).collect()
    assert [r["customer_state"] for r in rows] == ["A", "B", "C", "D", "E"]


def test_current_state_and_status_counts(lake):
    counts = {r["order_status"]: r["orders"] for r in analytics.order_status_counts(lake.orders_current_state()).collect()}
    assert counts == {"delivered": 2, "shipped": 1, "DELIVERED": 1, "created": 1}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cohort_retention_by_hand(lake):
    jan, feb = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    assert rows(analytics.cohort_retention(lake.orders_current_state(), lake.dim_customers())) == [
        (jan, 0, 1, 1, 1.0), (jan, 3, 1, 1, 1.0), (jan, 9, 1, 1, 1.0), (feb, 0, 1, 1, 1.0)]


def test_customer_rfm_by_hand(lake):
    assert rows(analytics.customer_rfm(lake.orders_current_state(), lake.dim_customers(), lake.payments_rollup())) == [
        ("u1", 3, dt.datetime(2022, 10, 15), 1, 30.5), ("u2", 1, dt.datetime(2022, 2, 1, 9, 30), 257, 10.5),
        ("u3", 1, None, None, None)]


def test_revenue_rollup_by_hand(lake):
    got = analytics.revenue_rollup_state_category(lake.fact_order_items(), lake.dim_customers(), lake.dim_products())
    assert rows(got) == sorted([
        ("SP", "books", 0, 1, 10.0), ("SP", "furniture", 0, 1, 20.5), ("SP", None, 1, 2, 30.5),
        ("MG", "books", 0, 4, 21.0), ("MG", None, 1, 4, 21.0), (None, None, 0, 1, 7.0), (None, None, 1, 1, 7.0),
        ("BA", None, 0, 1, None), ("BA", None, 1, 1, None), (None, None, 2, 8, 58.5)], key=str)


def test_seller_late_delivery_by_hand(lake):
    # "DELIVERED" is another status, so the late order o4 does not count.
    assert rows(analytics.seller_late_delivery(lake.orders_current_state(), lake.silver("order_items"))) == [
        ("s1", 2, 0, 0.0), ("s2", 1, 0, 0.0)]


def test_payment_reconciliation_by_hand(lake):
    # o1: 10 + 1 + 20.5 + 2 against 30.5; o2 is paid in full; o4: freight of 3 without a payment.
    assert rows(quality.payment_reconciliation(lake.silver("order_items"), lake.payments_rollup())) == [
        ("o1", 33.5, 30.5, -3.0), ("o4", 3.0, 0.0, -3.0)]


def test_buyer_history_by_hand(lake):
    got = order_history.dim_buyers_history(lake.orders_current_state(), lake.dim_customers())
    moved = dt.datetime(2022, 10, 15)
    assert rows(got) == [
        ("u1", 1, 1508, "Sao Paulo", "SP", dt.datetime(2022, 1, 1, 10), moved, False),
        ("u1", 2, 50000, "Salvador", "BA", moved, None, True),
        ("u2", 1, 30000, "Belo\tHorizonte", "MG", dt.datetime(2022, 2, 1, 9, 30), None, True)]
