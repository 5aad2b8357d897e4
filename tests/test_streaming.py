import os
import time

import pytest

from auric.plans.retail import Lake
from auric.sources.tables import read_table
from auric.streaming import jobs, orders
from tests.helpers import write_fixture

HEADER = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
          "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n")


ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
PAYMENT_HEADER = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"


def _land(folder, name, rows, header=HEADER):
    # Made-up order exports; each file lands after the previous one.
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "".join(rows))
    stamp = time.time()
    os.utime(path, (stamp, stamp))
    time.sleep(0.02)


def test_order_upsert_survives_a_restart_and_keeps_latest_rows(spark, tmp_path):
    landing, state, ck = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ck")
    _land(landing, "part-000.csv", [
        "o1,c1,shipped,2022-01-01 10:00:00,,,,2022-01-10 00:00:00\n",
        "o2,c2, created ,2022-01-02 10:00:00,,,,2022-01-12 00:00:00\n",
    ])
    orders.follow_orders(spark, state, ck, landing)
    _land(landing, "part-001.csv", [
        "o1,c1,delivered,2022-01-01 10:00:00,,,2022-01-08 09:00:00,2022-01-10 00:00:00\n",
        "o3,c3,canceled,n/d,,,,2022-01-15 00:00:00\n",
        "o1,c1,delivered,2022-01-01 10:00:00,,,2022-01-08 09:00:00,2022-01-10 00:00:00\n",
    ])
    orders.follow_orders(spark, state, ck, landing)
    orders.follow_orders(spark, state, ck, landing)  # nothing new: no change
    current = {r["order_id"]: (r["order_status"], r["order_purchase_timestamp"])
               for r in orders.current_orders(spark, state).collect()}
    assert set(current) == {"o1", "o2", "o3"}
    assert current["o1"][0] == "delivered"
    assert current["o2"][0] == "created"
    assert current["o3"] == ("canceled", None)


def test_dedup_stream_emits_each_distinct_row_once(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    os.makedirs(landing)
    for i, body in enumerate(["a,1,p,s,2022-01-01 00:00:00,1.0,0.5\na,1,p,s,2022-01-01 00:00:00,1.0,0.5\n",
                              "a,1,p,s,2022-01-01 00:00:00,1.0,0.5\na ,1,p,s,2022-01-01 00:00:00,1.0,0.5\n"]):
        with open(os.path.join(landing, f"f{i}.csv"), "w", encoding="utf-8") as f:
            f.write(header + body)
        jobs.dedup_items(spark, landing, out, ck)
    rows = sorted(r["order_id"] for r in read_table(spark, out).collect())
    assert rows == ["a", "a "]


def _order(order_id, status, carrier="", promised="2022-01-10"):
    return f"{order_id},c,{status},2022-01-{20 if order_id == 'new' else 11} 10:00:00,,{carrier},,{promised} 00:00:00\n"


def test_an_exact_copy_keeps_its_first_place(spark, tmp_path):
    landing, changes, ck = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ck")
    _land(landing, "part-000.csv", [_order("a", "created"), _order("a", "shipped"), _order("a", "created")])
    _land(landing, "part-001.csv", [_order("b", "created"), _order("b", "invoiced")])
    orders.follow_orders(spark, changes, ck, landing)
    _land(landing, "part-002.csv", [_order("b", "created")])
    orders.follow_orders(spark, changes, ck, landing)
    assert {r["order_id"]: r["order_status"] for r in orders.current_orders(spark, changes).collect()} == {
        "a": "shipped", "b": "invoiced"}


def test_overdue_orders_follow_the_stream(spark, tmp_path):
    landing, changes, ck = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ck")
    _land(landing, "part-000.csv", [_order("late", "shipped"), _order("kept", "shipped", promised="2022-01-15")])
    orders.follow_orders(spark, changes, ck, landing)
    assert [(r["order_id"], r["days_overdue"]) for r in orders.overdue_orders(spark, changes).collect()] == [("late", 1)]
    _land(landing, "part-001.csv", [_order("new", "created", promised="2022-02-01"), _order("late", "canceled")])
    orders.follow_orders(spark, changes, ck, landing)
    assert [(r["order_id"], r["days_overdue"]) for r in orders.overdue_orders(spark, changes).collect()] == [("kept", 5)]


def test_orders_are_released_once_paid_and_leave_when_no_longer_covered(spark, tmp_path):
    folders = {t: str(tmp_path / t) for t in ("orders", "items", "payments")}
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")

    def ready():
        orders.follow_orders(spark, changes, ck, **folders)
        return sorted(tuple(r) for r in orders.ready_to_ship(spark, changes).collect())

    for t in folders.values():
        os.makedirs(t)
    # Payments come first, twice; the item's price is unknown, its freight isn't.
    _land(folders["payments"], "p0.csv", ["a,1,boleto,1,10.005\n"] * 2 + ["b,1,boleto,1,5\n"], PAYMENT_HEADER)
    _land(folders["items"], "i0.csv", ["a ,1,p,s,2022-01-01,9.01,1.0\n", "b,1,p,s,2022-01-01,,5.0\n"], ITEM_HEADER)
    assert ready() == []
    _land(folders["orders"], "o0.csv", [_order("a", "Approved"), _order("b", "created"), _order("c", "created")])
    assert ready() == [("a", "Approved", 10.01, 10.01), ("b", "created", 5.0, 5.0)]
    _land(folders["items"], "i1.csv", ["a,2,p,s,2022-01-01,1,0\n"], ITEM_HEADER)
    _land(folders["orders"], "o1.csv", [_order("b", " SHIPPED")])
    assert ready() == []
    _land(folders["payments"], "p1.csv", ["a,2,voucher,1,1\n"], PAYMENT_HEADER)
    assert ready() == [("a", "Approved", 11.01, 11.01)]
    touched = {r["batch"]: r["n"] for r in spark.read.parquet(changes).groupBy("batch").agg({"*": "count"})
               .toDF("batch", "n").collect()}
    assert touched[max(touched)] == 1  # the last batch stored the one order that it changed


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    landing, changes, ck = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ck")
    for n in range(2 * spark.sparkContext.defaultParallelism):
        _land(landing, f"part-{n:03d}.csv", [_order(f"o{n}", "created")])
    orders.follow_orders(spark, changes, ck, landing)
    assert orders.current_orders(spark, changes).count() == 2 * spark.sparkContext.defaultParallelism
    assert _batches(ck) == 1


@pytest.mark.parametrize("job", ["hourly_revenue", "fact_append"])
def test_a_batch_of_items_is_no_smaller_than_the_orders_that_it_reads(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(jobs, "BYTES_PER_CORE", 1)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    lake = Lake(spark, write_fixture(spark, str(tmp_path / "tables")))
    for n in range(6):
        _land(landing, f"part-{n}.csv", [f"o1,{n},p,s,2022-01-01 00:00:00,1.5,0\n"], ITEM_HEADER)
    rollup = [lake.payments_rollup()] if job == "fact_append" else []
    getattr(jobs, job)(spark, landing, lake.silver("shop_orders"), *rollup, out, ck)
    found = read_table(spark, out)
    assert (found.count() if rollup else found.first()["items"]) == 6
    assert _batches(ck) == 1
