"""Plan shape: no Python in the hot path, no nested-loop joins, pruned and pushed scans."""

import re

import pytest

from auric.plans import analytics, retail
from auric.plans.retail import Lake
from tests.conftest import sf_dir
from tests.helpers import write_fixture, write_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_states_by_revenue", "monthly_revenue", "product_pairs", "customer_rfm",
                                  "seller_rank_by_state", "revenue_rollup_state_category"])
def test_no_python_or_nested_loops(spark, name):
    plan = _plan(getattr(analytics, name + "_job")(spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark):
    from auric.plans.quality import invalid_dates_of

    lake = Lake(spark, sf_dir("sf0.01"))
    plan = _plan(invalid_dates_of("shop_orders", lake.bronze("shop_orders", file_order=False)))
    assert "ReadSchema: struct<order_purchase_timestamp:string,order_delivered_carrier_date:string," in plan
    assert "customer_id" not in plan


def test_reports_read_their_columns_of_stored_gold(spark):
    plan = _plan(analytics.top_states_by_revenue_job(spark, sf_dir("sf0.01")))
    assert sorted(re.findall(r"ReadSchema: (\S+)", plan)) == [
        "struct<customer_id:string,customer_state:string>", "struct<price:double,customer_id:string>"]


def test_layers_are_built_again_when_a_source_changes(spark, tmp_path):
    root = write_fixture(spark, str(tmp_path))
    before = Lake(spark, root).dim_customers()
    assert Lake(spark, root).dim_customers().inputFiles() == before.inputFiles()
    write_source(spark, root, "shop_customers", [("c7", "u7", 1, "Rio", "RJ")])
    assert [r[0] for r in Lake(spark, root).dim_customers().collect()] == ["c7"]
    assert before.count() == 4


def test_filters_reach_the_scan(spark):
    df = spark.read.parquet(sf_dir("sf0.01") + "/order_payments.parquet")
    plan = _plan(df.where(df.payment_type == "credit_card"))
    assert "PushedFilters: [IsNotNull(payment_type), EqualTo(payment_type,credit_card)]" in plan


def test_large_exports_join_by_order_without_a_shuffle(spark, tmp_path, monkeypatch):
    plain = Lake(spark, write_fixture(spark, str(tmp_path / "a"))).fact_order_items()
    monkeypatch.setattr(retail, "BUCKETS_FROM", 1)
    monkeypatch.setattr(retail, "BUCKET_BYTES", 1 << 12)
    root = write_fixture(spark, str(tmp_path / "b"))
    assert Lake(spark, root).order_buckets() > 1
    assert sorted(map(str, Lake(spark, root).fact_order_items().collect())) == sorted(map(str, plain.collect()))

    lake = Lake(spark, root)
    monkeypatch.setattr(retail, "payments_rollup", None)  # the stored one is found again
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(retail.item_fact(lake.silver("order_items"), lake.silver("shop_orders"), lake.payments_rollup()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
