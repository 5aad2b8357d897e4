from pyspark.sql import functions as F

from auric.plans import incremental
from auric.plans.retail import Lake, drop_seq, fact_order_items
from auric.sources.tables import table_path
from tests.conftest import rows_equal, sf_dir, spark_rows


def test_orders_merged_in_two_slices_equal_one_merge(spark, tmp_path):
    lake = Lake(spark, sf_dir("sf0.01"))
    orders = lake.silver("shop_orders").where(F.col("order_id").isNotNull())
    one = table_path(str(tmp_path), "one")
    two = table_path(str(tmp_path), "two")
    whole = spark_rows(drop_seq(incremental.merge_into(spark, one, orders, "order_id")))
    cut = orders.where(F.col("_row_seq") < 1000)
    rest = orders.where(F.col("_row_seq") >= 1000)
    incremental.merge_into(spark, two, cut, "order_id")
    stepwise = spark_rows(drop_seq(incremental.merge_into(spark, two, rest, "order_id")))
    rows_equal(stepwise, whole)
    replay = spark_rows(drop_seq(incremental.merge_into(spark, two, cut, "order_id")))
    rows_equal(replay, whole)
    rows_equal(whole, spark_rows(drop_seq(lake.orders_current_state())))


def test_a_later_export_wins_even_when_the_first_is_replayed(spark, tmp_path):
    path = table_path(str(tmp_path), "orders")
    row = "order_id string, order_status string, _row_seq long"
    first = spark.createDataFrame([("o0", "created", 0), ("o1", "created", 1)], row)
    second = spark.createDataFrame([("o1", "delivered", 0), ("o2", "created", 1)], row)
    for number, export in ((0, first), (1, second), (0, first), (1, second)):
        table = incremental.merge_into(spark, path, export, "order_id", export=number)
    assert sorted(spark_rows(drop_seq(table))) == [("o0", "created"), ("o1", "delivered"), ("o2", "created")]


def test_fact_appended_in_batches_equals_full_build(spark, tmp_path):
    lake = Lake(spark, sf_dir("sf0.01"))
    items = lake.bronze("order_items")
    orders, payments = lake.silver("shop_orders"), lake.silver("order_payments")
    fact_path, seen_path = table_path(str(tmp_path), "fact"), table_path(str(tmp_path), "seen")
    cut = F.col("_row_seq") < 1500
    incremental.append_fact_batch(spark, fact_path, seen_path, 0, items.where(cut), orders, payments)
    incremental.append_fact_batch(spark, fact_path, seen_path, 1, items.where(~cut), orders, payments)
    again = incremental.append_fact_batch(spark, fact_path, seen_path, 1, items.where(~cut), orders, payments)
    full = fact_order_items(lake.silver("order_items"), orders, payments)
    rows_equal(spark_rows(again), spark_rows(full))


def test_dimension_merge_inserts_new_keys_only(spark, tmp_path):
    lake = Lake(spark, sf_dir("sf0.01"))
    customers = lake.silver("shop_customers")
    path = table_path(str(tmp_path), "dim")
    incremental.dim_customers_merge(spark, path, customers.where(F.col("_row_seq") < 1300))
    merged = spark_rows(incremental.dim_customers_merge(spark, path, customers.where(F.col("_row_seq") >= 1300)))
    rows_equal(merged, spark_rows(lake.dim_customers()))
    twice = spark_rows(incremental.dim_customers_merge(spark, path, customers.where(F.col("_row_seq") >= 1300)))
    rows_equal(twice, merged)
