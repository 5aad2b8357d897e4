import os

from pyspark.sql import functions as F

from auric.plans import layers
from auric.sources.tables import read_table, table_path
from tests.helpers import write_fixture


def _csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_raw_to_bronze_discovers_top_level_csv_only(spark, tmp_path):
    raw, bronze = str(tmp_path / "raw"), str(tmp_path / "bronze")
    _csv(raw, "a.csv", "id,v\n1,x\n2,\n")
    _csv(raw, "empty.csv", "id,v\n")
    _csv(os.path.join(raw, "nested"), "b.csv", "id\n1\n")
    report = {r["table"]: (r["rows_read"], r["rows_written"]) for r in layers.raw_to_bronze(spark, raw, bronze).collect()}
    assert report == {"a": (2, 2), "empty": (0, 0)}
    assert read_table(spark, table_path(bronze, "a")).count() == 2
    again = {r["table"]: r["rows_written"] for r in layers.raw_to_bronze(spark, raw, bronze).collect()}
    assert again == {"a": 2, "empty": 0}
    assert read_table(spark, table_path(bronze, "a")).count() == 2


def test_empty_raw_folder_is_not_an_error(spark, tmp_path):
    assert layers.raw_to_bronze(spark, str(tmp_path / "none"), str(tmp_path / "b")).count() == 0
    assert layers.bronze_to_silver(spark, str(tmp_path / "none"), str(tmp_path / "s")).count() == 0


def test_bronze_to_silver_and_gold_reports(spark, tmp_path):
    src = write_fixture(spark, str(tmp_path / "src"))
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    report = {r["table"]: tuple(r)[1:] for r in layers.bronze_to_silver(spark, src, silver).collect()}
    assert report["order_items"] == (8, 7, 1)
    assert report["order_payments"] == (6, 5, 1)
    gold_report = {r["table"]: r["rows_written"] for r in layers.silver_to_gold(spark, silver, gold).collect()}
    assert gold_report == {"fact_order_items": 9, "dim_customers": 4, "dim_products": 4}
    top = [tuple(r) for r in layers.validate_gold(spark, gold).collect()]
    assert top == [("SP", 2, 30.5), ("MG", 4, 21.0), (None, 1, 7.0), ("BA", 1, None)]


def test_zero_row_table_audits_to_zero(spark, tmp_path):
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    spark.createDataFrame([], "a string, b_date string").write.parquet(table_path(bronze, "t"))
    rows = [tuple(r) for r in layers.bronze_to_silver(spark, bronze, silver).collect()]
    assert rows == [("t", 0, 0, 0)]


def test_parquet_sink_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    layers.write_table(spark.range(5), path)
    layers.write_table(spark.range(2), path)
    assert read_table(spark, path).count() == 2


def test_sql_over_parquet(spark, tmp_path):
    from auric.sources.sql import sql_over_parquet

    path = str(tmp_path / "t.parquet")
    spark.range(4).withColumn("g", F.col("id") % 2).write.parquet(path)
    rows = sql_over_parquet(spark, "SELECT g, count(*) AS n FROM {t} GROUP BY g ORDER BY g", t=path).collect()
    assert [tuple(r) for r in rows] == [(0, 2), (1, 2)]


def test_full_refresh_twice_gives_the_same_answer(spark, tmp_path):
    src = write_fixture(spark, str(tmp_path / "src"))
    raw = str(tmp_path / "raw")
    for t in ("order_items", "shop_orders", "order_payments", "shop_customers", "products", "category_names"):
        df = spark.read.parquet(table_path(src, t))
        pdf = df.toPandas()
        os.makedirs(raw, exist_ok=True)
        pdf.to_csv(os.path.join(raw, f"{t}.csv"), index=False)
    work = str(tmp_path / "work")
    first = [tuple(r) for r in layers.medallion_full_refresh(spark, raw, work).collect()]
    second = [tuple(r) for r in layers.medallion_full_refresh(spark, raw, work).collect()]
    assert first == second == [("SP", 2, 30.5), ("MG", 4, 21.0), (None, 1, 7.0), ("BA", 1, None)]


def test_replace_table_swaps_whole_tables_and_recovers(spark, tmp_path):
    from auric.sources.tables import recover_table, replace_table

    path = str(tmp_path / "keyed.parquet")
    replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5
    assert not os.path.exists(path + ".previous-0")  # made in this run, so removed
    # An interrupted swap: the staged copy is complete but not yet in place.
    os.rename(path, path + ".staging")
    assert recover_table(spark, path)
    assert read_table(spark, path).count() == 5
