"""The layer jobs: raw CSV to bronze, bronze to silver, silver to gold, and the full chain.

Each job replaces the tables it writes and reports row counts without a second pass over the
data: a written table's count comes from the row counts in its Parquet footers (a metadata
read), and a CSV file's records are counted by the type-inference aggregate that reads it
anyway.  Tables without a source are left in place.  Every
job can be rerun into the same folders and ends with the same tables, also after a stop part
way, because each table is replaced whole by Spark's overwrite.

Silver tables store ``_row_seq``, the file order of their bronze rows, because the dedup
shuffle loses physical order and the gold dimensions pick "first" rows by it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.functions.dates import sql_parse_timestamp
from auric.functions.text import sql_strip
from auric.operators.clean import clean_table, coerce_dates, dedup_rows, trim_text
from auric.plans.analytics import top_states_by_revenue
from auric.plans.order_history import gold_reports
from auric.plans.retail import (
    GOLD_LAYER_SQL,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    Lake,
    dim_customers,
    dim_products,
    drop_seq,
    fact_order_items,
)
from auric.session import work_root
from auric.sources.csv import read_csv
from auric.sources.tables import ROW_SEQ, list_tables, read_table, table_path, write_table

GOLD_TABLES = ("fact_order_items", "dim_customers", "dim_products")

# Independent tables are written by concurrent Spark jobs; the scheduler interleaves their
# tasks, so small tables do not wait for large ones and the cluster stays busy.
MAX_CONCURRENT_TABLES = 4


def for_each_table(fn, items) -> list:
    """Run ``fn`` over ``items`` in concurrent driver threads, keeping input order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_TABLES, len(items))) as pool:
        return list(pool.map(fn, items))


def _stem(path: str, suffix: str) -> str:
    return os.path.basename(path.rstrip("/"))[: -len(suffix)]


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a Parquet table, from its footers (no column is read)."""
    return spark.read.parquet(path).count()


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` over ``path`` and return the number of rows written."""
    write_table(df, path)
    return stored_rows(df.sparkSession, path)


def raw_to_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str,
                  tables: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Ingest every ``*.csv`` file directly in ``raw_dir`` into ``bronze_dir/<stem>.parquet``.

    Types are inferred per column (see ``auric.sources.csv``).  Returns one row per file:
    table, rows_read, rows_written.  ``tables`` limits the run to those stems.
    """
    paths = [p for p in list_tables(spark, raw_dir, ".csv") if tables is None or _stem(p, ".csv") in tables]

    def ingest(path: str) -> tuple:
        name = _stem(path, ".csv")
        df, rows_read = read_csv(spark, path, multiline=multiline, return_rows_read=True)
        return name, rows_read, write_counted(df, table_path(bronze_dir, name))

    report = for_each_table(ingest, paths)
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_written bigint")


def ingest_declared(spark: SparkSession, csv_path: str, schema, bronze_path: str,
                    multiline: bool = True) -> DataFrame:
    """Ingest one CSV file under a declared schema (no inference pass; ragged rows fail)."""
    write_table(read_csv(spark, csv_path, schema=schema, multiline=multiline), bronze_path)
    return read_table(spark, bronze_path)


def bronze_to_silver(spark: SparkSession, bronze_dir: str, silver_dir: str,
                     tables: list[str] | None = None) -> DataFrame:
    """Clean every bronze table into ``silver_dir`` under the same name.

    Returns table, rows_in, rows_out, duplicates_removed.  An empty bronze folder gives an
    empty report.
    """
    paths = [p for p in list_tables(spark, bronze_dir, ".parquet")
             if tables is None or _stem(p, ".parquet") in tables]

    def clean(path: str) -> tuple:
        name = _stem(path, ".parquet")
        rows_in = stored_rows(spark, path)
        cleaned = clean_table(read_table(spark, path, file_order=True))
        rows_out = write_counted(cleaned, table_path(silver_dir, name))
        return name, rows_in, rows_out, rows_in - rows_out

    report = for_each_table(clean, paths)
    return spark.createDataFrame(
        report, "table string, rows_in bigint, rows_out bigint, duplicates_removed bigint")


def build_gold(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """The three gold tables over a written silver layer (lazy)."""
    s = {n: read_table(spark, table_path(silver_dir, n), file_order=True)
         for n in ("order_items", "shop_orders", "order_payments", "shop_customers", "products",
                   "category_names")}
    return {
        "fact_order_items": fact_order_items(s["order_items"], s["shop_orders"], s["order_payments"]),
        "dim_customers": dim_customers(s["shop_customers"]),
        "dim_products": dim_products(s["products"], s["category_names"]),
    }


def write_gold(spark: SparkSession, gold: dict[str, DataFrame], gold_dir: str) -> DataFrame:
    """Write gold tables concurrently; one row per table with the rows written."""
    report = for_each_table(lambda item: (item[0], write_counted(item[1], table_path(gold_dir, item[0]))),
                            gold.items())
    return spark.createDataFrame(report, "table string, rows_written bigint")


def silver_to_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Build, write and count the gold star schema from a written silver layer."""
    return write_gold(spark, build_gold(spark, silver_dir), gold_dir)


def validate_gold(spark: SparkSession, gold_dir: str, k: int = 5) -> DataFrame:
    """The validation query over written gold tables: top states by item revenue."""
    fact = read_table(spark, table_path(gold_dir, "fact_order_items"))
    customers = read_table(spark, table_path(gold_dir, "dim_customers"))
    return top_states_by_revenue(fact, customers, k)


def refresh_reports(spark: SparkSession, gold_dir: str, reports_dir: str) -> DataFrame:
    """Write the dashboards' report tables from written gold, one table each; return all their rows.

    Columns: report, group_value, items, revenue.  Raw and silver tables are not read.
    """
    return write_reports({n: read_table(spark, table_path(gold_dir, n)) for n in GOLD_TABLES}, reports_dir)


def write_reports(gold: dict[str, DataFrame], reports_dir: str) -> DataFrame:
    """``refresh_reports`` over stored gold tables that are open already."""
    spark = gold["fact_order_items"].sparkSession
    reports = gold_reports(gold["fact_order_items"], gold["dim_customers"], gold["dim_products"])

    def refresh(item: tuple) -> DataFrame:
        name, rows = item
        return _write_and_reload(spark, rows.select(F.lit(name).alias("report"), "*"), table_path(reports_dir, name))

    return reduce(DataFrame.unionByName, for_each_table(refresh, reports.items()))


def medallion_full_refresh(spark: SparkSession, raw_dir: str, work_dir: str,
                           multiline: bool = True) -> DataFrame:
    """Run raw to bronze, bronze to silver and silver to gold under ``work_dir``, then the
    validation query on gold.  The rows of every table and layer go to
    ``work_dir/run_report.parquet``.  Rerunning into the same folder replaces every table."""
    bronze = os.path.join(work_dir, "bronze")
    silver = os.path.join(work_dir, "silver")
    gold = os.path.join(work_dir, "gold")
    b = raw_to_bronze(spark, raw_dir, bronze, multiline=multiline)
    s = bronze_to_silver(spark, bronze, silver)
    g = silver_to_gold(spark, silver, gold)
    report = (
        b.select(F.lit("bronze").alias("layer"), "table", F.col("rows_read").alias("rows_in"),
                 F.col("rows_written").alias("rows_out"))
        .unionByName(s.select(F.lit("silver").alias("layer"), "table", "rows_in", "rows_out"))
        .unionByName(g.select(F.lit("gold").alias("layer"), "table", F.lit(None).cast("bigint").alias("rows_in"),
                              F.col("rows_written").alias("rows_out")))
    )
    write_table(report.coalesce(1), os.path.join(work_dir, "run_report.parquet"))
    return validate_gold(spark, gold)


# ---- single-table jobs over a folder of stored source tables --------------------------------
# The lake writes each silver and gold table once for every state of its sources (see
# ``auric.sources.derived``); these jobs bring it up to date and return what is stored.

def _write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(spark, path)


def silver_table_job(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """The stored silver form of one source table (without file order).

    With ``ordered`` its rows come in input order; meant for small lookup tables.
    """
    silver = Lake(spark, root).silver(name)
    return drop_seq(silver.orderBy(ROW_SEQ) if ordered else silver)


def silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "shop_orders")


def silver_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "order_items")


def silver_order_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "order_payments")


def silver_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "shop_customers")


def silver_products_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "products")


def silver_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "sellers")


def silver_category_names_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "category_names", ordered=True)


def silver_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "order_reviews")


def silver_geolocation_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_table_job(spark, root, "geolocation")


def fact_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fact_order_items()


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_customers()


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_products()


def coerce_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the date-named columns of the stored orders table; nothing else changes."""
    return coerce_dates(read_table(spark, table_path(root, "shop_orders")))


def trim_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Strip outer white space from every text column of the stored customers table."""
    return trim_text(read_table(spark, table_path(root, "shop_customers")))


def dedup_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct row of the stored geolocation table once."""
    return dedup_rows(read_table(spark, table_path(root, "geolocation")), order_col=None)


def bronze_to_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean every stored source table in ``root`` into a silver folder; report counts."""
    return bronze_to_silver(spark, root, work_root(spark, root, "silver"), tables=list(SOURCE_TABLES))


def _gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    lake = Lake(spark, root)
    return {"fact_order_items": lake.fact_order_items(), "dim_customers": lake.dim_customers(),
            "dim_products": lake.dim_products()}


def silver_to_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Write gold from the silver form of the stored tables and count it."""
    report = [(name, table.count()) for name, table in _gold(spark, root).items()]
    return spark.createDataFrame(report, "table string, rows_written bigint")


def report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the reports from stored gold."""
    return write_reports(_gold(spark, root), work_root(spark, root, "reports"))


# ---- the same results as DuckDB SQL (over the layer CTEs of auric.plans.retail) -----------

BRONZE_TO_SILVER_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table, (SELECT count(*) FROM {t}) AS rows_in, (SELECT count(*) FROM silver_{t}) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM silver_{t}) AS duplicates_removed"
    for t in SOURCE_TABLES
)

SILVER_TO_GOLD_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS table, (SELECT count(*) FROM {g}) AS rows_written" for g in GOLD_TABLES
)

COERCE_DATES_SQL = "SELECT " + ", ".join(
    f"{sql_parse_timestamp(c)} AS {c}" if ("date" in c or "timestamp" in c) else c
    for c, _ in SOURCE_SCHEMAS["shop_orders"]
) + " FROM shop_orders"

TRIM_TEXT_SQL = "SELECT " + ", ".join(
    f"{sql_strip(c)} AS {c}" if t == "string" else c for c, t in SOURCE_SCHEMAS["shop_customers"]
) + " FROM shop_customers"

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM geolocation"
