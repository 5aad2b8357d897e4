"""The generic operators applied to the marketplace tables, one job each.

These are the pieces the layer jobs are made of (scans and sinks, projection, rounding,
keyed dedup, the three join shapes, row audits and top-k), exposed on their own so each can
be run, timed and checked over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.functions.money import exact_sum, round_money
from auric.operators.joins import left_enrich, preaggregated_join, star_join
from auric.operators.keyed import first_by_key
from auric.operators.topk import top_k
from auric.plans.layers import for_each_table, stored_rows
from auric.plans.retail import GOLD_LAYER_SQL, SOURCE_TABLES, Lake, drop_seq
from auric.session import work_root
from auric.sources.derived import table_folder
from auric.sources.sql import sql_over_parquet
from auric.sources.tables import read_table, table_path, write_table

FACT_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date")

# The validation query run as SQL directly on gold Parquet files ({f}: fact, {c}: customers).
VALIDATION_SQL = """
SELECT c.customer_state,
       COUNT(*) AS num_order_items,
       CAST(ROUND(SUM(CAST(CASE WHEN NOT isnan(f.price) THEN f.price END AS DECIMAL(28,8))), 2) AS DOUBLE)
         AS total_revenue
FROM {f} f JOIN {c} c ON f.customer_id = c.customer_id
GROUP BY c.customer_state
ORDER BY total_revenue DESC NULLS LAST, c.customer_state ASC NULLS LAST
LIMIT 5
"""


def parquet_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored order items table by path."""
    return read_table(spark, table_path(root, "order_items"))


def parquet_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored payments table and read it back."""
    path = table_path(work_root(spark, root, "sink"), "order_payments")
    payments = read_table(spark, table_path(root, "order_payments"))
    write_table(payments, path)
    return read_table(spark, path)


def sql_over_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation SQL on the files of the stored gold fact and customer dimension."""
    lake = Lake(spark, root)
    return sql_over_parquet(spark, VALIDATION_SQL, f=table_folder(lake.fact_order_items()), c=table_folder(lake.dim_customers()))


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """The five order columns the fact takes from silver orders."""
    return Lake(spark, root).silver("shop_orders").select(*FACT_ORDER_COLUMNS)


def round_money_job(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue per order: exact sum of price, rounded half up to two places."""
    items = Lake(spark, root).silver("order_items")
    return items.groupBy("order_id").agg(round_money(exact_sum("price")).alias("revenue"))


def dedup_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """The first silver sellers row of each seller_id, in file order."""
    sellers = Lake(spark, root).silver("sellers").where(F.col("seller_id").isNotNull())
    return drop_seq(first_by_key(sellers, "seller_id"))


def left_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Every silver product with every translation of its category (null-safe match)."""
    lake = Lake(spark, root)
    return left_enrich(drop_seq(lake.silver("products")), drop_seq(lake.silver("category_names")),
                       "product_category_name")


def preaggregated_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver items with their order's payment total, payments reduced per order first."""
    lake = Lake(spark, root)
    return preaggregated_join(drop_seq(lake.silver("order_items")), drop_seq(lake.silver("order_payments")),
                              "order_id", exact_sum("payment_value").cast("double").alias("paid"),
                              F.count(F.lit(1)).alias("payments"))


def star_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Gold fact rows with their customer's columns; null or unknown customers drop out."""
    lake = Lake(spark, root)
    return star_join(lake.fact_order_items(), lake.dim_customers(), "customer_id")


def row_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rows written and duplicates removed per table, cleaning into silver."""
    lake = Lake(spark, root)

    def audit(name: str) -> tuple:
        read, written = stored_rows(spark, table_path(root, name)), lake.silver(name).count()
        return name, read, written, read - written

    rows = for_each_table(audit, SOURCE_TABLES)
    return spark.createDataFrame(rows, "table string, rows_read bigint, rows_written bigint, "
                                       "duplicates_removed bigint")


def top_k_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k products with the most silver item rows; ties by product_id."""
    counts = Lake(spark, root).silver("order_items").groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return top_k(counts, "items", k, ["product_id"])


# ---- the same results as DuckDB SQL (over the layer CTEs of auric.plans.retail) -----------

PARQUET_SCAN_SQL = "SELECT * FROM order_items"
PARQUET_SINK_SQL = "SELECT * FROM order_payments"
SQL_OVER_PARQUET_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT c.customer_state, count(*) AS num_order_items,
       CAST(round(sum(CAST(f.price AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_revenue
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.customer_state ORDER BY total_revenue DESC NULLS LAST, c.customer_state ASC NULLS LAST LIMIT 5"""
PROJECT_COLUMNS_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT {", ".join(FACT_ORDER_COLUMNS)} FROM silver_shop_orders"""
ROUND_MONEY_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT order_id, CAST(round(sum(CAST(price AS DECIMAL(28,8))), 2) AS DOUBLE) AS revenue
FROM silver_order_items GROUP BY order_id"""
DEDUP_BY_KEY_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT * FROM seller_states"""
LEFT_ENRICH_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT p.* EXCLUDE (rn), t.product_category_name_english
FROM silver_products p LEFT JOIN silver_category_names t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name"""
PREAGGREGATED_JOIN_SQL = f"""WITH {GOLD_LAYER_SQL},
p AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(28,8))) AS DOUBLE) AS paid, count(*) AS payments
      FROM silver_order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT i.* EXCLUDE (rn), p.paid, p.payments
FROM silver_order_items i LEFT JOIN p ON i.order_id IS NOT DISTINCT FROM p.order_id"""
STAR_JOIN_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT f.customer_id, f.order_id, f.order_item_id, f.product_id, f.seller_id, f.shipping_limit_date, f.price,
       f.freight_value, f.order_status, f.order_purchase_timestamp, f.order_delivered_customer_date,
       f.total_payment_value, f.payment_type, c.customer_unique_id, c.customer_zip_code_prefix,
       c.customer_city, c.customer_state
FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id"""
ROW_AUDIT_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table, (SELECT count(*) FROM {t}) AS rows_read, (SELECT count(*) FROM silver_{t}) AS rows_written, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM silver_{t}) AS duplicates_removed"
    for t in SOURCE_TABLES
)
TOP_K_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT product_id, count(*) AS items FROM silver_order_items GROUP BY product_id
ORDER BY items DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 5"""

