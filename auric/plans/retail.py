"""Silver and gold layers of the marketplace schema.

``Lake(spark, root)`` names a folder holding one Parquet table per source export
(``order_items``, ``shop_orders``, ...).  Its methods return the stored (bronze) tables, their
silver form under ``clean_table`` and the gold star schema.  Silver and gold are built on first
use, stored, and read from there by all later jobs until a source changes.  Every table carries
its file order in ``_row_seq`` until gold, where it is dropped.

Gold follows three rules.  Payments are reduced to one row per order before they are joined,
so split payments cannot multiply items.  Orders are not deduplicated for the fact: an order
with two different rows yields each of its items twice (``fact_current_orders`` is the
variant that joins only the latest row of each order).  Dimensions keep the first row of
each key in file order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.functions.money import exact_sum
from auric.operators.clean import clean_table
from auric.operators.keyed import first_by_key, last_by_key
from auric.sources.derived import derived_table, stored_bytes
from auric.sources.tables import EXPORT, ROW_SEQ, read_table, table_path

SOURCE_TABLES = (
    "order_items",
    "shop_orders",
    "order_payments",
    "shop_customers",
    "products",
    "sellers",
    "category_names",
    "order_reviews",
    "geolocation",
)

ORDER_COLUMNS_IN_FACT = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)


#: Silver tables that are stored in buckets by order, once the export is large enough to gain from it.
BY_ORDER = ("order_items", "shop_orders", "order_payments")
BUCKETS_FROM = 1 << 33
BUCKET_BYTES = 1 << 28
#: Spark refuses more than 100,000.
MAX_BUCKETS = 1 << 16


def drop_seq(df: DataFrame) -> DataFrame:
    return df.drop(ROW_SEQ, EXPORT)


def payments_rollup(payments: DataFrame) -> DataFrame:
    """One row per non-null order_id: exact payment total (0 when all values are null) and
    the first non-null payment type in file order."""
    typed = F.when(F.col("payment_type").isNotNull(), F.struct(F.col(ROW_SEQ), F.col("payment_type")))
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.coalesce(exact_sum("payment_value"), F.lit(0)).cast("double").alias("total_payment_value"),
            F.min(typed)["payment_type"].alias("payment_type"),
        )
    )


def item_fact(items: DataFrame, orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Items left-joined to order rows, then to the payment rollup, all on order_id."""
    item_cols = [c for c in items.columns if c != ROW_SEQ]
    o = orders.select(F.col("order_id").alias("__oid"), *ORDER_COLUMNS_IN_FACT)
    r = rollup.select(F.col("order_id").alias("__pid"), "total_payment_value", "payment_type")
    with_orders = items.join(o, items["order_id"] == o["__oid"], "left")
    with_pay = with_orders.join(r, with_orders["order_id"] == r["__pid"], "left")
    return with_pay.select(
        *item_cols, *ORDER_COLUMNS_IN_FACT, "total_payment_value", "payment_type",
        *([ROW_SEQ] if ROW_SEQ in items.columns else []),
    )


def fact_order_items(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Gold fact from silver items, silver orders (all rows) and silver payments."""
    return drop_seq(item_fact(items, orders, payments_rollup(payments)))


def orders_current_state(orders: DataFrame) -> DataFrame:
    """One row per order_id: the last silver row in file order (keeps ``_row_seq``)."""
    return last_by_key(orders.where(F.col("order_id").isNotNull()), "order_id")


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id: the first in file order, all columns."""
    return drop_seq(first_by_key(customers.where(F.col("customer_id").isNotNull()), "customer_id"))


def dim_products(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with their English category; first product row, then first translation."""
    t = names.select(
        F.col("product_category_name").alias("__cat"),
        "product_category_name_english",
        F.col(ROW_SEQ).alias("__tseq"),
    )
    joined = products.join(t, products["product_category_name"] == t["__cat"], "left")
    first = first_by_key(joined.where(F.col("product_id").isNotNull()), "product_id", [ROW_SEQ, "__tseq"])
    cols = [c for c in products.columns if c != ROW_SEQ]
    return first.select(*cols, "product_category_name_english")


class Lake:
    """The layers over a folder of stored source tables (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        self._order_buckets: int | None = None

    def order_buckets(self) -> int:
        """Buckets for the tables joined by order: a power of two, the same for all; 1 for small exports."""
        if self._order_buckets is None:
            size = stored_bytes(self.spark, [self.path(t) for t in ("order_items", "shop_orders", "order_payments")])
            self._order_buckets = min(1 << (size // BUCKET_BYTES).bit_length(), MAX_BUCKETS) if size >= BUCKETS_FROM else 1
        return self._order_buckets

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _stored(self, name: str, sources: Sequence[str], build: Callable[[], DataFrame], by_order: bool = False) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = derived_table(self.spark, name, [self.path(s) for s in sources], build, "order_id",
                                               self.order_buckets() if by_order else 1)
        return self._tables[name]

    def bronze(self, name: str, file_order: bool = True) -> DataFrame:
        """A source table as stored."""
        return read_table(self.spark, self.path(name), file_order=file_order)

    def silver(self, name: str) -> DataFrame:
        """The silver form of a source table, with ``_row_seq``."""
        return self._stored(f"silver_{name}", [name], lambda: clean_table(self.bronze(name)),
                            by_order=name in BY_ORDER)

    def payments_rollup(self) -> DataFrame:
        return self._stored("payments_rollup", ["order_payments"], lambda: payments_rollup(self.silver("order_payments")),
                            by_order=True)

    def fact_order_items(self) -> DataFrame:
        return self._stored("fact_order_items", ["order_items", "shop_orders", "order_payments"], lambda: drop_seq(
            item_fact(self.silver("order_items"), self.silver("shop_orders"), self.payments_rollup())))

    def orders_current_state(self) -> DataFrame:
        return self._stored("orders_current_state", ["shop_orders"], lambda: orders_current_state(self.silver("shop_orders")),
                            by_order=True)

    def fact_current_orders(self) -> DataFrame:
        return self._stored("fact_current_orders", ["order_items", "shop_orders", "order_payments"], lambda: drop_seq(
            item_fact(self.silver("order_items"), drop_seq(self.orders_current_state()), self.payments_rollup())))

    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers", ["shop_customers"], lambda: dim_customers(self.silver("shop_customers")))

    def dim_products(self) -> DataFrame:
        return self._stored("dim_products", ["products", "category_names"], lambda: dim_products(
            self.silver("products"), self.silver("category_names")))

    def seller_states(self) -> DataFrame:
        """seller_id to the first silver sellers row's state and zip prefix."""
        return self._stored("seller_states", ["sellers"], lambda: drop_seq(
            first_by_key(self.silver("sellers").where(F.col("seller_id").isNotNull()), "seller_id")))


# ---- the layers as DuckDB SQL ---------------------------------------------------------------
# DuckDB statements of the same layers over views named like the source tables.  Tests run
# them next to the Spark plans; ``rn`` is file order (DuckDB scans a Parquet view in order).

# Stored column types of the source tables.
SOURCE_SCHEMAS = {
    "order_items": [("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
                    ("seller_id", "string"), ("shipping_limit_date", "string"), ("price", "double"),
                    ("freight_value", "double")],
    "shop_orders": [("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
                    ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
                    ("order_delivered_carrier_date", "string"), ("order_delivered_customer_date", "string"),
                    ("order_estimated_delivery_date", "string")],
    "order_payments": [("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
                       ("payment_installments", "bigint"), ("payment_value", "double")],
    "shop_customers": [("customer_id", "string"), ("customer_unique_id", "string"),
                       ("customer_zip_code_prefix", "bigint"), ("customer_city", "string"),
                       ("customer_state", "string")],
    "products": [("product_id", "string"), ("product_category_name", "string"),
                 ("product_name_length", "double"), ("product_description_length", "double"),
                 ("product_photos_qty", "double"), ("product_weight_g", "double"),
                 ("product_length_cm", "double"), ("product_height_cm", "double"),
                 ("product_width_cm", "double")],
    "sellers": [("seller_id", "string"), ("seller_zip_code_prefix", "bigint"), ("seller_city", "string"),
                ("seller_state", "string")],
    "category_names": [("product_category_name", "string"), ("product_category_name_english", "string")],
    "order_reviews": [("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
                      ("review_comment_title", "string"), ("review_comment_message", "string"),
                      ("review_creation_date", "string"), ("review_answer_timestamp", "string")],
    "geolocation": [("geolocation_zip_code_prefix", "bigint"), ("geolocation_lat", "double"),
                    ("geolocation_lng", "double"), ("geolocation_city", "string"),
                    ("geolocation_state", "string")],
}


def _sql_silver_column(name: str, type_name: str) -> str:
    from auric.functions.dates import sql_parse_timestamp
    from auric.functions.text import sql_strip

    if type_name != "string":
        return name
    if any(k in name.lower() for k in ("date", "timestamp")):
        return f"{sql_parse_timestamp(name)} AS {name}"
    return f"{sql_strip(name)} AS {name}"


def _sql_silver(table: str) -> str:
    cols = SOURCE_SCHEMAS[table]
    names = ", ".join(c for c, _ in cols)
    exprs = ", ".join(_sql_silver_column(c, t) for c, t in cols)
    return (f"silver_{table} AS (SELECT {exprs}, rn FROM (SELECT {names}, min(rn) AS rn FROM "
            f"(SELECT *, row_number() OVER () AS rn FROM {table}) GROUP BY ALL))")


# The silver tables, one CTE each, named silver_<table>.
SILVER_LAYER_SQL = ",\n".join(_sql_silver(t) for t in SOURCE_TABLES)

# Gold tables and helpers on top of the silver CTEs.
GOLD_LAYER_SQL = SILVER_LAYER_SQL + """,
payments_rollup AS (
  SELECT order_id,
         CAST(coalesce(sum(CAST(payment_value AS DECIMAL(28,8))), 0) AS DOUBLE) AS total_payment_value,
         arg_min(payment_type, rn) FILTER (WHERE payment_type IS NOT NULL) AS payment_type
  FROM silver_order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, p.total_payment_value, p.payment_type
  FROM silver_order_items i
  LEFT JOIN silver_shop_orders o ON i.order_id = o.order_id
  LEFT JOIN payments_rollup p ON i.order_id = p.order_id),
orders_current_state AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rn DESC) AS k
    FROM silver_shop_orders WHERE order_id IS NOT NULL) WHERE k = 1),
fact_current_orders AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, p.total_payment_value, p.payment_type
  FROM silver_order_items i
  LEFT JOIN orders_current_state o ON i.order_id = o.order_id
  LEFT JOIN payments_rollup p ON i.order_id = p.order_id),
dim_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS k
    FROM silver_shop_customers WHERE customer_id IS NOT NULL) WHERE k = 1),
dim_products AS (
  SELECT product_id, product_category_name, product_name_length, product_description_length,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
         product_category_name_english FROM (
    SELECT p.*, t.product_category_name_english,
           row_number() OVER (PARTITION BY p.product_id ORDER BY p.rn, t.rn) AS k
    FROM silver_products p LEFT JOIN silver_category_names t
      ON p.product_category_name = t.product_category_name
    WHERE p.product_id IS NOT NULL) WHERE k = 1),
seller_states AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY rn) AS k
    FROM silver_sellers WHERE seller_id IS NOT NULL) WHERE k = 1)"""

PAYMENTS_ROLLUP_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * FROM payments_rollup"
FACT_ORDER_ITEMS_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * FROM fact_order_items"
FACT_CURRENT_ORDERS_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * FROM fact_current_orders"
ORDERS_CURRENT_STATE_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * EXCLUDE (rn) FROM orders_current_state"
DIM_CUSTOMERS_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_LAYER_SQL}\nSELECT * FROM dim_products"

# Each silver table as a query, keyed by source table name.
SILVER_TABLE_SQL = {t: f"WITH {SILVER_LAYER_SQL}\nSELECT * EXCLUDE (rn) FROM silver_{t}" for t in SOURCE_TABLES}
