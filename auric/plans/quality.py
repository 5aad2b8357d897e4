"""Data-quality reports over the stored, silver and gold tables.

Every report is one Spark plan per table (unions of small aggregates), so each table is
scanned once per report however many columns it has.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.functions.dates import parse_timestamp, sql_parse_timestamp
from auric.functions.money import exact, round_money
from auric.operators.clean import data_columns, date_columns, q
from auric.operators.keys import find_keys
from auric.plans.layers import bronze_to_silver, for_each_table, write_counted, write_gold
from auric.plans.retail import GOLD_LAYER_SQL, SOURCE_SCHEMAS, SOURCE_TABLES, Lake, drop_seq
from auric.session import work_root
from auric.sources.tables import read_table, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile_of(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls and null share, from a single aggregate."""
    cols = data_columns(df)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.when(q(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                            for i, c in enumerate(cols)])).alias("c"),
    )
    return stacked.select(
        F.lit(name).alias("table_name"), F.col("c.column_name").alias("column_name"),
        F.col("__rows").alias("rows"), F.col("c.nulls").alias("nulls"),
        F.when(F.col("__rows") > 0, F.col("c.nulls") / F.col("__rows")).alias("null_share"),
    )


def null_profile(lake: Lake, tables=SOURCE_TABLES) -> DataFrame:
    return _union([null_profile_of(t, lake.bronze(t, file_order=False)) for t in tables])


# Natural key of each table checked for conflicts.
NATURAL_KEYS = (
    ("shop_orders", "order_id"),
    ("shop_customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("category_names", "product_category_name"),
    ("order_reviews", "review_id"),
)


def key_conflicts_of(name: str, key: str, silver: DataFrame) -> DataFrame:
    per_key = (
        drop_seq(silver).where(q(key).isNotNull()).distinct()
        .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"), F.count(F.when(F.col("n") >= 2, 1)).alias("conflicting_keys")
    ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "keys", "conflicting_keys")


def key_conflicts(lake: Lake) -> DataFrame:
    return _union([key_conflicts_of(t, k, lake.silver(t)) for t, k in NATURAL_KEYS])


def table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, distinct_rows, conflicting_rows): the smallest keys of each table."""
    def keys_of(item: tuple[str, DataFrame]) -> list[tuple]:
        name, rows = item
        return [(name, ",".join(columns), total, conflicts) for columns, total, conflicts in find_keys(rows)]

    spark = next(iter(tables.values())).sparkSession
    found = [row for rows in for_each_table(keys_of, tables.items()) for row in rows]
    return spark.createDataFrame(found, "table_name string, key_columns string, distinct_rows long, conflicting_rows long")


def invalid_dates_of(name: str, df: DataFrame) -> DataFrame | None:
    cols = [c for c in date_columns(df) if dict(df.dtypes)[c] == "string"]
    if not cols:
        return None
    melted = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), q(c).alias("raw_value")) for c in cols])).alias("v"))
    bad = melted.where(F.col("v.raw_value").isNotNull() & parse_timestamp(F.col("v.raw_value")).isNull())
    return bad.groupBy(F.col("v.column_name").alias("column_name"), F.col("v.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(name).alias("table_name"), "column_name", "raw_value", "rows")


def invalid_dates(lake: Lake, tables=("order_items", "shop_orders", "order_reviews")) -> DataFrame:
    frames = [f for t in tables if (f := invalid_dates_of(t, lake.bronze(t, file_order=False))) is not None]
    return _union(frames)


def category_translation_gaps(products: DataFrame, names: DataFrame) -> DataFrame:
    used = (products.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name").agg(F.countDistinct("product_id").alias("products")))
    trans = names.groupBy("product_category_name").agg(
        F.countDistinct("product_category_name_english").alias("translations"))
    joined = used.join(trans, on="product_category_name", how="left").select(
        "product_category_name", "products", F.coalesce("translations", F.lit(0)).alias("translations"))
    return joined.where((F.col("translations") == 0) | (F.col("translations") >= 2))


def payment_reconciliation(items: DataFrame, rollup: DataFrame, tolerance: float = 0.01) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,8)")
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.coalesce(exact("price"), zero) + F.coalesce(exact("freight_value"), zero)).alias("it"))
    joined = per_order.join(rollup.select("order_id", exact("total_payment_value").alias("pt")), on="order_id")
    out = joined.select(
        "order_id",
        round_money("it").alias("items_total"),
        round_money("pt").alias("payments_total"),
        round_money(F.col("pt") - F.col("it")).alias("difference"),
    )
    return out.where(~F.col("difference").between(-tolerance, tolerance))


def near_duplicate_rows(lake: Lake, tables=SOURCE_TABLES) -> DataFrame:
    frames = []
    for t in tables:
        s = drop_seq(lake.silver(t))
        counts = s.groupBy(*[q(c) for c in s.columns]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("silver_rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(t).alias("table_name"), "silver_rows", "surplus_rows"))
    return _union(frames)


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    known = orders.select("order_id").where(F.col("order_id").isNotNull())
    return drop_seq(items).join(known, on="order_id", how="left_anti")


def orders_without_items(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    bought = items.select("order_id").where(F.col("order_id").isNotNull())
    return current_orders.join(bought, on="order_id", how="left_anti").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp")


def gold_integrity_checks(items: DataFrame, orders: DataFrame, fact: DataFrame,
                          customers: DataFrame, products: DataFrame) -> DataFrame:
    """Named checks over gold; every check runs and reports its violations.

    The five fact checks come from one aggregate over the fact, left-joined to the known
    order ids and customer ids (one flag row per key), so the fact is read once.
    """
    def dup_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))

    known_orders = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn(
        "__order_known", F.lit(True))
    known_customers = customers.select("customer_id").distinct().withColumn("__customer_known", F.lit(True))
    flagged = fact.join(known_orders, "order_id", "left").join(known_customers, "customer_id", "left")
    item_rows = items.agg(F.count(F.lit(1))).scalar()
    stats = flagged.agg(
        F.count(F.when(F.col("customer_id").isNull() & F.col("order_status").isNull()
                       & F.col("__order_known").isNull(), 1)).alias("no_order"),
        (F.count(F.lit(1)) - item_rows).alias("multiplied"),
        F.count(F.when(F.col("customer_id").isNotNull() & F.col("__customer_known").isNull(), 1)).alias("missing_c"),
        F.count(F.when(F.col("total_payment_value") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("null_oid"),
    )
    fact_checks = stats.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(c).cast("bigint").alias("violations"))
        for name, c in (("fact_items_without_order", "no_order"), ("fact_rows_multiplied", "multiplied"),
                        ("fact_customer_not_in_dim", "missing_c"), ("payment_total_negative", "negative"),
                        ("fact_null_order_id", "null_oid"))])).alias("c")).select("c.*")
    key_checks = [
        dup_keys(customers, "customer_id").select(F.lit("dim_customers_key_unique").alias("check"),
                                                  F.col("v").cast("bigint").alias("violations")),
        dup_keys(products, "product_id").select(F.lit("dim_products_key_unique").alias("check"),
                                                F.col("v").cast("bigint").alias("violations")),
    ]
    return _union(key_checks + [fact_checks]).withColumn("passed", F.col("violations") == 0)


def layer_row_audit(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """Write silver and gold under ``work_dir`` and report rows in and out per table."""
    from auric.plans.layers import build_gold

    silver_dir = os.path.join(work_dir, "silver")
    gold_dir = os.path.join(work_dir, "gold")
    silver = bronze_to_silver(spark, root, silver_dir, tables=list(SOURCE_TABLES)).collect()
    rows = [("silver", r["table"], r["rows_in"], r["rows_out"]) for r in silver]
    out_by_table = {r["table"]: r["rows_out"] for r in silver}
    inputs = {"fact_order_items": "order_items", "dim_customers": "shop_customers", "dim_products": "products"}
    for r in write_gold(spark, build_gold(spark, silver_dir), gold_dir).collect():
        rows.append(("gold", r["table"], out_by_table.get(inputs[r["table"]], 0), r["rows_written"]))
    return spark.createDataFrame(
        [(layer, t, i, o, i - o) for layer, t, i, o in rows],
        "layer string, table_name string, rows_in bigint, rows_out bigint, removed bigint")


# ---- jobs -----------------------------------------------------------------------------------

def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(Lake(spark, root))


def table_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The keys of every silver table."""
    lake = Lake(spark, root)
    return table_keys({t: drop_seq(lake.silver(t)) for t in SOURCE_TABLES})


def key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return key_conflicts(Lake(spark, root))


def invalid_dates_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate the unreadable date texts and write them to a quarantine table."""
    path = table_path(work_root(spark, root, "quarantine"), "invalid_dates")
    write_counted(invalid_dates(Lake(spark, root)), path)
    return read_table(spark, path)


def category_translation_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return category_translation_gaps(lake.silver("products"), lake.silver("category_names"))


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return payment_reconciliation(lake.silver("order_items"), lake.payments_rollup())


def near_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_rows(Lake(spark, root))


def orphan_items_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return orphan_items(lake.silver("order_items"), lake.silver("shop_orders"))


def orders_without_items_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return orders_without_items(lake.orders_current_state(), lake.silver("order_items"))


def gold_integrity_checks_job(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return gold_integrity_checks(drop_seq(lake.silver("order_items")), lake.silver("shop_orders"),
                                 lake.fact_order_items(), lake.dim_customers(), lake.dim_products())


def layer_row_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return layer_row_audit(spark, root, work_root(spark, root, "audit"))


# ---- the same results as DuckDB SQL (over the layer CTEs of auric.plans.retail) -----------

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM {t}"
    for t in SOURCE_TABLES for c, _ in SOURCE_SCHEMAS[t]
)

KEY_CONFLICTS_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS keys, "
    f"count(*) FILTER (WHERE n >= 2) AS conflicting_keys FROM "
    f"(SELECT {k}, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (rn) FROM silver_{t} WHERE {k} IS NOT NULL) "
    f"GROUP BY {k})"
    for t, k in NATURAL_KEYS
)

INVALID_DATES_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND ({sql_parse_timestamp(c)}) IS NULL GROUP BY {c}"
    for t in ("order_items", "shop_orders", "order_reviews")
    for c, ty in SOURCE_SCHEMAS[t] if ty == "string" and ("date" in c or "timestamp" in c)
)

CATEGORY_TRANSLATION_GAPS_SQL = f"""WITH {GOLD_LAYER_SQL},
u AS (SELECT product_category_name, count(DISTINCT product_id) AS products FROM silver_products
      WHERE product_category_name IS NOT NULL GROUP BY 1),
t AS (SELECT product_category_name, count(DISTINCT product_category_name_english) AS n FROM silver_category_names GROUP BY 1)
SELECT u.product_category_name, u.products, coalesce(t.n, 0) AS translations
FROM u LEFT JOIN t ON u.product_category_name = t.product_category_name
WHERE coalesce(t.n, 0) = 0 OR t.n >= 2"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {GOLD_LAYER_SQL},
it AS (SELECT order_id, sum(coalesce(CAST(price AS DECIMAL(28,8)), 0) + coalesce(CAST(freight_value AS DECIMAL(28,8)), 0)) AS it
       FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY 1),
x AS (SELECT it.order_id, CAST(round(it.it, 2) AS DOUBLE) AS items_total,
             CAST(round(CAST(p.total_payment_value AS DECIMAL(28,8)), 2) AS DOUBLE) AS payments_total,
             CAST(round(CAST(p.total_payment_value AS DECIMAL(28,8)) - it.it, 2) AS DOUBLE) AS difference
      FROM it JOIN payments_rollup p ON it.order_id = p.order_id)
SELECT * FROM x WHERE NOT (difference BETWEEN -0.01 AND 0.01)"""

NEAR_DUPLICATE_ROWS_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS silver_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (rn) FROM silver_{t})) AS surplus_rows "
    f"FROM silver_{t}"
    for t in SOURCE_TABLES
)

ORPHAN_ITEMS_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT * EXCLUDE (rn) FROM silver_order_items i
WHERE NOT EXISTS (SELECT 1 FROM silver_shop_orders o WHERE o.order_id = i.order_id)"""

ORDERS_WITHOUT_ITEMS_SQL = f"""WITH {GOLD_LAYER_SQL}
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM orders_current_state o
WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)"""

GOLD_INTEGRITY_CHECKS_SQL = f"""WITH {GOLD_LAYER_SQL},
c AS (
  SELECT 'dim_customers_key_unique' AS "check", (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_products_key_unique', (SELECT count(*) FROM (SELECT product_id FROM dim_products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_items_without_order', (SELECT count(*) FROM fact_order_items f WHERE customer_id IS NULL AND order_status IS NULL
      AND NOT EXISTS (SELECT 1 FROM silver_shop_orders o WHERE o.order_id = f.order_id))
  UNION ALL SELECT 'fact_rows_multiplied', (SELECT count(*) FROM fact_order_items) - (SELECT count(*) FROM silver_order_items)
  UNION ALL SELECT 'fact_customer_not_in_dim', (SELECT count(*) FROM fact_order_items f WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id))
  UNION ALL SELECT 'payment_total_negative', (SELECT count(*) FROM fact_order_items WHERE total_payment_value < 0)
  UNION ALL SELECT 'fact_null_order_id', (SELECT count(*) FROM fact_order_items WHERE order_id IS NULL))
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c"""

_GOLD_INPUTS = (("fact_order_items", "order_items"), ("dim_customers", "shop_customers"), ("dim_products", "products"))

LAYER_ROW_AUDIT_SQL = f"WITH {GOLD_LAYER_SQL}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'silver' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
     f"(SELECT count(*) FROM silver_{t}) AS rows_out, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM silver_{t}) AS removed"
     for t in SOURCE_TABLES]
    + [f"SELECT 'gold', '{g}', (SELECT count(*) FROM silver_{s}), (SELECT count(*) FROM {g}), "
       f"(SELECT count(*) FROM silver_{s}) - (SELECT count(*) FROM {g})"
       for g, s in _GOLD_INPUTS]
)
