"""Keep stored bronze, silver and gold up to date from one export after another.

``add_export`` takes the next export of the tables into a lake folder.  The layers end as a full
rebuild from all exports would, but the work follows what the export changes:

* **bronze** keeps each export in a folder of its own, with file order going on from the exports before;
* **silver** gets the rows that no earlier export holds, cleaned, in a folder per export;
* **gold** is built again only for the orders, customers and products that the new silver rows touch:
  a late payment or status reaches the items stored earlier, a new translation the products of its
  category.  Gold tables are dealt into parts by key, and only touched parts are written.

Exports are numbered from 0 in order of time.  Taking in the same export again, or again after a stop,
ends with the same tables: its own folders are replaced, and gold follows from silver.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.clean import clean_values, data_columns, dedup_rows, normalize_columns
from auric.operators.joins import rows_with_keys, rows_without_keys
from auric.plans.incremental import path_exists
from auric.plans.layers import GOLD_TABLES, for_each_table, stored_rows
from auric.plans.retail import SOURCE_TABLES, dim_customers, dim_products, fact_order_items
from auric.session import discard, store
from auric.sources.keyed import replace_keys
from auric.sources.tables import EXPORT, ROW_SEQ, read_table, table_path, write_table


def _exports(spark: SparkSession, path: str, until: int) -> DataFrame:
    """The rows of a layer table up to export ``until``, with file order."""
    return spark.read.parquet(path).where(F.col(EXPORT) <= until).drop(EXPORT)


def _add_bronze(spark: SparkSession, rows: DataFrame, path: str, export: int) -> None:
    """Store an export's rows; their file order goes on where the exports before end."""
    before = _exports(spark, path, export - 1).agg(F.max(ROW_SEQ)).first()[0] if export else None
    write_table(rows.withColumn(ROW_SEQ, F.col(ROW_SEQ) + F.lit(-1 if before is None else before) + 1), f"{path}/{EXPORT}={export}")


def _add_silver(spark: SparkSession, bronze: str, silver: str, export: int) -> None:
    """Clean and store the rows of an export that no earlier one holds."""
    fresh = dedup_rows(normalize_columns(spark.read.parquet(f"{bronze}/{EXPORT}={export}")))
    if export:
        fresh = store(fresh, "fresh")
        columns = data_columns(fresh)
        hashed = [c for c, t in fresh.dtypes if c in columns and t not in ("double", "float")]
        earlier = normalize_columns(_exports(spark, bronze, export - 1))
        repeated = rows_with_keys(earlier, fresh, columns, hashed)
        write_table(clean_values(rows_without_keys(fresh, repeated, columns)), f"{silver}/{EXPORT}={export}")
        discard(fresh)
    else:
        write_table(clean_values(fresh), f"{silver}/{EXPORT}=0")


def _refresh_gold(spark: SparkSession, silver_dir: str, gold_dir: str, export: int) -> None:
    """Build the gold rows again that the silver rows of ``export`` touch."""
    silver = {t: _exports(spark, table_path(silver_dir, t), export) for t in SOURCE_TABLES}
    new = {t: read_table(spark, f"{table_path(silver_dir, t)}/{EXPORT}={export}") for t in SOURCE_TABLES}

    def touched(key: str, *tables: DataFrame) -> DataFrame:
        return store(reduce(DataFrame.unionByName, [t.select(key) for t in tables]).distinct(), "touched")

    def refresh(name: str) -> None:
        if name == "fact_order_items":
            key = "order_id"
            keys = touched(key, new["order_items"], new["shop_orders"], new["order_payments"])
            rows = fact_order_items(*[rows_with_keys(silver[t], keys, [key]) if export else silver[t]
                                      for t in ("order_items", "shop_orders", "order_payments")])
        elif name == "dim_customers":
            key = "customer_id"
            keys = touched(key, new["shop_customers"])
            rows = dim_customers(rows_with_keys(silver["shop_customers"], keys, [key]) if export else silver["shop_customers"])
        else:
            key, category = "product_id", "product_category_name"
            translated = rows_with_keys(silver["products"], new["category_names"], [category])
            keys = touched(key, new["products"], translated)
            rows = dim_products(rows_with_keys(silver["products"], keys, [key]) if export else silver["products"],
                                silver["category_names"])
        replace_keys(rows, table_path(gold_dir, name), key)
        discard(keys)

    for_each_table(refresh, GOLD_TABLES)


def add_export(spark: SparkSession, export_dir: str, lake_dir: str, export: int) -> DataFrame:
    """Take export number ``export`` (one ``<table>.parquet`` each) into the layers under ``lake_dir``.

    Returns layer, table, rows (stored now) and rows_added (stored by this export; null for gold) and
    keeps them in ``lake_dir/run_report.parquet``.
    """
    bronze, silver, gold = (os.path.join(lake_dir, layer) for layer in ("bronze", "silver", "gold"))
    for earlier in range(export):
        if not path_exists(spark, f"{table_path(silver, SOURCE_TABLES[-1])}/{EXPORT}={earlier}/_SUCCESS"):
            raise ValueError(f"export {earlier} has to be taken in before export {export}")

    def take(name: str) -> None:
        rows = read_table(spark, table_path(export_dir, name), file_order=True)
        _add_bronze(spark, rows, table_path(bronze, name), export)
        _add_silver(spark, table_path(bronze, name), table_path(silver, name), export)

    for_each_table(take, SOURCE_TABLES)
    _refresh_gold(spark, silver, gold, export)
    report = [(layer, t, stored_rows(spark, table_path(folder, t)),
               stored_rows(spark, f"{table_path(folder, t)}/{EXPORT}={export}") if folder != gold else None)
              for layer, folder, tables in (("bronze", bronze, SOURCE_TABLES), ("silver", silver, SOURCE_TABLES),
                                            ("gold", gold, GOLD_TABLES)) for t in tables]
    written = spark.createDataFrame(report, "layer string, table string, rows long, rows_added long")
    write_table(written.coalesce(1), os.path.join(lake_dir, "run_report.parquet"))
    return written


def described_items(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Every item of written gold with its customer's state and its product's English category."""
    fact, customers, products = (read_table(spark, table_path(gold_dir, t)) for t in GOLD_TABLES)
    return fact.join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(
        products.select("product_id", "product_category_name_english"), "product_id", "left").select(
        *fact.columns, "customer_state", "product_category_name_english")
