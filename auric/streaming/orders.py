"""Orders followed one by one while their rows arrive on streams.

The rows of an order, of its items and of its payments meet in one streaming aggregation by
``order_id``, whose state Spark keeps from batch to batch.  After each batch it gives one row for
every order that the batch touched and for no other, and these rows are added to a table of changes,
one folder per batch.  The work of a batch therefore follows the batch, however many orders are
stored, and a batch that is repeated after a failure replaces its own folder.

``latest_orders`` reads the newest row of each order from that table; what is open, overdue or ready
to ship are filters on it, so they are never behind the stream.

Rows may arrive in any interleaving.  Rows that are equal in every column count once, at the place of
the first copy, and the state keeps the distinct rows of every order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auric.functions.dates import parse_timestamp
from auric.functions.money import exact, round_money
from auric.functions.text import strip_ws
from auric.operators.keyed import last_by_key
from auric.plans.retail import SOURCE_SCHEMAS
from auric.sources.tables import write_table
from auric.streaming.jobs import FILE, csv_stream, declared_schema, run, silver_rules

BATCH = "batch"
PLACE = "_place"
TOTAL_TYPE = "decimal(38,8)"
ORDER_COLUMNS = [c for c, _ in SOURCE_SCHEMAS["shop_orders"]]
#: An order with one of these states is settled and can't be overdue.
FINAL_STATUSES = ("delivered", "canceled", "unavailable")
#: An order with one of these states, in any case, doesn't wait for shipping.
SENT_OR_DROPPED = ("shipped", *FINAL_STATUSES)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = 0
    for batch in batches:
        yield pa.record_batch([*batch.columns, pa.array(np.arange(at, at + batch.num_rows))], [*batch.schema.names, PLACE])
        at += batch.num_rows


def _events(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """The rows of a landing folder as (order_id, <table>), the latter holding the whole row."""
    rows = csv_stream(spark, landing, declared_schema(table))
    row = F.struct(*[c for c, _ in SOURCE_SCHEMAS[table]])
    if table == "shop_orders":
        # A task reads each of its files from the first row to the last, so counting gives their order.
        rows = rows.mapInArrow(_number, f"{declared_schema(table)}, {FILE} string, {PLACE} long")
        row = F.struct(FILE, PLACE, row.alias("row"))
    return rows.select(strip_ws(F.col("order_id")).alias("order_id"), row.alias(table))


def _total(rows: str, *columns: str) -> Column:
    """The exact sum of ``columns`` over an array of rows, nulls counting as 0."""
    zero = F.lit(0).cast(TOTAL_TYPE)

    def add(total: Column, row: Column) -> Column:
        for c in columns:
            total = (total + F.coalesce(exact(row[c]), zero)).cast(TOTAL_TYPE)
        return total

    return F.aggregate(rows, zero, add)


def follow_orders(spark: SparkSession, changes: str, checkpoint: str, orders: str, items: str | None = None,
                  payments: str | None = None) -> StreamingQuery:
    """Add the changes that newly landed files bring to the table ``changes``.

    ``orders``, ``items`` and ``payments`` are landing folders; a table that is left out counts no rows.
    Give the same folders on every run with one checkpoint.  The columns are those of a cleaned order (null
    until its first row arrives), ``order_rows``, ``items``, ``due``, ``payments``, ``paid``,
    ``latest_purchase`` (over all rows of the order) and the number of the batch.
    """
    events = _events(spark, orders, "shop_orders")
    none = {t: F.lit(None).cast(f"struct<{', '.join(f'{c}: {k}' for c, k in SOURCE_SCHEMAS[t])}>").alias(t)
            for t in ("order_items", "order_payments")}
    events = events.select("*", *none.values())
    for table, landing in (("order_items", items), ("order_payments", payments)):
        if landing:
            events = events.unionByName(_events(spark, landing, table), allowMissingColumns=True)
    purchase = parse_timestamp(F.col("shop_orders.row.order_purchase_timestamp"))
    state = events.groupBy("order_id").agg(
        F.collect_list("shop_orders").alias("order_rows"), F.max(purchase).alias("latest_purchase"),
        F.collect_set("order_items").alias("items"), F.collect_set("order_payments").alias("payments"))
    # The first copy of each distinct row stays in its place; the last of these is the current row.
    distinct = F.array_distinct(F.transform(F.array_sort("order_rows"), lambda r: r["row"]))
    current = state.withColumn("order_rows", distinct).withColumn(
        "row", F.get("order_rows", F.size("order_rows") - 1)).select(
        "order_id", *[F.col("row")[c].alias(c) for c in ORDER_COLUMNS if c != "order_id"],
        F.size("order_rows").alias("order_rows"), "latest_purchase",
        F.size("items").alias("items"), _total("items", "price", "freight_value").alias("due"),
        F.size("payments").alias("payments"), _total("payments", "payment_value").alias("paid"))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{changes}/{BATCH}={batch_id}")

    return run(silver_rules(current).writeStream.outputMode("update").foreachBatch(add)
               .option("checkpointLocation", checkpoint))


def latest_orders(spark: SparkSession, changes: str) -> DataFrame:
    """The newest row of each order in a table that ``follow_orders`` keeps."""
    return last_by_key(spark.read.parquet(changes), "order_id", BATCH).drop(BATCH)


def current_orders(spark: SparkSession, changes: str) -> DataFrame:
    """The latest row of every order, cleaned; orders known only by items or payments are left out."""
    return latest_orders(spark, changes).where("order_id is not null and order_rows > 0").select(*ORDER_COLUMNS)


def overdue_orders(spark: SparkSession, changes: str) -> DataFrame:
    """Orders still open and undelivered whose promised day lies before the latest day of purchase."""
    today = F.to_date(F.lit(spark.read.parquet(changes).agg(F.max("latest_purchase")).first()[0]))
    promised = F.to_date("order_estimated_delivery_date")
    return current_orders(spark, changes).where(
        ~F.col("order_status").isin(*FINAL_STATUSES) & F.col("order_delivered_customer_date").isNull() & (promised < today)
    ).select("order_id", "order_status", "order_estimated_delivery_date",
             F.datediff(today, promised).cast("int").alias("days_overdue"))


def ready_to_ship(spark: SparkSession, changes: str) -> DataFrame:
    """Orders that wait for shipping and whose payments cover their items: order_id, order_status, due, paid."""
    waits = F.col("order_delivered_carrier_date").isNull() & ~F.lower(F.coalesce("order_status", F.lit(""))).isin(*SENT_OR_DROPPED)
    return latest_orders(spark, changes).where("order_id is not null and order_rows > 0 and items > 0 and payments > 0").where(
        waits & (F.round("paid", 2) >= F.round("due", 2))).select(
        "order_id", "order_status", round_money("due").alias("due"), round_money("paid").alias("paid"))
