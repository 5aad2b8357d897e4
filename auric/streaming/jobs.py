"""Streaming ingest, dedup, append and running aggregates.

Sources read each landing folder as a file stream under a declared schema (no inference).  A
micro-batch takes as many bytes as the session's cores read at once, however many files hold them:
every batch also has a fixed cost, so a backlog of small files is taken in few batches.  ``run``
drains all files present with an ``availableNow`` trigger and returns; calling it again later
picks up files that landed since, from the checkpoint.

Deduplication across the whole stream uses Spark's streaming ``dropDuplicates`` (its state
store keeps the rows seen so far).  Jobs that follow single orders are in ``auric.streaming.orders``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auric.functions.money import exact_sum, round_money
from auric.operators.clean import coerce_dates, trim_text
from auric.plans.retail import ORDER_COLUMNS_IN_FACT, SOURCE_SCHEMAS, item_fact
from auric.sources.derived import stored_bytes
from auric.sources.tables import write_table

FILE = "_source_file"
#: What one task reads, as in Spark's own file scans.
BYTES_PER_CORE = 1 << 27


def declared_schema(table: str) -> str:
    """A source table's stored column types (dates stay text)."""
    return ", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS[table])


def csv_stream(spark: SparkSession, folder: str, schema: str, least_bytes: int = 0) -> DataFrame:
    """A file stream of CSV exports with a header, quoted fields and the source file name.

    Each file is read in order by one task.  A batch takes ``BYTES_PER_CORE`` for every core, or
    ``least_bytes`` if that is more, as far as so much has landed.
    """
    batch_bytes = max(spark.sparkContext.defaultParallelism * BYTES_PER_CORE, least_bytes)
    stream = (
        spark.readStream.schema(schema)
        .option("header", True).option("multiLine", True).option("escape", '"')
        .option("mode", "FAILFAST").option("maxBytesPerTrigger", batch_bytes)
        .csv(folder)
    )
    return stream.withColumn(FILE, F.col("_metadata.file_path"))


def run(query_builder) -> StreamingQuery:
    """Start a writer with an ``availableNow`` trigger and wait until it has drained."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def silver_rules(df: DataFrame) -> DataFrame:
    """The silver date and text rules (no dedup), usable on streams and batches."""
    return trim_text(coerce_dates(df))


# ---- appends: exactly-once file sink ---------------------------------------------------------

def bronze_ingest(spark: SparkSession, landing: str, table: str, bronze: str, checkpoint: str) -> StreamingQuery:
    """Append every landed file's rows to the bronze table, under the declared schema."""
    rows = csv_stream(spark, landing, declared_schema(table)).drop(FILE)
    return run(rows.writeStream.format("parquet").option("path", bronze)
               .option("checkpointLocation", checkpoint).outputMode("append"))


def dedup_items(spark: SparkSession, landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct raw item row once, whatever copies land later."""
    cols = [c for c, _ in SOURCE_SCHEMAS["order_items"]]
    rows = csv_stream(spark, landing, declared_schema("order_items")).drop(FILE).dropDuplicates(cols)
    return run(rows.writeStream.format("parquet").option("path", out)
               .option("checkpointLocation", checkpoint).outputMode("append"))


def _item_facts(spark: SparkSession, landing: str, orders: DataFrame, rollup: DataFrame | None) -> DataFrame:
    """New distinct items with their orders (and payments).

    Every batch reads the stored orders again, so it takes at least as many bytes of items as they
    have; rereading then costs no more than the stream itself, however large both grow.
    """
    cols = [c for c, _ in SOURCE_SCHEMAS["order_items"]]
    landed = csv_stream(spark, landing, declared_schema("order_items"), stored_bytes(spark, map(unquote, orders.inputFiles())))
    items = silver_rules(landed.drop(FILE).dropDuplicates(cols))
    if rollup is None:
        o = orders.select(F.col("order_id").alias("__oid"), *ORDER_COLUMNS_IN_FACT)
        joined = items.join(o, items["order_id"] == o["__oid"], "left").drop("__oid")
        return joined
    return item_fact(items, orders, rollup)


def fact_append(spark: SparkSession, landing: str, orders: DataFrame, rollup: DataFrame, fact: str,
                checkpoint: str) -> StreamingQuery:
    """Append the gold fact rows of each new distinct item row (stream-static joins)."""
    rows = _item_facts(spark, landing, orders, rollup)
    return run(rows.writeStream.format("parquet").option("path", fact)
               .option("checkpointLocation", checkpoint).outputMode("append"))


# ---- running aggregates: complete mode, table replaced per batch -----------------------------

def _replace_with(path: str, shape):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(shape(batch), path)
    return write


def hourly_revenue(spark: SparkSession, landing: str, orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Items and revenue per purchase hour; late items still count in their own hour."""
    rows = _item_facts(spark, landing, orders, None).where(F.col("order_purchase_timestamp").isNotNull())
    agg = rows.groupBy(F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("items"), exact_sum("price").alias("rev"))
    def shape(b: DataFrame) -> DataFrame:
        return b.select("hour", "items", round_money("rev").alias("revenue"))

    return run(agg.writeStream.outputMode("complete").foreachBatch(_replace_with(out, shape))
               .option("checkpointLocation", checkpoint))


def daily_review_scores(spark: SparkSession, landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Reviews per answer day and their mean score, exact repeats counted once."""
    cols = [c for c, _ in SOURCE_SCHEMAS["order_reviews"]]
    rows = silver_rules(csv_stream(spark, landing, declared_schema("order_reviews")).drop(FILE).dropDuplicates(cols))
    agg = rows.where(F.col("review_answer_timestamp").isNotNull()).groupBy(
        F.to_date("review_answer_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("total"))
    def shape(b: DataFrame) -> DataFrame:
        return b.select("day", "reviews", (F.col("total") / F.col("reviews")).alias("avg_score"))

    return run(agg.writeStream.outputMode("complete").foreachBatch(_replace_with(out, shape))
               .option("checkpointLocation", checkpoint))
