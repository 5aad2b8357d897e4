"""Incremental maintenance of keyed gold tables.

A keyed table lives at a path.  ``merge_into`` folds a batch into it and replaces it:

* ``mode="last"`` is an upsert: for each key the row of the latest export wins, and within an
  export the row latest in file order (``_row_seq``).  So a later status update replaces the
  earlier row, and replaying a batch under its own export number changes nothing.
* ``mode="first"`` inserts only keys not yet stored; stored rows stay as they are.

Only the parts of the table that hold keys of the batch are read and written again, and a run that
stops part way leaves a whole table (see ``auric.sources.keyed``).

``append_fact_batch`` grows the item fact from a batch of raw item rows without recomputing
earlier batches.  Raw rows already seen (exact copies, nulls equal) are dropped by an anti
join against a table of seen rows, as one silver pass over all batches would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.clean import clean_table, data_columns, dedup_rows, normalize_columns
from auric.operators.joins import rows_without_keys
from auric.operators.keyed import first_by_key, merge_last
from auric.plans.retail import Lake, drop_seq, item_fact, payments_rollup
from auric.session import checkpoint_root, work_root
from auric.sources.keyed import finish_change, replace_keys, stored_keys
from auric.sources.tables import EXPORT, ROW_SEQ, read_table, table_path, write_table


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (shared storage), cutting the lineage before an overwrite."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def merge_into(spark: SparkSession, path: str, batch: DataFrame, keys, mode: str = "last",
               export: int = 0) -> DataFrame:
    """Merge ``batch`` (with ``_row_seq``) into the keyed table at ``path``; return the table.

    File order starts anew with every export, so each needs a number of its own, in order of
    time; slices of one export share it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    batch = batch.withColumn(EXPORT, F.lit(export).cast("long"))
    stored = batch.limit(0)
    if finish_change(spark, path):
        table = read_table(spark, path, file_order=True)
        if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in batch.schema]:
            raise ValueError(f"stored table at {path} has schema {table.schema.simpleString()}, "
                             f"the batch has {batch.schema.simpleString()}")
        stored = stored_keys(spark, path, batch.select(*keys).distinct())
    if mode == "last":
        changed = merge_last(stored, batch, keys, [EXPORT, ROW_SEQ])
    elif mode == "first":
        changed = rows_without_keys(first_by_key(batch, keys), stored, keys)
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    replace_keys(changed, path, keys)
    return read_table(spark, path, file_order=True)


def dim_customers_merge(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge silver customer rows into the customer dimension: new ids inserted with their
    first row, existing ids kept."""
    keyed = batch.where(F.col("customer_id").isNotNull())
    return drop_seq(merge_into(spark, path, first_by_key(keyed, "customer_id"), "customer_id", mode="first"))


def append_fact_batch(spark: SparkSession, fact_path: str, seen_path: str, batch_id: int,
                      raw_items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Append the fact rows of batch ``batch_id`` of raw (bronze) item rows; return the fact.

    ``orders`` and ``payments`` are complete silver tables.  ``seen_path`` stores every
    distinct raw item row already processed.  Each batch writes its own ``batch=<id>``
    partition of both tables, so rerunning a batch after a stop replaces its partitions
    instead of adding rows twice, and earlier batches are never recomputed.
    """
    named = normalize_columns(raw_items)
    distinct_batch = drop_seq(dedup_rows(named))
    cols = data_columns(distinct_batch)
    if path_exists(spark, seen_path):
        seen = read_table(spark, seen_path).where(F.col("batch") != batch_id).drop("batch")
        cond = None
        for c in cols:
            eq = distinct_batch[c].eqNullSafe(seen[c])
            cond = eq if cond is None else cond & eq
        fresh = distinct_batch.join(seen, cond, "left_anti")
    else:
        fresh = distinct_batch
    fresh = materialize(fresh)
    write_table(fresh, f"{seen_path}/batch={batch_id}")
    rows = drop_seq(item_fact(clean_table(fresh), orders, payments_rollup(payments)))
    write_table(rows, f"{fact_path}/batch={batch_id}")
    return read_table(spark, fact_path).drop("batch")


# ---- jobs -----------------------------------------------------------------------------------

def orders_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert silver orders into the keyed current-state table; return it."""
    path = table_path(work_root(spark, root, "current_state"), "shop_orders")
    merged = merge_into(spark, path, Lake(spark, root).silver("shop_orders").where(F.col("order_id").isNotNull()),
                        "order_id", mode="last")
    return drop_seq(merged)


def fact_current_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fact_current_orders()


def payments_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).payments_rollup()

