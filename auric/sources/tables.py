"""Parquet layer tables.

A layer is a folder holding one table per ``<name>.parquet`` entry (a file or a directory of
part files).  Reading a table can attach ``_row_seq``, its file order: files ranked by path
name, then the row's position in its file (``_metadata.row_index``, read from the scan's
hidden metadata, no extra pass).  It is a single long, ``file_rank << 40 | row_index``:

* a single-file table needs no lookup (the rank is 0);
* for several files the ranks come from the driver's file listing (metadata only) and are joined
  to the rows by file path.  The lookup holds one small row per file; Spark broadcasts it
  only while it is small enough.

Jobs that must pick "the first row" of a key order by ``_row_seq`` instead of Spark's
arbitrary ``first()``.  A table that already stores ``_row_seq`` (a silver table written by
this library after a shuffle) keeps the stored value.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_SEQ = "_row_seq"
#: Which export a row of an upserted table came with; it comes before the file order.
EXPORT = "_export"
#: The part of a keyed table that a row lies in (see ``auric.sources.keyed``).
PART = "_part"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


ROW_BITS = 40
#: Scheme and slashes before a path; Spark writes them in more than one way.
SCHEME = r"^[^/:]+:/+"


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach ``_row_seq`` to a Parquet scan unless the table already stores it."""
    if ROW_SEQ in df.columns:
        return df
    files = sorted(df.inputFiles(), key=unquote)
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ROW_SEQ, row)
    paths = [re.sub(SCHEME, "/", f) for f in files]
    # Spark knows the size of a table that comes from Arrow, so it can broadcast it and leaves the rows where they are.
    ranks = df.sparkSession.createDataFrame(pa.table({"__file": paths, "__rank": pa.array(range(len(paths)), pa.int64())}))
    tagged = df.withColumn("__file", F.regexp_replace(F.col("_metadata.file_path"), SCHEME, "/")).withColumn("__row", row)
    return tagged.join(ranks, "__file", "left").withColumn(
        ROW_SEQ, F.shiftleft(F.col("__rank"), ROW_BITS) + F.col("__row")).drop("__file", "__rank", "__row")


def read_table(spark: SparkSession, path: str, file_order: bool = False) -> DataFrame:
    """Load a layer table; with ``file_order`` attach ``_row_seq``."""
    df = spark.read.parquet(path).drop(PART)
    if file_order:
        return with_file_order(df)
    return df.drop(ROW_SEQ, EXPORT)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a layer table with ``df``."""
    df.write.mode("overwrite").parquet(path)


def list_tables(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Entries directly in ``folder`` whose names end in ``suffix`` (files or directories).

    Listing goes through Hadoop's FileSystem, so it works on any cluster file system.
    Returns the full paths sorted by name; a missing folder gives an empty list.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def rename(fs, old, new) -> None:
    if not fs.rename(old, new):
        raise OSError(f"could not rename {old} to {new}")


def recover_table(spark: SparkSession, path: str) -> bool:
    """Finish an interrupted ``replace_table``; return whether a table exists at ``path``."""
    fs, p, jvm = filesystem(spark, path)
    if fs.exists(p):
        return True
    staged = jvm.org.apache.hadoop.fs.Path(path + ".staging")
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path + ".staging/_SUCCESS")):
        rename(fs, staged, p)
        return True
    return False


# Tables this process swapped into place; their replaced copies may be removed.
_SWAPPED_THIS_RUN: set[str] = set()


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` so that a failure at any point leaves a whole table.

    The new table is written next to the old one (``<path>.staging``), then the old table is
    renamed aside (``<path>.previous-<n>``) and the new one renamed into place; a reader that
    finds no table but a complete staging copy finishes the swap (``recover_table``).  A
    replaced copy is removed only when this process put it in place itself (repeated merges
    in one run, such as stream micro-batches); a table from an earlier run is kept aside.
    ``df`` must not read from ``path`` lazily: checkpoint it first.
    """
    spark = df.sparkSession
    fs, p, jvm = filesystem(spark, path)
    staged = path + ".staging"
    df.write.mode("overwrite").parquet(staged)
    previous = None
    if fs.exists(p):
        n = 0
        while fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{n}")):
            n += 1
        previous = jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{n}")
        rename(fs, p, previous)
    rename(fs, jvm.org.apache.hadoop.fs.Path(staged), p)
    if previous is not None and path in _SWAPPED_THIS_RUN:
        fs.delete(previous, True)
    _SWAPPED_THIS_RUN.add(path)
