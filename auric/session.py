"""Where jobs write their tables.

Jobs that materialize tables write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the storage Spark itself uses to cut lineage), so every executor
sees the files and a lost executor never takes a table with it.  Each call gets a folder of
its own: a result read lazily from one run stays readable after the next run.

A session without that setting may only run on a single machine, where a fresh local folder
serves; on a cluster the missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; chosen here only for an unconfigured local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="auric-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, source: str, purpose: str) -> str:
    """A new folder for the tables that one run of a job derives from ``source``."""
    name = os.path.basename(source.rstrip("/")) or "source"
    return os.path.join(checkpoint_root(spark), "auric", f"{purpose}-{name}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the stored table.

    Cuts lineage and keeps the rows when executors are lost.  ``discard`` frees the files.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "auric", f"{purpose}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored._auric_path = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the files behind a table that ``store`` wrote in this run."""
    spark = stored.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored._auric_path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
