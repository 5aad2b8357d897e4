"""SQL over Parquet files.

``sql_over_parquet(spark, "SELECT ... FROM {f} JOIN {c} ...", f=path, c=path)`` binds each
placeholder to a Parquet scan, the Spark counterpart of running SQL directly on files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_parquet(spark: SparkSession, sql: str, **paths: str) -> DataFrame:
    frames = {name: spark.read.parquet(path) for name, path in paths.items()}
    return spark.sql(sql, **frames)
