"""Scans and sinks: Parquet layer tables, raw CSV exports and SQL over Parquet files."""

from auric.sources.csv import NULL_TOKENS, infer_types, read_csv
from auric.sources.tables import (
    ROW_SEQ,
    list_tables,
    read_table,
    table_path,
    with_file_order,
    write_table,
)
from auric.sources.sql import sql_over_parquet

__all__ = [
    "NULL_TOKENS",
    "ROW_SEQ",
    "infer_types",
    "list_tables",
    "read_csv",
    "read_table",
    "sql_over_parquet",
    "table_path",
    "with_file_order",
    "write_table",
]
