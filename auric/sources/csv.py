"""Raw CSV exports.

``read_csv`` keeps quoted commas, doubled quotes and quoted line breaks inside one field
(``multiLine`` and ``escape='"'``), turns the usual missing-value tokens into null and
infers one type per column in a single aggregate: bigint when every non-null value is an
integer, else double when every one is a number, else boolean when every one is True or
False, else string (an all-null column is a string).  Spark's own ``inferSchema`` is not used:
it picks 32-bit integers, keeps ``NA`` as text and parses dates whatever the column.

With ``schema=`` nothing is inferred and no extra pass is made; a row with more or fewer
fields than the header is then an error.  Without it, short rows are padded with nulls and
long rows are an error.

Files are split across tasks.  Where quoted fields hold line breaks, records are found first
(``auric.sources.csv_records``) and then parsed; ``multiline=False`` says that there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auric.sources.csv_records import csv_records, has_quoted_breaks
from auric.sources.tables import ROW_SEQ

# Field texts read as missing values.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Inf|INF|infinity|Infinity)$"
BOOLEAN_TEXTS = ["True", "False"]
TRUE_TEXTS = ["True"]

CORRUPT = "_corrupt_record"
SENTINEL = "\u0001end"


class RaggedRowError(ValueError):
    """A CSV record has more fields than its header (or fewer, under a declared schema)."""


def _reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
    )


def _header(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    return _reader(spark, multiline).csv(path).columns


def file_order_csv() -> F.Column:
    """File order of a CSV record: file path, split offset, position within the split."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _parsed(spark: SparkSession, path: str, schema: T.StructType | str, quoted_breaks: bool, file_order: bool,
            options: dict[str, str]) -> DataFrame:
    """The files under ``schema``, by Spark's parser; with quoted line breaks, record by record."""
    if not quoted_breaks:
        out = _reader(spark, False).options(**options).schema(schema).csv(path)
        return out.withColumn(ROW_SEQ, file_order_csv()) if file_order else out
    text = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = F.from_csv("record", text, {"escape": '"', "quote": '"', "multiLine": "true", **options})
    order = [F.struct("file", "block", "row").alias(ROW_SEQ)] if file_order else []
    return csv_records(spark, path).select(parsed.alias("fields"), *order).select("fields.*", *([ROW_SEQ] if order else []))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = True,
    file_order: bool = False,
    return_rows_read: bool = False,
):
    """Read CSV file(s) at ``path`` as described in the module docstring.

    Returns the DataFrame, or ``(DataFrame, rows_read)`` with ``return_rows_read`` (the count
    comes from the inference aggregate, so it costs nothing extra; it is None when a schema is
    declared and no inference pass runs).
    """
    multiline = multiline and has_quoted_breaks(spark, path)
    if schema is not None:
        # FAILFAST rejects records with more or fewer fields than the declared columns.
        out = _parsed(spark, path, schema, multiline, file_order, {"mode": "FAILFAST"})
        return (out, None) if return_rows_read else out

    names = _header(spark, path, multiline)
    string_schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names] + [T.StructField(CORRUPT, T.StringType())]
    )
    raw = _parsed(spark, path, string_schema, multiline, file_order,
                  {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    nulled = raw.select(
        *[F.when(~F.col(f"`{n}`").isin(NULL_TOKENS), F.col(f"`{n}`")).alias(n) for n in names],
        CORRUPT,
        *([ROW_SEQ] if file_order else []),
    )
    types, rows_read = infer_types(nulled, names)
    out = nulled.select(
        *[_cast_inferred(n, types[n]).alias(n) for n in names],
        *([ROW_SEQ] if file_order else []),
    )
    return (out, rows_read) if return_rows_read else out


def _long_row(n_fields: int) -> F.Column:
    """True for a malformed record with more fields than the header.

    The record is re-parsed with a sentinel field appended: in a record with too many
    fields the sentinel lands beyond the declared columns and is cut off.
    """
    probe_schema = ", ".join(f"f{i} string" for i in range(n_fields + 1))
    parsed = F.from_csv(
        F.concat(F.col(CORRUPT), F.lit("," + SENTINEL)), probe_schema, {"escape": '"', "mode": "PERMISSIVE"}
    )
    sentinel_seen = F.lit(False)
    for i in range(n_fields + 1):
        sentinel_seen = sentinel_seen | F.coalesce(parsed[f"f{i}"] == F.lit(SENTINEL), F.lit(False))
    return F.col(CORRUPT).isNotNull() & ~sentinel_seen


def infer_types(df: DataFrame, names: list[str]) -> tuple[dict[str, str], int]:
    """Pick one type per string column in a single aggregate; also count rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    if CORRUPT in df.columns:
        aggs.append(F.sum(F.when(_long_row(len(names)), 1).otherwise(0)).alias("__long"))
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        present = c.isNotNull()
        aggs += [
            F.sum(F.when(present, 1).otherwise(0)).alias(f"p{i}"),
            F.sum(F.when(present & ~(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()), 1)
                  .otherwise(0)).alias(f"i{i}"),
            F.sum(F.when(present & ~c.rlike(NUMBER_PATTERN), 1).otherwise(0)).alias(f"d{i}"),
            F.sum(F.when(present & ~c.isin(BOOLEAN_TEXTS), 1).otherwise(0)).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    if CORRUPT in df.columns and (row["__long"] or 0) > 0:
        raise RaggedRowError(f"{row['__long']} CSV record(s) have more fields than the header")
    types = {}
    for i, n in enumerate(names):
        if not row[f"p{i}"]:
            types[n] = "string"
        elif row[f"i{i}"] == 0:
            types[n] = "bigint"
        elif row[f"d{i}"] == 0:
            types[n] = "double"
        elif row[f"b{i}"] == 0:
            types[n] = "boolean"
        else:
            types[n] = "string"
    return types, int(row["__rows"])


def _cast_inferred(name: str, type_name: str) -> F.Column:
    c = F.col(f"`{name}`")
    if type_name == "bigint":
        return c.try_cast("bigint")
    if type_name == "double":
        return c.try_cast("double")
    if type_name == "boolean":
        return F.when(c.isNotNull(), c.isin(TRUE_TEXTS))
    return c
