"""Records of large CSV files whose quoted fields hold line breaks, read by many tasks.

A line break ends a record only outside quotes, which no task can tell from its own part of a file.
So a first pass counts the quotes in every part.  Added up over the parts before, an odd number means
that a part starts inside a quoted field.  Knowing that, each task joins the lines of its own records;
only a record that reaches over the end of a part has to be put together from pieces, one or two a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a row holds: a whole record, or a piece that another part begins, ends or both.
WHOLE, BEGUN_BEFORE, GOES_ON = 0, 1, 2
_COLUMNS = "file string, block long, row long, record string, piece int"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn lines (file, block, value, inside) that come in order into records and pieces of records."""
    part, row, held, piece = None, 0, [], WHOLE

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    for batch in batches:
        out = []
        odd = np.asarray(pc.count_substring(batch["value"], '"')) % 2 == 1
        for file, block, value, inside, turns in zip(*(batch[c].to_pylist() for c in ("file", "block", "value", "inside")), odd.tolist()):
            if part != (file, block):
                if held:
                    out.append((*part, row, "\n".join(held), piece | GOES_ON))
                part, row, held, piece = (file, block), 0, [], BEGUN_BEFORE if inside else WHOLE
                quoted = inside
            held.append(value)
            quoted ^= turns
            if not quoted:
                out.append((*part, row, "\n".join(held) if len(held) > 1 else value, piece))
                row, held, piece = row + 1, [], WHOLE
        yield table(out)
    if held:
        yield table([(*part, row, "\n".join(held), piece | GOES_ON)])


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some line of the files leaves a quoted field open."""
    return not _lines(spark, path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, row, record): every record of the files as text, headers and blank lines left out.

    The first three columns give the order of the records.
    """
    lines = _lines(spark, path)
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", (F.sum("quotes").over(before) % 2 == 1).alias("inside")).where("inside")
    # At most one row for each part of a file.
    placed = lines.join(F.broadcast(starts), ["file", "block"], "left").select(
        "file", "block", "value", F.coalesce("inside", F.lit(False)).alias("inside"))
    records = placed.mapInArrow(_join_lines, _COLUMNS)
    order = Window.partitionBy("file").orderBy("block", "row")
    begins = (F.col("piece") == GOES_ON).cast("int")
    pieces = records.where(F.col("piece") != WHOLE).withColumn("of", F.sum(begins).over(order))
    joined = pieces.groupBy("file", "of").agg(F.array_sort(F.collect_list(F.struct("block", "row", "record"))).alias("held")).select(
        "file", F.col("held")[0]["block"].alias("block"), F.col("held")[0]["row"].alias("row"),
        F.array_join("held.record", "\n").alias("record"))
    whole = records.where(F.col("piece") == WHOLE).select(*joined.columns)
    return whole.unionByName(joined).where("not (block = 0 and row = 0)").withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")
