"""Tables that are built from others once and then read by every job that needs them.

A derived table lives in the session's shared folder under its name and the version of its
sources: a checksum over the path, length and modification time of all their files.  A changed
source therefore leads to a new build, and an unchanged one to a plain scan, which prunes columns
and takes filters.

Every build writes a folder of its own, and readers take a finished one only.  Builds of the
same table at the same time do no harm, and a failed build is never read.

Large tables that are joined on the same key can be stored in buckets of it.  Such a table is also
known to the session's catalog, which is how Spark learns that its rows lie together already: joins
and groupings on the key then need no shuffle.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.session import checkpoint_root
from auric.sources.tables import filesystem

#: Part of every version: raise it when the rules that build derived tables change.
RULES = 1


def source_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """A name for the present files of ``paths``, from their listing; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    count, total = files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{RULES}-{count}-{int(total or 0) % (1 << 64):016x}"


def _finished(spark: SparkSession, folder: str) -> str | None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return min((s.getPath().getParent().toString() for s in found), default=None)


def table_folder(stored: DataFrame) -> str:
    """The folder that holds the files of a stored table."""
    return os.path.dirname(stored.inputFiles()[0])


def stored_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Bytes of all files at ``paths``, from the file system's own count."""
    total = 0
    for path in paths:
        fs, p, _ = filesystem(spark, path)
        total += fs.getContentSummary(p).getLength()
    return total


def _bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Open a table of buckets, telling the catalog about it if another session wrote it."""
    name = f"auric_{os.path.basename(path).replace('-', '_')}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)


def derived_table(spark: SparkSession, name: str, sources: Sequence[str], build: Callable[[], DataFrame],
                  key: str | None = None, buckets: int = 1) -> DataFrame:
    """The table that ``build`` gives for the present files of ``sources``, built if need be.

    With more than one of them, its rows are stored in ``buckets`` by ``key``.
    """
    folder = os.path.join(checkpoint_root(spark), "auric", "derived", f"{name}-{source_version(spark, sources)}")
    if key and buckets > 1:
        folder += f"-by-{key}-{buckets}"
    stored = _finished(spark, folder)
    if key and buckets > 1:
        if stored is None:
            stored = os.path.join(folder, uuid.uuid4().hex)
            # Each task holds one bucket, so a bucket is one file.
            build().repartition(buckets, key).write.bucketBy(buckets, key).option("path", stored).saveAsTable(
                f"auric_{os.path.basename(stored)}")
        return _bucketed(spark, stored, key, buckets)
    if stored is None:
        stored = os.path.join(folder, uuid.uuid4().hex)
        build().write.parquet(stored)
    return spark.read.parquet(stored)
