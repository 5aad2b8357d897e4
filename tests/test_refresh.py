"""Layers kept up to date export by export, against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from auric.plans import layers, refresh
from auric.plans.retail import SOURCE_TABLES
from auric.sources import keyed
from auric.sources.tables import read_table, table_path
from tests.conftest import rows_equal, spark_rows
from tests.helpers import write_fixture


def gold(spark, folder):
    return {t: spark_rows(read_table(spark, table_path(folder, t))) for t in layers.GOLD_TABLES}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """A hand-sized marketplace cut into three exports, and gold built from all of it at once."""
    base = tmp_path_factory.mktemp("exports")
    whole = write_fixture(spark, str(base / "whole"))
    for table in SOURCE_TABLES:
        rows = read_table(spark, table_path(whole, table), file_order=True)
        third = F.col("_row_seq") % 3
        for n in range(3):
            # Copies of earlier rows arrive with every export.
            rows.where(third <= n if n == 2 else third == n).write.parquet(table_path(str(base / str(n)), table))
    # The order of the exports is the order of the rows.
    joined = str(base / "joined")
    for table in SOURCE_TABLES:
        parts = [read_table(spark, table_path(str(base / str(n)), table), file_order=True).withColumn(
            "_row_seq", F.col("_row_seq") + 1000 * n) for n in range(3)]
        parts[0].unionByName(parts[1]).unionByName(parts[2]).write.parquet(table_path(joined, table))
    layers.bronze_to_silver(spark, joined, str(base / "silver"))
    layers.silver_to_gold(spark, str(base / "silver"), str(base / "gold"))
    return [str(base / str(n)) for n in range(3)], gold(spark, str(base / "gold"))


def test_exports_end_as_a_full_rebuild_also_after_a_stop_or_a_replay(spark, exports, tmp_path, monkeypatch):
    folders, expected = exports
    lake = str(tmp_path)
    refresh.add_export(spark, folders[0], lake, 0)
    renamed, rename = [], keyed.rename

    def stops(fs, old, new):
        renamed.append(new)
        if len(renamed) == 4:
            raise OSError("stopped for the test")
        return rename(fs, old, new)

    monkeypatch.setattr(keyed, "rename", stops)
    with pytest.raises(OSError):
        refresh.add_export(spark, folders[1], lake, 1)
    monkeypatch.setattr(keyed, "rename", rename)
    # The last rows also come again as an export of their own.
    for export, folder in ((1, 1), (2, 2), (3, 2)):
        report = refresh.add_export(spark, folders[folder], lake, export)
    got = gold(spark, f"{lake}/gold")
    for table, rows in expected.items():
        rows_equal(got[table], rows)
    rows = {(r["layer"], r["table"]): (r["rows"], r["rows_added"]) for r in report.collect()}
    assert rows["gold", "fact_order_items"] == (len(expected["fact_order_items"]), None)
    assert rows["silver", "order_items"][1] == 0
    with pytest.raises(ValueError):
        refresh.add_export(spark, folders[2], lake, 9)


def test_a_change_writes_only_the_parts_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    keyed.replace_keys(rows, path, "k")
    before = {f for f in spark.read.parquet(path).inputFiles()}
    change = spark.createDataFrame([("1", 1), ("2", 2), ("new", 3), (None, 4)], "k string, v int")
    for _ in range(2):
        keyed.replace_keys(change, path, "k")
    after = spark.read.parquet(path)
    assert len(before - set(after.inputFiles())) <= 4 < len(before)
    assert after.count() == 1002 and after.agg(F.sum("v")).first()[0] == 10
