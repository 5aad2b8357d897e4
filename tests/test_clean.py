import datetime as dt

import pytest
from pyspark.sql import functions as F

from auric.operators.clean import (
    ColumnCollisionError,
    clean_table,
    coerce_dates,
    dedup_rows,
    discover_formats,
    normalize_columns,
    trim_text,
)
from auric.sources.tables import ROW_SEQ


def test_normalize_columns_strips_and_lowercases(spark):
    df = spark.createDataFrame([(1, 2)], "` A b ` int, `X.y\t` int")
    assert normalize_columns(df).columns == ["a b", "x.y"]


def test_normalize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`ID` int, `id ` int")
    with pytest.raises(ColumnCollisionError):
        normalize_columns(df)


def test_dedup_rows_treats_nulls_as_equal_and_keeps_first_position(spark):
    rows = [("a", None, 1), ("a", None, 2), ("b", 1.0, 3), ("a", None, 4)]
    df = spark.createDataFrame(rows, "k string, v double, pos long").withColumn(
        ROW_SEQ, F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"), F.col("pos").alias("row"))
    ).drop("pos")
    out = sorted((r["k"], r["v"], r[ROW_SEQ]["row"]) for r in dedup_rows(df).collect())
    assert out == [("a", None, 1), ("b", 1.0, 3)]


def test_coerce_dates_by_name_only(spark):
    df = spark.createDataFrame([("alice", "2020-01-02", "2020-01-02", "x")],
                               "updated_by string, created_at string, order_date string, candidate string")
    out = coerce_dates(df, keywords=("date", "timestamp", "up")).collect()[0]
    assert out["updated_by"] is None
    assert out["created_at"] == "2020-01-02"
    assert out["order_date"] == dt.datetime(2020, 1, 2)
    assert out["candidate"] is None  # 'date' is a substring of 'candidate'


def test_coerce_dates_twice_equals_once(spark):
    df = spark.createDataFrame([("2020-01-02 10:00:00",), ("bad",)], "x_date string")
    once = coerce_dates(df)
    assert once.collect() == coerce_dates(once).collect()


def test_trim_text_keeps_nulls_and_can_fill_them(spark):
    df = spark.createDataFrame([(" a\t", 1), (None, 2), ("  ", 3)], "s string, n int")
    assert [r[0] for r in trim_text(df).collect()] == ["a", None, ""]
    assert [r[0] for r in trim_text(df, null_text="None").collect()] == ["a", "None", ""]


def test_clean_table_dedups_before_trimming(spark):
    df = spark.createDataFrame([("x ", "2020-01-01"), ("x", "2020-01-01"), ("x", "2020-01-01")],
                               "Name string, `Event_Date ` string")
    out = clean_table(df)
    assert out.columns == ["name", "event_date"]
    assert out.count() == 2  # the padded copy survives and becomes equal to its twin
    assert out.distinct().count() == 1


def test_whole_numbers_are_nanoseconds_unless_a_form_is_declared(spark):
    df = spark.createDataFrame([(1_700_000_000_123_456_789,), (-1,), (20230507,), (None,)], "order_date long")
    assert [r[0] for r in coerce_dates(df).collect()] == [
        dt.datetime(2023, 11, 14, 22, 13, 20, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        dt.datetime(1970, 1, 1, 0, 0, 0, 20230), None]
    declared = coerce_dates(df, formats={"order_date": "yyyyMMdd"})
    assert [r[0] for r in declared.collect()] == [None, None, dt.datetime(2023, 5, 7), None]


def test_declared_forms_in_any_time_zone(spark):
    values = ["26/03/2023 02:30:00", " 01/02/2023 00:00:00\t", "31/02/2023 00:00:00", "2023-02-01 00:00:00", "n/d", None,
              "01/02/2023 00:00:00\n1", "1/2/2023 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "sent_date string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    for other in ("Europe/Berlin", "UTC"):  # the first time doesn't exist in Berlin
        spark.conf.set("spark.sql.session.timeZone", other)
        got = [r[0] for r in coerce_dates(df, formats={"sent_date": "dd/MM/yyyy HH:mm:ss"}).collect()]
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert got == [dt.datetime(2023, 3, 26, 2, 30), dt.datetime(2023, 2, 1)] + [None] * 6
    with pytest.raises(ValueError):
        coerce_dates(df, formats={"sent_date": "HH:mm"})


def test_forms_are_discovered_from_the_values(spark):
    df = spark.createDataFrame([("13/02/2023", 20230213, "2023-02-13", "x"), ("01/02/2023", 20230201, "01/02/2023", "y"),
                                (None, None, "2023-02-14", None)],
                               "a_date string, b_date long, c_date string, d_date string")
    assert discover_formats(df) == {"a_date": "dd/MM/yyyy", "b_date": "yyyyMMdd"}


def test_clean_table_without_file_order(spark):
    df = spark.createDataFrame([("a ", 1), ("a ", 1), ("b", None)], "k string, n int")
    assert sorted(clean_table(df).collect()) == [("a", 1), ("b", None)]
