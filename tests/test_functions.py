import datetime as dt

from pyspark.sql import functions as F

from auric.functions import WHITESPACE, parse_timestamp, round_money, rounded_sum, strip_ws


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame([("\t a b ",), ("   ",), (None,), ("　x ",), ("Sãó ",)], "s string")
    out = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert out == ["a b", "", None, "x", "Sãó"]


def test_white_space_set_has_the_29_python_characters():
    assert len(WHITESPACE) == 29
    assert all(ch.isspace() for ch in WHITESPACE)


def test_parse_timestamp_accepts_iso_forms_only(spark):
    values = ["2023-05-07 10:00:00", " 2023-05-07T10:00 ", "2023-05-07", "2023-05-07 10:00:00.123456",
              "n/d", "31/12/2023 10:00", "20230507", "2023-02-30 11:20:00", "0000-00-00 00:00:00",
              "2023-5-7 10:00:00", "2023-05-07 25:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert out[:4] == [dt.datetime(2023, 5, 7, 10), dt.datetime(2023, 5, 7, 10), dt.datetime(2023, 5, 7),
                       dt.datetime(2023, 5, 7, 10, 0, 0, 123456)]
    assert out[4:] == [None] * 8


def test_parse_timestamp_keeps_wall_clock_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2017-10-15 00:00:00",)], "s string")
        assert df.select(parse_timestamp("s").cast("string")).collect()[0][0] == "2017-10-15 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_money_rounds_half_up_on_exact_sums(spark):
    df = spark.createDataFrame([(1.005,), (0.1,), (0.2,), (None,), (float("nan"),)], "v double")
    row = df.agg(rounded_sum("v").alias("s")).collect()[0]
    assert row["s"] == 1.31
    assert spark.range(1).select(round_money(F.lit(1.005).cast("decimal(28,8)"))).collect()[0][0] == 1.01
