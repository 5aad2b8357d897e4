"""Joins on several keys and on few keys of many rows."""

from pyspark.sql import functions as F

from auric.operators.joins import preaggregated_join, rows_with_keys, rows_without_keys
from tests.conftest import spark_rows


def test_children_with_a_null_in_any_key_are_left_out(spark):
    left = spark.createDataFrame([("a", 1), ("a", None), (None, 1)], "k string, n int")
    child = spark.createDataFrame([("a", 1, 5), ("a", 1, 6), ("a", None, 7), (None, 1, 8)], "k string, n int, v int")
    got = spark_rows(preaggregated_join(left, child, ["k", "n"], F.sum("v").alias("v")))
    assert sorted(got, key=str) == sorted([("a", 1, 11), ("a", None, None), (None, 1, None)], key=str)


def test_rows_are_split_by_their_keys(spark):
    rows = spark.range(5000).select((F.col("id") % 1000).alias("k"), F.when(F.col("id") % 2 == 0, "even").alias("kind"))
    keys = spark.createDataFrame([(4, "even"), (5, None), (5, None), (6, None), (2000, "even")], "k long, kind string")
    inside = spark_rows(rows_with_keys(rows, keys, ["k", "kind"]))
    assert sorted(inside, key=str) == [(4, "even")] * 5 + [(5, None)] * 5
    assert rows_without_keys(rows, keys, ["k", "kind"]).count() == 4990
    assert rows_with_keys(rows, keys.limit(0), ["k", "kind"]).count() == 0
