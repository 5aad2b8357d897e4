from pyspark.sql import functions as F

from auric.operators.keyed import first_by_key, last_by_key, merge_first, merge_last
from auric.sources.tables import ROW_SEQ


def _seq(df):
    return df.withColumn(ROW_SEQ, F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"),
                                           F.col("pos").alias("row"))).drop("pos")


ROWS = [("k1", "first", 1), ("k2", "only", 2), ("k1", "second", 3), ("k1", "third", 4), (None, "nokey", 5)]


def test_first_and_last_do_not_depend_on_partitioning(spark):
    df = _seq(spark.createDataFrame(ROWS, "k string, v string, pos long"))
    for n in (1, 3, 7):
        parts = df.repartition(n)
        first = {r["k"]: r["v"] for r in first_by_key(parts, "k").collect()}
        last = {r["k"]: r["v"] for r in last_by_key(parts, "k").collect()}
        assert first == {"k1": "first", "k2": "only", None: "nokey"}
        assert last == {"k1": "third", "k2": "only", None: "nokey"}


def test_merge_last_in_slices_equals_one_merge_and_replays_change_nothing(spark):
    df = _seq(spark.createDataFrame(ROWS[:4], "k string, v string, pos long"))
    empty = df.limit(0)
    whole = sorted(merge_last(empty, df, "k").collect())
    first_half = df.where(F.col(ROW_SEQ)["row"] <= 2)
    second_half = df.where(F.col(ROW_SEQ)["row"] > 2)
    stepwise = merge_last(merge_last(empty, first_half, "k"), second_half, "k")
    assert sorted(stepwise.collect()) == whole
    assert sorted(merge_last(stepwise, second_half, "k").collect()) == whole
    assert sorted(merge_last(stepwise, first_half, "k").collect()) == whole


def test_merge_first_keeps_stored_rows(spark):
    df = _seq(spark.createDataFrame(ROWS[:4], "k string, v string, pos long"))
    stored = first_by_key(df.where(F.col(ROW_SEQ)["row"] >= 3), "k")
    merged = merge_first(stored, df, "k")
    assert {r["k"]: r["v"] for r in merged.collect()} == {"k1": "second", "k2": "only"}
    assert sorted(merge_first(merged, df, "k").collect()) == sorted(merged.collect())
