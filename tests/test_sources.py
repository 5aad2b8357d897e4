from pyspark.sql import functions as F

from auric.operators.joins import salted_lookup
from auric.sources.tables import ROW_SEQ, read_table, with_file_order


def test_file_order_ranks_files_by_name_then_rows(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(0, 1000, 1, 5).withColumn("v", F.col("id") * 2).write.parquet(path)
    df = read_table(spark, path, file_order=True)
    assert dict(df.dtypes)[ROW_SEQ] == "bigint"
    assert [r[0] for r in df.orderBy(ROW_SEQ).select("id").collect()] == list(range(1000))


def test_stored_file_order_is_kept(spark, tmp_path):
    path = str(tmp_path / "s.parquet")
    spark.createDataFrame([(1, 30), (2, 10), (3, 20)], f"x int, {ROW_SEQ} long").repartition(3).write.parquet(path)
    df = read_table(spark, path, file_order=True)
    assert [r[0] for r in df.orderBy(ROW_SEQ).collect()] == [2, 3, 1]
    assert ROW_SEQ not in read_table(spark, path).columns


def test_salted_lookup_equals_a_plain_left_join_with_a_hot_key(spark):
    # Made-up keys: 'hot' holds a third of the rows, 'gone' has no lookup row.
    rows = [(i, "hot" if i % 3 == 0 else ("gone" if i % 7 == 0 else f"k{i % 50}")) for i in range(3000)]
    left = spark.createDataFrame(rows, "id long, key string")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(50)], "key string, val string")
    salted = salted_lookup(left, right, "key", ["val"], ["id"], buckets=8)
    plain = left.join(right, "key", "left")
    assert sorted(salted.select("id", "key", "val").collect()) == sorted(plain.select("id", "key", "val").collect())


def test_file_order_is_one_number_for_any_file_name(spark, tmp_path):
    for name in ("b part.parquet", "a+%20é.parquet"):
        spark.range(3).coalesce(1).write.parquet(str(tmp_path / "t" / name))
    df = with_file_order(spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "t")))
    assert dict(df.dtypes)["_row_seq"] == "bigint"
    assert sorted(r[0] for r in df.select("_row_seq").collect()) == [0, 1, 2, 1 << 40, (1 << 40) + 1, (1 << 40) + 2]


def test_file_order_leaves_the_rows_where_they_are(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(0, 1000, 1, 5).write.parquet(path)
    plan = read_table(spark, path, file_order=True)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
