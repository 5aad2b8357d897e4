import csv
import os
import random

import pytest

from auric.sources.csv import RaggedRowError, read_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quoted_commas_quotes_and_line_breaks_stay_in_one_field(spark, tmp_path):
    # Made-up review texts with the characters that break naive CSV readers.
    p = _write(tmp_path / "r.csv", 'id,msg,score\n1,"a ""q"", b",5\n2,"line1\r\nline2; x",4\n3,,3\n')
    rows = read_csv(spark, str(p)).orderBy("id").collect()
    assert [r["msg"] for r in rows] == ['a "q", b', "line1\r\nline2; x", None]
    assert read_csv(spark, str(p)).dtypes == [("id", "bigint"), ("msg", "string"), ("score", "bigint")]


def test_type_inference_and_missing_tokens(spark, tmp_path):
    p = _write(tmp_path / "t.csv", "zip,n,flag,day,x\n01001,NA,True,2020-01-01,1.5\n02002,3,False,2020-01-02,2\n")
    df, rows = read_csv(spark, str(p), return_rows_read=True)
    assert rows == 2
    assert df.dtypes == [("zip", "bigint"), ("n", "bigint"), ("flag", "boolean"), ("day", "string"), ("x", "double")]
    assert [tuple(r) for r in df.orderBy("zip").collect()] == [(1001, None, True, "2020-01-01", 1.5),
                                                               (2002, 3, False, "2020-01-02", 2.0)]


def test_all_null_column_is_string(spark, tmp_path):
    p = _write(tmp_path / "n.csv", "a,b\n1,\n2,NULL\n")
    assert read_csv(spark, str(p)).dtypes == [("a", "bigint"), ("b", "string")]


def test_short_rows_are_padded_long_rows_fail(spark, tmp_path):
    short = _write(tmp_path / "s.csv", "a,b,c\n1,2,3\n4,5\n")
    assert [tuple(r) for r in read_csv(spark, str(short)).orderBy("a").collect()] == [(1, 2, 3), (4, 5, None)]
    long_ = _write(tmp_path / "l.csv", "a,b\n1,2\n1,2,,4\n")
    with pytest.raises(RaggedRowError):
        read_csv(spark, str(long_))


def test_declared_schema_keeps_leading_zeros_and_rejects_ragged_rows(spark, tmp_path):
    ok = _write(tmp_path / "ok.csv", "zip,city\n01508, Sao Paulo \n")
    df = read_csv(spark, str(ok), schema="zip string, city string")
    assert [tuple(r) for r in df.collect()] == [("01508", " Sao Paulo ")]
    bad = _write(tmp_path / "bad.csv", "zip,city\n01508,x,extra\n")
    with pytest.raises(Exception):
        read_csv(spark, str(bad), schema="zip string, city string").collect()


def test_many_parts_give_the_records_in_order(spark, tmp_path):
    rng = random.Random(4)
    texts = ["plain", "", "two\nlines", 'a ""quote""', "\r\n\r\n", "comma, and\n" * 20, "é ß"]
    lines = ["id,msg,n"] + [f'{i},"{rng.choice(texts)}",{i % 7}' for i in range(400)]
    for name, ending in (("a", "\n"), ("b", "\r\n")):
        _write(tmp_path / f"{name}.csv", ending.join(lines) + (ending if name == "a" else ""))
    expected = []
    for name in "ab":
        with open(tmp_path / f"{name}.csv", encoding="utf-8", newline="") as f:
            expected += [(int(i), msg or None, int(n)) for i, msg, n in list(csv.reader(f))[1:]]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        read = read_csv(spark, str(tmp_path), schema="id int, msg string, n int", file_order=True)
        assert read.rdd.getNumPartitions() > 20
        rows = read.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r)[:3] for r in sorted(rows, key=lambda r: r["_row_seq"])] == expected


def test_header_only_file_gives_no_rows(spark, tmp_path):
    p = _write(tmp_path / "h.csv", "a,b\n")
    assert read_csv(spark, str(p)).count() == 0
    assert os.path.exists(p)
