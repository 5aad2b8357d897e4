"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="auric-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("auric-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="auric-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``root``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (_norm(v) for v in row))


def rows_equal(actual: list, expected: list, rel: float = 1e-9) -> None:
    """Compare two row lists as multisets, floats within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
