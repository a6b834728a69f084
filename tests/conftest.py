"""Shared fixtures: one local Spark session and DuckDB views over the same raw tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from stockroom.session import RECOMMENDED_CONF
from stockroom.sources.tables import RAW_TABLES, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("stockroom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="stockroom-tests-")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None) if value.utcoffset().total_seconds() == 0 else value
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    return value


def _order(row: tuple):
    """Sort by exact fields first; floats only as a coarse tie-break."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    coarse = tuple(f"{v:.6g}" for v in row if isinstance(v, float))
    return exact, coarse


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_order)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_order)


def _close(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, (float, int)):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))
    return a == e


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _close(a, e), (a, e)
