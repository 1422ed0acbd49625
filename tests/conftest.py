"""Shared fixtures: one local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from teranga.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        "teranga-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="teranga-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def work_dir(tmp_path) -> str:
    return str(tmp_path)


def normalise(value):
    """A comparable form of a result cell: numbers by value, floats to 10 significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value) if value.as_tuple().exponent < -6 else value.normalize()
    if isinstance(value, int):
        return decimal.Decimal(value)
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def _key(v):
    if isinstance(v, float):
        return (False, "float", f"{v:.6g}")
    if isinstance(v, tuple):
        return (False, "tuple", tuple(_key(x) for x in v))
    return (v is None, str(type(v)), str(v))


def sort_key(row):
    return tuple(_key(v) for v in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, decimal.Decimal)) or isinstance(b, float) and isinstance(a, decimal.Decimal):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = True) -> None:
    """Row lists equal up to a relative tolerance of 1e-9 on floats; unordered lists are sorted first."""
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same_value(g, w), f"row {i}: {g} != {w}"


def duckdb_rows(sql: str, tables: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]
