"""Shared fixtures: one local session, the test table folders, and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from wavestat.session import build_session
from wavestat.sources.tables import INPUT_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="wavestat-tests")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wavestat-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    return duck_for(small_dir)


def _norm(v):
    v = _instant(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _instant(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    a, b = _instant(a), _instant(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_rows_equal(actual: list, expected: list, columns: list[str]) -> None:
    """Order-free comparison of two row lists with a tolerance for floating point."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a_sorted = sorted((tuple(r) for r in actual), key=_sort_key)
    e_sorted = sorted((tuple(r) for r in expected), key=_sort_key)
    for a, e in zip(a_sorted, e_sorted):
        for col, x, y in zip(columns, a, e):
            assert _close(x, y), f"column {col}: {x!r} != {y!r} in {a} vs {e}"


def compare_with_sql(df, con, sql: str) -> None:
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_rows_equal(df.collect(), expected, df.columns)
