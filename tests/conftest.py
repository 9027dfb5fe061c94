"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tarmac.session import build_session

TABLES = ["flight_lines", "flight_records", "airport_lines", "delay_requests"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = build_session("local[8]", shuffle_partitions=8,
                            **{"spark__checkpoint__dir": checkpoint})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of row lists, doubles within tolerance."""
    got = sorted((tuple(normalise(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(normalise(v) for v in r) for r in want), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            elif isinstance(a, tuple) and a and isinstance(a[0], float):
                assert len(a) == len(b) and all(
                    math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b)), (g, w)
            else:
                assert a == b, (g, w)
