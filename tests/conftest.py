"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB
connection with the close tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerloom.session import build_session, checkpoint_dir
from ledgerloom.sources.tables import TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="ledgerloom-tests")
    checkpoint_dir(session, tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()
