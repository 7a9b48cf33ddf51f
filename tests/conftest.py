"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="quarry-warehouse-")
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": warehouse})
    # Use the configured shared checkpoint folder; fall back to a fresh one only when none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sf_dir("sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quarry-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table below ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con
