"""Shared fixtures: one local Spark session and DuckDB views over the table folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from costlake.session import build_session

TABLE_NAMES = (
    "cost_report_lines", "report_objects", "file_ledger", "load_failures",
    "compartments", "compartment_snapshot", "job_runs", "store_files",
)


def data_folder(scale: str) -> str:
    """Folder of one scale of the billing tables, under $TEST_DATA_DIR (skips the test if absent)."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("costlake-tests", master="local[4]")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
