"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from stockcast.session import build_session

TABLES = ["ic_parts", "ic_issues", "ic_receipts", "ic_adjustments", "ic_on_hand", "oe_invoices",
          "ledger_exports", "on_hand_export", "ic_reorder_terms", "ic_purchase_orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
