"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from marthouse.session import build_local_session

SOURCE_TABLES = ["sales_orders", "sales_lines", "catalog_items", "employees", "sales_plans",
                 "trade_docs", "payments", "chat_messages", "pnl_ledgers", "fin_articles",
                 "cash_movements", "cash_balances"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("marthouse-tests", cores="4", shuffle_partitions=8,
                                  checkpoint_dir=tempfile.mkdtemp(prefix="marthouse-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_over(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_over(odd_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_small(small_dir):
    con = duck_over(small_dir)
    yield con
    con.close()
