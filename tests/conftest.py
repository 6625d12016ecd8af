"""Shared fixtures: one local Spark session and DuckDB over the same feed tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shelfline.plans.core import build
from shelfline.session import get_session

TABLES = ("pos_item", "ecom_catalog", "supplier_catalog", "pricing", "source_priority")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfline-tests-")
    session = get_session(
        "local[8]",
        8,
        {
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def duck_with_layers(spark, data_dir: str) -> duckdb.DuckDBPyConnection:
    """The feed tables and the layers that the library builds from them, for queries over layers."""
    con = duck(data_dir)
    for name, df in build(spark, data_dir).relations().items():
        if name not in TABLES:
            con.register(name, df.toArrow())
    return con
