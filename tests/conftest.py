"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
folders comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillpoint.schemas import RAW_TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillpoint-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillpoint-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="tillpoint-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``root`` registered as views under their names."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
