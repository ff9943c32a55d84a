"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tessera-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def normalize(value, places: int = 9):
    """Comparable form of a result value: floats rounded, structs and maps flattened."""
    if isinstance(value, float):
        return round(value, places)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def canonical(rows, places: int = 9):
    return sorted((tuple(normalize(v, places) for v in row) for row in rows), key=repr)
