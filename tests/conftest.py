"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["people", "movies", "stars", "raw_records", "pair_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("castgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="castgraph-test-checkpoints-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale_dir: str):
    """A DuckDB connection with the tables of ``scale_dir`` as views."""
    con = duckdb.connect()
    con.execute(f"SET temp_directory='{tempfile.mkdtemp(prefix='castgraph-duck-')}'")
    con.execute("SET max_temp_directory_size='2GB'")
    con.execute("SET memory_limit='4GB'")
    for name in TABLES:
        path = os.path.join(scale_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def canon(value):
    """Order-free, type-light form of a row value for multiset comparison."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows(df) -> list:
    return [canon(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list:
    return [canon(tuple(r)) for r in con.execute(sql).fetchall()]
