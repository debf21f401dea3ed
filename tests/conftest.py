"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_dir() / "odd")


def normal(value):
    """A comparable form of a cell: decimals and doubles to 9 places, dates as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def duck_rows(source_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for table in ("job_postings", "companies", "skills", "job_skills", "company_updates"):
        path = Path(source_dir) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
