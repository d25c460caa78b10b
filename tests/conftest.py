"""Shared fixtures: one local Spark session and a DuckDB runner for plain SQL.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from churnlens.sources.tables import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    out_dir = tempfile.mkdtemp(prefix="churnlens-test-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("churnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.churnlens.output.dir", out_dir + "/out")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(out_dir + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root() + "/sf0.001"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return 0.0 if f == 0 else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return repr(round(v, 4) + 0.0)
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_key(x) for x in v) + ")"
    return repr(v)


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def oracle_rows(sql: str, data_dir: str) -> tuple[list[str], list]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall())


def assert_matches_oracle(df, sql: str, data_dir: str) -> None:
    cols, expected = oracle_rows(sql, data_dir)
    got = normalize(df.collect())
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    mismatches = [(a, b) for a, b in zip(got, expected) if not same(a, b)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def write_rows(spark, folder, name: str, rows: list[dict]) -> None:
    """Store made-up rows as table ``name``; columns that they leave out are null."""
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
