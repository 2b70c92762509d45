"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="headway-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("headway-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="headway-run-")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("num", round(float(v), 6))
    return ("v", v)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    # The reference SQL states every date, hour and text format in UTC itself,
    # so it must give the same answer in any session zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    g, e = normalize(got), normalize(expected)
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
