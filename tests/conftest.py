"""Shared fixtures: a local Spark session, the test data folders and an oracle comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from hazeflow.session import build_session

TABLES = ["data_source", "fetch_requests", "http_responses", "sensors", "countries",
          "indicator_series", "mart_contracts"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``...) under ``TEST_DATA_DIR``; no default."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "hazeflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    yield s
    s.stop()


@pytest.fixture()
def tmp(spark):
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="hazeflow-test-")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark result and the DuckDB result hold the same rows in any order."""
    cols, expected = duck_rows(folder, sql)
    got = df.select(*(columns or cols)).collect()
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
