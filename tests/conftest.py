"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("loans", "score_requests", "prediction_log", "training_runs", "policy_documents",
          "policy_keywords", "monitor_spec")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskloom-test-")
    session = (SparkSession.builder.master("local[*]").appName("riskloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date() if ts == ts.normalize() else ts.to_pydatetime()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, tol=1e-9):
    """Same columns and multiset of rows; floats within ``tol`` (relative or absolute)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    sort_cols = keys or cols

    def rows(df):
        recs = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))

    for a, e in zip(rows(actual), rows(expected)):
        for col, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, a, e)
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (col, a, e)
            else:
                assert x == y, (col, a, e)
