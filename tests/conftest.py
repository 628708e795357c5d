"""Shared fixtures: a local Spark session, data folders and a SQL oracle.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data
sets is read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import sys

import duckdb
import numpy as np
import pandas as pd
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from reelstats.session import build_session
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("reelstats-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, round(v, 9) if isinstance(v, float) else (v if v is not None else 0))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, sql: str, folder: str, rel: float = 1e-9):
    """The Spark result equals the SQL result over the folder's tables, as a multiset."""
    result = duck(folder).sql(sql)
    expected = [tuple(_value(v) for v in row) for row in result.fetchall()]
    actual = df.toPandas()
    assert list(actual.columns) == list(result.columns), (list(actual.columns), result.columns)
    assert_same_rows(rows_of(actual), expected, rel)
