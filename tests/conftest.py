"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them.

The folder holding the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import sys
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def copy_tables(name: str, here: str, leave_out: tuple[str, ...] = ()) -> None:
    """Copy the tables of a test folder to ``here`` as files that may be replaced."""
    os.makedirs(here)
    for file in set(os.listdir(data_dir(name))) - set(leave_out):
        shutil.copyfile(os.path.join(data_dir(name), file), os.path.join(here, file))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="chronosplit-tests-")
    session = (SparkSession.builder.master("local[*]").appName("chronosplit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("chronosplit.lake.dir", scratch + "/lake")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views named like the race tables over the Parquet files of ``folder``."""
    from chronosplit.sources.tables import SCHEMAS

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((1, v))
    return tuple(out)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False)),
                  key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None,
                     rel=1e-7, abs_tol=1e-6) -> None:
    """Same multiset of rows, floats compared with a tolerance."""
    columns = list(columns or expected.columns)
    a, b = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
