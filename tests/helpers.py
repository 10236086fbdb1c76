"""Helpers shared by the tests: DuckDB views over a folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trips_bronze", "trip_lines", "uploads", "dim_number_of_week", "bounding_boxes"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(folder, sql)
    cols = columns or s_cols
    s_idx = [s_cols.index(c) for c in cols]
    d_idx = [d_cols.index(c) for c in cols]
    left = sorted((tuple(_norm(r[i]) for i in s_idx) for r in s_rows), key=_key)
    right = sorted((tuple(_norm(r[i]) for i in d_idx) for r in d_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
