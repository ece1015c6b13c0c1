"""Compare a Spark result with the same result stated in SQL and run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("listen_log", "log_lines", "holdout_scores", "param_grid")


def run_sql(sql: str, data_dir: str, extra_tables: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra_tables or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_of(frame, columns, digits):
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9, extra_tables: dict | None = None):
    """Assert equal column names and equal rows as multisets (doubles rounded)."""
    got = spark_df.toPandas()
    want = run_sql(sql, data_dir, extra_tables)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"
