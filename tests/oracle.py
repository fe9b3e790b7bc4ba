"""Compare a Spark job's rows with a DuckDB reference statement over the same files."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    rows_got = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    rows_exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(rows_got) == len(rows_exp), (len(rows_got), len(rows_exp))
    cols = list(got.columns)
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    rows_got.sort(key=sort_key)
    rows_exp.sort(key=sort_key)
    for g, e in zip(rows_got, rows_exp):
        assert all(_same(a, b) for a, b in zip(g, e)), f"\n got: {g}\n exp: {e}"
