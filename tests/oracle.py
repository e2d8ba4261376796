"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, str, bytes)) and not hasattr(v, "tolist") and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, 0, round(float(v), 6), ""))
        else:
            out.append((0, 1, 0.0, str(v)))
    return tuple(out)


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-7, abs_: float = 1e-9, columns=None):
    got = spark_df.toPandas()
    want = duck(sql, folder)
    columns = list(columns or got.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g = sorted(_rows(got, columns), key=_key)
    w = sorted(_rows(want, columns), key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                assert str(x) == str(y), (c, a, b)
