"""Compare a Spark result with the same query run as SQL in DuckDB."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars", "backtest_runs", "vol_forecasts", "export_lines"]


def run_sql(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, type(v).__name__,
                                            round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def differences(spark_pdf, sql_pdf):
    if list(spark_pdf.columns) != list(sql_pdf.columns):
        return [f"columns {list(spark_pdf.columns)} vs {list(sql_pdf.columns)}"]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False, name=None)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_pdf.itertuples(index=False, name=None)), key=_key)
    if len(a) != len(b):
        return [f"{len(a)} rows vs {len(b)}"]
    return [f"{x} vs {y}" for x, y in zip(a, b) if not all(_close(u, v) for u, v in zip(x, y))][:3]
