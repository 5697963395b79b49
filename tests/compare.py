"""Run a SQL statement in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("co2_readings", "raw_messages", "devices", "device_changes", "sites",
          "alert_subscriptions", "device_models", "outdoor_air")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return np.datetime64(v, "us")
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_datetime64()
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _normalise(df: pd.DataFrame) -> list[tuple]:
    columns = []
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            col = col.astype("datetime64[us]")
            columns.append([None if pd.isna(v) else v.to_datetime64() for v in col])
        else:
            columns.append([_norm_value(v) for v in col])
    return list(zip(*columns)) if columns else []


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                        atol: float = 1e-9, check_order: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    ra, re_ = _normalise(actual), _normalise(expected)
    assert len(ra) == len(re_), f"row counts differ: {len(ra)} vs {len(re_)}"
    if not check_order:
        ra.sort(key=lambda r: tuple(_sort_key(x) for x in r))
        re_.sort(key=lambda r: tuple(_sort_key(x) for x in r))
    for i, (x, y) in enumerate(zip(ra, re_)):
        for c, u, v in zip(actual.columns, x, y):
            if u is None or v is None:
                assert u is None and v is None, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
            elif isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rtol, abs_tol=atol), \
                    f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
