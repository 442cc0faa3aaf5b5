"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date) and (type(a) is dt.date or type(b) is dt.date):
        # DuckDB hands dates to pandas as midnight timestamps
        def day(v):
            return v.date() if isinstance(v, dt.datetime) else v

        return day(a) == day(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, key, rel: float = 1e-6) -> list[str]:
    """Rows matched on ``key``; returns a list of differences (empty when equal)."""
    problems = []
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        problems.append(f"columns {list(actual.columns)} != {cols}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = actual.sort_values(list(key)).reset_index(drop=True)
    e = expected.sort_values(list(key)).reset_index(drop=True)
    for i in range(min(len(a), len(e))):
        for c in cols:
            if not _close(a.at[i, c], e.at[i, c], rel):
                problems.append(f"row {i} col {c}: {a.at[i, c]!r} != {e.at[i, c]!r} (key {[a.at[i, k] for k in key]})")
                if len(problems) > 10:
                    return problems
    return problems
