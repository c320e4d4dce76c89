"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

from haulkit.sources.tables import SOURCE_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v)
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, (float, np.floating)) and math.isnan(v)


def _same(a, b) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if type(a) is date or type(b) is date:  # DuckDB gives dates as timestamps
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        la, lb = list(a), list(b)
        return len(la) == len(lb) and all(_same(x, y) for x, y in zip(la, lb))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None):
    got, want = _normalise(got), _normalise(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    sort_cols = key or list(got.columns)
    got = got.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if not _same(a, b):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, got, want): {bad[:10]}"


def check_against_sql(df, sql: str, tables_dir: str, key: list[str] | None = None):
    got = df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert_frames_match(got, want, key)
