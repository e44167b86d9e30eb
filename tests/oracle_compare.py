"""Compare a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

from freshet.tables import TABLE_NAMES


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _scalar(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _normalize(df: pd.DataFrame, columns) -> pd.DataFrame:
    df = df[list(columns)].copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            continue
        df[c] = pd.Series([_scalar(v) for v in s], index=s.index, dtype=object)
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys, rtol=1e-7, atol=1e-7):
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), \
        (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = _normalize(got, cols)
    w = _normalize(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    g = g.sort_values(list(keys)).reset_index(drop=True)
    w = w.sort_values(list(keys)).reset_index(drop=True)
    for c in cols:
        gc, wc = g[c], w[c]
        if pd.api.types.is_numeric_dtype(gc) and pd.api.types.is_numeric_dtype(wc) \
                and not pd.api.types.is_bool_dtype(gc):
            np.testing.assert_allclose(gc.astype(float).to_numpy(), wc.astype(float).to_numpy(),
                                       rtol=rtol, atol=atol, equal_nan=True, err_msg=c)
        else:
            gl, wl = [_scalar(v) for v in gc], [_scalar(v) for v in wc]
            bad = [i for i, (a, b) in enumerate(zip(gl, wl)) if a != b]
            assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {gl[bad[0]]!r} != {wl[bad[0]]!r}"
