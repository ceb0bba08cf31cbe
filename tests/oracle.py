"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _deep(v, digits):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_deep(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _deep(x, digits)) for k, x in v.items()))
    if isinstance(v, float):
        return None if np.isnan(v) else round(v, digits)
    if v is pd.NA:
        return None
    return v


def normalise(pdf: pd.DataFrame, keys: list[str], digits: int = 6) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits)
        elif s.dtype == object:
            out[c] = s.map(lambda v: _deep(v, digits))
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out.sort_values(keys).reset_index(drop=True)


def assert_same(spark_df, sql: str, root: str, keys: list[str], digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalise(got, keys, digits), normalise(want, keys, digits)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            ok = np.isclose(a, b, rtol=1e-6, atol=10 ** -digits, equal_nan=True)
            assert ok.all(), f"{c}: {g[~ok].head()} vs {w[~ok].head()}"
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
            assert not bad.any(), f"{c}: {g[bad].head()} vs {w[bad].head()}"
