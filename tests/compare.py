"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()


def _canon(v, tol_digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{tol_digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, tol_digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows(df: pd.DataFrame, columns, tol_digits: int = 9):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v, tol_digits) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", repr(x)) for x in row)


def _close(x, y, rel: float, abs_: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, abs_) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, tol_digits: int = 17,
                rel: float = 1e-7, abs_: float = 1e-6, sort_by=None):
    """Rows must match; floats within tolerance. Unordered results are aligned by
    ``sort_by`` columns (default: every non-float column)."""
    got = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows(got, cols, tol_digits), rows(expected, cols, tol_digits)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        if sort_by is None:
            probe = a[0] if a else ()
            idx = [i for i, v in enumerate(probe) if not isinstance(v, float)] or list(range(len(cols)))
        else:
            idx = [cols.index(c) for c in sort_by]
        key = lambda r: _sort_key(tuple(r[i] for i in idx) + (r,))
        a, b = sorted(a, key=key), sorted(b, key=key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel, abs_), f"row {i}: spark={x} duckdb={y}"
    return got
