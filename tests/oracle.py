"""Helpers that compare a Spark result with DuckDB cross-check SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["equity_prices", "macro_indicators", "price_payloads", "indicator_payloads",
          "series_catalogue", "watchlists"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Bring a cell to a comparable form: NaN to None, dates and timestamps to naive UTC."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-9,
                     exact_columns: tuple[str, ...] = ()):
    """Both results hold the same multiset of rows; doubles match within tolerance."""
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns), list(expected.columns))
    got = sorted(rows_of(got_pd), key=_key)
    exp = sorted(rows_of(expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    cols = list(expected.columns)
    bad = []
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = (a == b) if c in exact_columns else math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((c, a, b, g))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches: {bad[:5]}"
