"""Test tables, and results of Spark and DuckDB as comparable rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = [
    "renter_profiles",
    "renter_activity",
    "suppression_list",
    "renter_send_scores",
    "audience_stage",
    "delivery_ledger",
    "campaign_log",
    "provider_replies",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    return v


def normalized_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            pdf[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
    return list(pdf.columns), normalized_rows(pdf)


def duck_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    pdf = duck(sf_dir).execute(sql).df()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            pdf[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
    return list(pdf.columns), normalized_rows(pdf)


def same_value(a, b) -> bool:
    """Equality, with floats compared to a relative and absolute tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, sf_dir: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows; return the row count."""
    cols, got = spark_rows(df)
    ocols, want = duck_rows(sql, sf_dir)
    assert cols == ocols, (cols, ocols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not same_value(g, w)]
    assert not bad, bad[:3]
    return len(got)
