"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_records", "store_regions", "store_profiles", "region_coords", "holidays",
          "weather_archive", "weather_forecasts")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        return _norm_value(v.tolist())
    if isinstance(v, (bool,)):
        return int(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _as_date(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return pd.Timestamp(v).date().isoformat()


def rows_of(df: pd.DataFrame, columns, date_columns=()) -> list[tuple]:
    out = []
    df = df[list(columns)].copy()
    for c in date_columns:
        df[c] = [_as_date(v) for v in df[c]]
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, data_dir: str, sql: str, rel_tol: float = 1e-9):
    got = spark_rows(sdf)
    want = duck(data_dir, sql)
    cols = list(sdf.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    dates = [f.name for f in sdf.schema.fields if f.dataType.typeName() == "date"]
    a, b = rows_of(got, cols, dates), rows_of(want, cols, dates)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
