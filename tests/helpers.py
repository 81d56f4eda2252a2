"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flights_raw", "airports_lookup", "carriers_lookup", "landing_files", "sql_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str, dt.date)):
        return round(float(v), 6)
    return v


def canonical(rows, columns=None):
    out = []
    for r in rows:
        vals = tuple(_norm(v) for v in (r if columns is None else [r[c] for c in columns]))
        out.append(vals)
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
