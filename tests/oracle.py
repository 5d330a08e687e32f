"""Run reference SQL in DuckDB over the landed tables and compare rows with a Spark result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "weather_points", "station_fetches", "traffic_fetches", "sensor_readings", "weather_fetches",
    "api_responses", "station_roads",
]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable plain value: floats stay floats, decimals become floats, times UTC text."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    # Floats are compared within a tolerance, so they sort on a coarse value only.
    return tuple(
        (x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def normalized(rows, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def compare(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> tuple[int, int, list]:
    cols = columns or list(spark_df.columns)
    got = normalized(spark_rows(spark_df.select(*cols)), cols)
    exp_records = expected[cols].astype(object).where(expected[cols].notna(), None).to_dict("records")
    want = normalized(exp_records, cols)
    diffs = []
    if not rows_match(got, want):
        pairs = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
        diffs = [("got", g) for g, _ in pairs[:3]] + [("want", w) for _, w in pairs[:3]]
        if len(got) != len(want):
            diffs.append(("rows", (len(got), len(want))))
    return len(got), len(want), diffs
