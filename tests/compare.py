"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("constituents", "index_changes", "event_exclusions", "price_bars",
              "benchmark_bars", "fetch_errors", "snapshot_pages")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    if type(value).__name__ == "Decimal":
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_match(left, right, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets with float tolerance.

    Returns None when equal, else a short description of the first mismatch.
    """
    left = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b):
            return f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {a} vs {b}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {a} vs {b}"
            elif x != y:
                return f"value differs: {a} vs {b}"
    return None


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql):
    return con.execute(sql).fetchall()
