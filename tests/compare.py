"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = (
    "yellow_trips", "yellow_trips_alt", "green_trips", "fhv_trips", "fhvhv_trips", "taxi_zones", "trip_arrivals",
    "trip_summaries",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(values) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in values]
    return sorted(rows, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float)
                                             else str(x)) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def mismatches(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the statement's rows (empty when equal)."""
    got = _rows(spark_df.collect())
    want_rel = con.sql(sql)
    want = _rows(want_rel.fetchall())
    cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in want_rel.columns]:
        problems.append(f"columns {cols} != {want_rel.columns}")
    if len(got) != len(want):
        problems.append(f"row counts {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g} != duckdb {w}")
            if len(problems) >= limit:
                break
    return problems
