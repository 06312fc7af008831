"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "applications", "onboarding_events", "biometric_events", "face_match_results", "liveness_results",
    "ocr_results", "identity_claims", "analyst_reviews", "scoring_requests", "drift_reports", "embeddings",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_equal(spark_rows, duck_rows, digits: int = 6):
    """Order-insensitive comparison with doubles rounded; returns (ok, detail)."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            # tolerate last-digit rounding flips
            if len(x) == len(y) and all(
                    (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 2 * 10 ** -digits) or p == q
                    for p, q in zip(x, y)):
                continue
            return False, f"first difference: {x} != {y}"
    return True, ""


def compare(spark_df, con, sql: str, digits: int = 6):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_rows]
    return rows_equal(got, want, digits)
