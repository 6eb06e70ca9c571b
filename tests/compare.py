"""Compare a Spark result with a DuckDB reference result, row by row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("tmc_locations", "flow_snapshots", "speed_readings", "speed_log", "speed_index")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts
        except (TypeError, ValueError):
            return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns=None, limit: int = 5) -> list[str]:
    """Differences between two results as a multiset of rows (empty when equal)."""
    columns = list(columns or spark_pdf.columns)
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = sorted(rows(spark_pdf, columns), key=_key)
    b = sorted(rows(duck_pdf, columns), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
