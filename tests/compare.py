"""Comparing a Spark result with rows from DuckDB, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(landed_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of ``landed_dir``."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in sorted(os.listdir(landed_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"create view {name} as select * from read_parquet('{landed_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    got = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel, abs_), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{e}"
