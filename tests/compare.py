"""Comparison of Spark query results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return str(v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result, compared as row multisets."""
    cols = spark_df.columns
    got = _rows(spark_df.collect())
    con = duck_tables(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    problems = []
    if names != cols:
        problems.append(f"columns differ: spark {cols} sql {names}")
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    # Align rows by their non-float fields, then compare floats with tolerance.
    def fixed(row):
        return tuple("~" if isinstance(v, float) else v for v in row)

    got_s = sorted(got, key=lambda r: (_key(fixed(r)), _key(r)))
    want_s = sorted(want, key=lambda r: (_key(fixed(r)), _key(r)))
    bad = 0
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {g} sql {w}")
    if bad > 3:
        problems.append(f"... {bad} rows differ")
    return problems
