"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from plumbline.sources.landing import ZONE_TABLES, table_path


def duckdb_rows(root: str, sql: str, tables=ZONE_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _eq(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, "nan"))
        elif isinstance(v, (int, float)):
            out.append((1, f"{float(v):+.6e}"))
        else:
            out.append((3, str(v)))
    return out


def assert_same_rows(spark_df, root: str, sql: str, tol: float = 1e-9):
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*[f"`{c}`" for c in cols]).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_eq(a, b, tol) for a, b in zip(g, e)), f"row mismatch:\n spark  {g}\n duckdb {e}"
