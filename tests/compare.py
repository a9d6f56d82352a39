"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def same(a, b) -> bool:
    """Equal values; floating results may differ in their last digits."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-5) or (a != a and b != b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b


def order(row) -> tuple:
    """Rows sort by all that isn't a floating number first, so close numbers still pair up."""
    return repr([v for v in row if not isinstance(v, float)]), repr([round(v, 3) for v in row if isinstance(v, float)])


def compare(spark_df, source_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck(source_dir, sql)
    got = sorted((norm(tuple(r)) for r in spark_df.select(*cols).collect()), key=order)
    expected = sorted((norm(r) for r in expected), key=order)
    differing = [(a, b) for a, b in zip(got, expected) if not same(a, b)]
    if len(got) == len(expected) and not differing:
        return True, f"{len(got)} rows equal"
    return False, f"spark {len(got)} rows, sql {len(expected)} rows; spark and sql: {differing[:3]}"
