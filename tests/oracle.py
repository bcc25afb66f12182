"""Run reference SQL with DuckDB over a folder's Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def compare(spark_df, folder: str, sql: str):
    cols, want = duckdb_rows(folder, sql)
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(norm(v) for v in row) for row in want]
    def key(t):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    if got_sorted != want_sorted:
        extra = [r for r in got_sorted if r not in set(want_sorted)][:5]
        missing = [r for r in want_sorted if r not in set(got_sorted)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {extra}; sql only {missing}")
