"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=key)


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    cols = columns or rel.columns
    data = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in data), key=key)


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {str(a)[:300]}\n duckdb {str(b)[:300]}"
