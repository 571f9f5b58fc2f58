"""Result comparison helpers: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("flight_text", "flight_messages", "landed_messages", "archive_lines", "lookup_requests")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def _key(row):
    return tuple((x is None, str(x) if x is not None else "") for x in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, key=None, rel=1e-9):
    """Equal as bags of rows, compared column by column with float tolerance."""
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    idx = [got_cols.index(k) for k in key] if key else None

    def sort_key(r):
        return _key([r[i] for i in idx]) if idx else _key(
            [x if not isinstance(x, float) else round(x, 6) for x in r])

    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expected_rows, key=sort_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_same(a, b, rel=rel) for a, b in zip(g, e)), (g, e)


def assert_matches_sql(spark_df, data_dir, sql, key=None, rel=1e-9):
    cols, rows = duck(data_dir, sql)
    assert_same_rows(spark_df, cols, rows, key=key, rel=rel)
