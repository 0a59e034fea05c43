"""Compare a Spark result with the rows of reference SQL run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalise(got, digits), normalise(expected, digits)
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    if mismatches:
        # tolerate last-digit float differences from summation order
        for x, y in mismatches:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
                else:
                    assert u == v, (x, y)
