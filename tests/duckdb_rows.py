"""Reference results from DuckDB and their comparison with Spark's rows."""

import datetime as dt
import math
import os

import duckdb


def duck(folder, sql):
    """Run SQL in DuckDB over every Parquet table of a folder, registered under its name."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, expected_rows, expected_cols=None, tol=1e-6):
    """Spark result equals expected rows as a multiset, doubles within ``tol``."""
    if expected_cols is not None:
        assert df.columns == list(expected_cols), (df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
