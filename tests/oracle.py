"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "date") and type(v).__name__ == "datetime":
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(root: str, sql: str, columns):
    frame = duck(root).execute(sql).fetchdf()
    frame = frame.astype(object).where(frame.notna(), None)
    return rows_of(frame.to_dict("records"), columns)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same(df, root: str, sql: str, columns=None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(root, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(x, y) for x, y in zip(g, w)), f"row {i}: {g} != {w}"
