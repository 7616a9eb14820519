"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["roster", "registry", "channel_map", "payloads", "visits", "legacy_snapshots", "related_payloads"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(sql: str, folder: str, columns):
    cur = duck(folder).execute(f"select {', '.join(columns)} from ({sql})")
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(spark_df, sql: str, folder: str, rel_tol: float = 1e-6):
    cols = list(spark_df.columns)
    exp_cols = [d[0] for d in duck(folder).execute(f"select * from ({sql}) limit 0").description]
    assert sorted(cols) == sorted(exp_cols), (cols, exp_cols)
    a, b = spark_rows(spark_df, cols), duck_rows(sql, folder, cols)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        for cx, cy in zip(x, y):
            if isinstance(cx, float) or isinstance(cy, float):
                assert cx is not None and cy is not None and abs(cx - cy) <= rel_tol * max(1.0, abs(cy)), (x, y)
            else:
                assert cx == cy, (x, y)
