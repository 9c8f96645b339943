"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["landed_ticks", "sink_commits", "quote_messages", "api_responses", "watchlist"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("v", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return (tuple((c[0], float(f"{c[1]:.6g}")) if c[0] == "f" else c for c in row), row)


def _same(x, y):
    for a, b in zip(x, y):
        if a[0] == "f" and b[0] == "f":
            if not math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return len(x) == len(y)


def assert_same_rows(spark_rows, other_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def assert_matches_sql(df, tables_dir: str, sql: str):
    assert_same_rows([tuple(r) for r in df.collect()], duck(tables_dir).execute(sql).fetchall())
