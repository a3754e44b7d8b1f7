"""Row-by-row comparison of a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

TABLES = ("tick_history", "tick_messages", "quote_responses", "models", "published_records", "symbols",
          "endpoint_replies", "posted_results")
REL_TOL = 1e-6


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _number(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) and isinstance(b, str) and a != b:
        # Number text compares numerically ("1.50" and "1.5" are the same number).
        x, y = _number(a), _number(b)
        return x is not None and y is not None and _same(x, y)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= REL_TOL * max(1.0, abs(fa), abs(fb))
    return a == b


def _key(row: tuple, idx: Sequence[int]):
    return tuple((0, "") if row[i] is None else (1, row[i]) for i in idx)


def assert_same_rows(df: DataFrame, con, sql: str, keys: Sequence[str]) -> None:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: _key(r, idx))
    expected.sort(key=lambda r: _key(r, idx))
    bad = []
    for g, e in zip(got, expected):
        for name, x, y in zip(cols, g, e):
            if not _same(x, y):
                bad.append((name, [g[i] for i in idx], x, y))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
