"""Small tick frames built inside tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TICK_DDL = ("symbol string, seq long, ts timestamp, price double, open double, high double, "
            "low double, close double, volume double")


def series_rows(symbol: str, closes, seq0: int = 1, step_seconds: int = 1, volume_from_index=True):
    rows = []
    for i, c in enumerate(closes, 1):
        ts = T0 + dt.timedelta(seconds=i * step_seconds)
        c = None if c is None else float(c)
        rows.append((symbol, seq0 + i - 1, ts, c, c, c, c, c, float(i) if volume_from_index else 1.0))
    return rows


def ticks(spark, rows):
    return spark.createDataFrame(rows, TICK_DDL)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
