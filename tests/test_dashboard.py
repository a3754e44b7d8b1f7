"""Posted records read back, the symbol selection with fallback, chart
series, envelope and summary cards."""

import json

from tests.helpers import close_to
from tickwise.operators import dashboard as D

# Posted payloads made up for the test, including a bare NaN token and a non-object.
PAYLOADS = [
    (1, {"symbol": "AAA", "price": 10.0, "open": "9", "high": "11", "low": "8", "close": 10.0,
         "volume": 5.0, "timestamp": "2026-03-01 00:00:01", "rsi": 80.0, "bb_high": 12.0, "bb_low": 8.0,
         "bb_mid": 10.0, "macd": 0.5, "macd_signal": 0.2, "macd_hist": 0.3}),
    (2, {"symbol": "AAA", "price": "12", "volume": 6.0, "open": "9", "high": "11", "low": "8",
         "close": 12.0, "timestamp": "2026-03-01 00:00:02", "predicted_price": 11.0}),
    (3, {"symbol": "AAA", "price": "0", "volume": 7.0, "close": 0.0, "timestamp": "2026-03-01 00:00:03",
         "predicted_price": None}),
    (4, {"symbol": "BBB", "price": 5.0, "close": 5.0, "timestamp": "not a time", "rsi": 50.0}),
]


def records(spark):
    rows = [(rid, None, json.dumps(p)) for rid, p in PAYLOADS]
    rows.append((5, None, '{"symbol": "AAA", "price": 9.0, "timestamp": "2026-03-01 00:00:00", "rsi": NaN}'))
    rows.append((6, None, "<html>oops</html>"))
    df = spark.createDataFrame(rows, "record_id long, received_at timestamp, payload string")
    return D.results_scan(df)


def test_results_scan_kinds_and_numbers(spark):
    got = {r.record_id: r for r in records(spark).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].kind == "indicator" and got[2].kind == "forecast" and got[3].kind == "forecast"
    assert got[2].price == 12.0 and got[1].open == 9.0 and got[5].rsi is None and got[5].price == 9.0
    assert got[4].ts is None and got[1].ts is not None


def test_symbol_select_fallback(spark):
    scanned = records(spark)
    assert {r.record_id for r in D.symbol_select(scanned, "BBB").collect()} == {4}
    assert D.symbol_select(scanned, "ZZZ").count() == scanned.count()
    assert D.symbol_select(scanned, "ZZZ", fallback=False).count() == 0
    assert D.symbol_select(scanned, "bbb").count() == scanned.count()


def test_chart_series_and_envelope(spark):
    scanned = records(spark)
    series = {(r.record_id, r.chart, r.series): r.value for r in D.chart_series(scanned).collect()}
    assert series[(1, "rsi", "overbought")] == 70.0 and series[(1, "bollinger", "price")] == 10.0
    assert close_to(series[(2, "accuracy", "error_pct")], 100 * 1 / 12)
    assert (3, "accuracy", "error_pct") not in series and (3, "price", "predicted_price") not in series
    env = {r.symbol: (r.env_low, r.env_high) for r in D.price_envelope(scanned).collect()}
    assert env["AAA"] == (-10.0, 22.0)


def test_summary_cards_from_records(spark):
    cards = {r.symbol: r for r in D.dashboard_summary(records(spark)).collect()}
    a = cards["AAA"]
    assert a.first_price == 9.0 and a.last_price == 0.0 and a.direction == "down"
    assert a.volume == 7.0 and a.n_records == 4
    assert "BBB" not in cards
