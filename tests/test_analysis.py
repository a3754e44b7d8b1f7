"""Backtests, refits and forecasts of the next close, on small series worked out by hand
or compared with plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.helpers import T0, close_to, series_rows, ticks
from tickwise.operators import backtest as B
from tickwise.operators.correlation import hourly_returns, return_correlation
from tickwise.operators.recurrent import lstm_forward, stored_weights
from tickwise.operators.refit import refit_models
from tickwise.plans import analysis, forecasts


def at(seconds):
    return T0.replace(tzinfo=None) + dt.timedelta(seconds=seconds)


def test_positions_open_and_close_in_turn(spark):
    # Made-up crossovers: a sale without a position, two buys in a row, and a last one still held.
    events = [("bearish", 9.0), ("bullish", 10.0), ("bullish", 11.0), ("bearish", 12.0), ("bearish", 8.0), ("bullish", 0.0), ("bearish", 5.0), ("bullish", 4.0)]
    rows = [("A", i, at(i), c, d) for i, (d, c) in enumerate(events)] + [("B", 50, at(3), 1.0, "bearish")]
    crossovers = spark.createDataFrame(rows, "symbol string, seq long, ts timestamp, close double, direction string")
    got = sorted((r.entry_seq, r.entry_price, r.exit_seq, r.exit_price, r.return_pct) for r in B.crossover_positions(crossovers).collect())
    assert got == [(1, 10.0, 3, 12.0, 20.0), (5, 0.0, 6, 5.0, None), (7, 4.0, None, None, None)]


@pytest.mark.parametrize("per_block, stretch", [(100, 2000), (2, 7)])
def test_correlation_of_all_pairs(spark, per_block, stretch):
    rng = random.Random(3)
    rows, closes = [], {}
    for s in "ABCDE":
        for h in range(60):
            if rng.random() < 0.8:
                closes[s, h] = c = 7.0 if s == "E" else math.exp(rng.gauss(0, 0.1))
                rows.append((s, len(rows), T0 + dt.timedelta(hours=h, minutes=rng.randrange(60)), c, c, c, c, c, 1.0))
    got = return_correlation(hourly_returns(ticks(spark, rows)), per_block, stretch).collect()
    assert len(got) == 10
    for r in got:
        pairs = [tuple(math.log(closes[s, h] / closes[s, h - 1]) for s in (r.symbol_a, r.symbol_b)) for h in range(1, 60)
                 if all((s, k) in closes for s in (r.symbol_a, r.symbol_b) for k in (h, h - 1))]
        assert r.n_hours == len(pairs) and r.symbol_a < r.symbol_b
        assert r.correlation is None if r.symbol_b == "E" else abs(r.correlation - np.corrcoef(*zip(*pairs))[0, 1]) < 1e-9


def test_refit_is_the_least_squares_model(spark):
    root = data_dir("sf0.01")
    series = {}
    for r in forecasts.distinct_history(spark, root, ("symbol", "seq", "ts", "close")).collect():
        if r.ts is not None and r.close is not None and math.isfinite(r.close):
            series.setdefault(r.symbol, []).append((r.ts, r.seq, r.close))
    got = {r.symbol: r for r in analysis.model_refit_job(spark, root).collect()}
    n_fitted = 0
    for symbol, rows in series.items():
        c = np.array([x[2] for x in sorted(rows)])
        x, y = np.stack([c[:-3], c[1:-2], c[2:-1]], 1), c[3:]
        low, spread = x.min(1), np.ptp(x, axis=1)
        x, y, low, spread = (v[spread > 0] for v in (x, y, low, spread))
        if len(y) < 30:
            assert symbol not in got
            continue
        scaled = (x - low[:, None]) / spread[:, None]
        design = np.c_[scaled, np.ones(len(y))] * spread[:, None]
        best = np.linalg.lstsq(design, y - low, rcond=None)[0]
        rmse = lambda w, b: np.sqrt(np.mean((low + spread * (b + scaled @ w) - y) ** 2))
        r = got[symbol]
        assert r.n_windows == len(y)
        assert abs(rmse(np.array(r.weights), r.bias) / r.rmse - 1) < 1e-6
        assert r.rmse <= 1.001 * rmse(best[:3], best[3])
        n_fitted += 1
    assert n_fitted == len(got) > 10


def test_refit_leaves_out_short_and_constant_series(spark):
    rows = series_rows("FLAT", [5.0] * 50) + series_rows("SHORT", range(1, 20), 100) + series_rows("LINE", range(1, 60), 200)
    fits = refit_models(ticks(spark, rows)).collect()
    assert [r.symbol for r in fits] == ["LINE"] and fits[0].n_windows == 56 and fits[0].rmse < 1e-6


def test_network_forecasts_of_the_same_and_the_next_tick(spark):
    root = data_dir("sf0.001")
    model = {r.symbol: r.model_id for r in spark.read.parquet(f"{root}/models.parquet").collect()}
    nets = {r.model_id: stored_weights(r) for r in spark.read.parquet(f"{root}/lstm_networks.parquet").collect()}

    def predicted(symbol, values):
        low, spread = min(values), (max(values) - min(values)) or 1.0
        return low + spread * float(lstm_forward(np.array([[[(v - low) / spread] for v in values]]), nets[model[symbol]])[0])

    history = forecasts.distinct_history(spark, root).collect()
    usable = lambda *v: all(x is not None and math.isfinite(x) for x in v)
    want = {r.seq: predicted(r.symbol, [r.low, r.close, r.price]) if usable(r.low, r.close, r.price) else None
            for r in history if model.get(r.symbol) in nets}
    got = {r.seq: r.predicted_price for r in forecasts.forecast_with_trained_lstm(spark, root).collect()}
    assert got.keys() == want.keys() and want and all(close_to(got[k], want[k], 1e-9) for k in want)

    series, n = {}, 0
    for r in sorted((r for r in history if r.ts is not None and usable(r.close)), key=lambda r: (r.ts, r.seq)):
        series.setdefault(r.symbol, []).append(r)
    got = {r.seq: r for r in analysis.next_price_forecast_job(spark, root).collect()}
    for symbol, rows in series.items():
        for i in range(2, len(rows) if model.get(symbol) in nets else 0):
            r, after = got[rows[i].seq], rows[i + 1] if i + 1 < len(rows) else None
            assert close_to(r.predicted_close, predicted(symbol, [x.close for x in rows[i - 2:i + 1]]), 1e-9)
            assert (r.next_seq, r.next_close) == ((after.seq, after.close) if after else (None, None))
            n += 1
    assert n == len(got) > 0


def test_latest_tick_at_a_quote(spark):
    rows = ticks(spark, series_rows("A", [1.0, 2.0, 3.0], step_seconds=10) + series_rows("B", [9.0], 20, step_seconds=10))
    asked = [(1, "A", 5), (2, "A", 10), (3, "A", 29), (4, "A", 999), (5, "B", 15), (6, "C", 15), (7, "A", 999)]
    quotes = spark.createDataFrame([(i, s, at(t)) for i, s, t in asked], "response_id long, symbol string, fetched_at timestamp")
    for block in (1, 2, 1000):
        got = {r.response_id: r.close for r in B.latest_ticks_at(quotes, rows, block).collect()}
        assert got == {1: None, 2: 1.0, 3: 2.0, 4: 3.0, 5: 9.0, 6: None, 7: 3.0}
