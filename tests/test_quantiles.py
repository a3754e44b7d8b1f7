"""Approximate percentiles checked by rank against exact sorted values."""

import math
from collections import defaultdict

from tests.conftest import data_dir
from tickwise.functions.features import prediction_error
from tickwise.operators import forecast as FC
from tickwise.operators import ingest as G
from tickwise.plans import forecasts, ingest
from tickwise.sources import tables


def within_rank(value, ordered, q, tol=0.01):
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [j + 1 for j, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= tol * n + 1 for r in ranks)


def test_forecast_error_quantiles_by_rank(spark):
    root = data_dir("sf0.1")
    ticks = forecasts.distinct_history(spark, root)
    errs = (FC.forecast(ticks, tables.models(spark, root))
            .select("symbol", prediction_error("price", "predicted_price").alias("e"))
            .filter("e IS NOT NULL").collect())
    exact = defaultdict(list)
    for r in errs:
        exact[r.symbol].append(r.e)
    got = {r.symbol: r for r in forecasts.forecast_error_quantiles(spark, root).collect()}
    assert got.keys() == exact.keys()
    for s, vals in exact.items():
        vals.sort()
        g = got[s]
        assert g.n_forecasts == len(vals)
        assert g.p50 <= g.p90 <= g.p99
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert within_rank(v, vals, q), (s, q)


def test_feed_latency_by_rank(spark):
    root = data_dir("sf0.1")
    msgs = tables.tick_messages(spark, root).withColumnRenamed("timestamp", "appended_at")
    typed = G.cast_wire(G.tick_decode(msgs, keep=("appended_at",))).filter("is_valid").collect()
    exact = defaultdict(list)
    for r in typed:
        exact[r.symbol].append((r.appended_at - r.ts).total_seconds())
    got = {r.symbol: r for r in ingest.feed_latency_report(spark, root).collect()}
    assert got.keys() == exact.keys()
    for s, vals in exact.items():
        vals.sort()
        g = got[s]
        assert g.n_ticks == len(vals) and abs(g.max_seconds - vals[-1]) < 1e-6
        assert abs(g.mean_seconds - sum(vals) / len(vals)) < 1e-6
        assert within_rank(g.p50_seconds, vals, 0.5)
        assert within_rank(g.p95_seconds, vals, 0.95)
