"""Forecasting: routing, scaling, scoring and unscaling on hand-made ticks."""

import datetime as dt

import pandas as pd
import pytest

from tests.helpers import T0, close_to
from tickwise.functions.features import feature_sequence
from tickwise.operators import forecast as FC

MODELS = [(1, "AAA", [0.2, 0.3, 0.4], 0.05, T0), (2, "BBB", [0.1, 0.2, 0.6], 0.0, T0)]
MODEL_DDL = "model_id long, symbol string, weights array<double>, bias double, created_at timestamp"
# (symbol, seq, low, close, price) and the expected (predicted_price, error %).
ROWS = [
    ("AAA", 1, 90.0, 105.0, 105.0, 101.25, 3.571429),
    ("AAA", 2, 90.0, 90.0, 90.0, 90.05, 0.055556),
    ("AAA", 3, 90.0, 100.0, 110.0, 102.0, 7.272727),
    ("AAA", 4, None, 100.0, 100.0, None, None),
    ("BBB", 5, 10.0, 12.0, 12.0, 11.6, 3.333333),
    ("CCC", 6, 1.0, 2.0, 3.0, None, None),
    ("aaa ", 7, 1.0, 2.0, 3.0, None, None),
]


def frames(spark):
    ts = T0 + dt.timedelta(seconds=1)
    ticks = spark.createDataFrame(
        [(s, q, ts, p, 1.0, 1.0, lo, c, 1.0) for s, q, lo, c, p, _, _ in ROWS],
        "symbol string, seq long, ts timestamp, price double, open double, high double, low double, "
        "close double, volume double")
    return ticks, spark.createDataFrame(MODELS, MODEL_DDL)


def test_forecast_values_and_dropped_symbols(spark):
    ticks, models = frames(spark)
    out = {r.seq: r for r in FC.forecast(ticks, models).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    for sym, seq, *_, pred, _ in ROWS[:5]:
        assert close_to(out[seq].predicted_price, pred), seq
    kept, dropped = FC.supported_symbols(ticks, models)
    assert kept.count() + dropped.count() == ticks.count()
    assert sorted(r.symbol for r in dropped.collect()) == ["CCC", "aaa "]


def test_python_scorer_equals_expression_scorer(spark):
    ticks, models = frames(spark)
    loader = FC.linear_loader(pd.DataFrame(MODELS, columns=["model_id", "symbol", "weights", "bias", "t"]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        by_udf = {r.seq: r.predicted_price
                  for r in FC.forecast(ticks, models, scorer=FC.score_with(loader)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_expr = {r.seq: r.predicted_price for r in FC.forecast(ticks, models).collect()}
    assert by_udf.keys() == by_expr.keys()
    assert all(close_to(by_udf[k], by_expr[k], 1e-12) for k in by_expr)


def test_scaling_laws(spark):
    ticks, _ = frames(spark)
    for r in FC.with_scaling(ticks).collect():
        if r.scaled is None:
            continue
        assert all(0 <= v <= 1 for v in r.scaled)
        if r.seq_range != 1.0 or max(r.features) != min(r.features):
            assert min(r.scaled) == 0 and close_to(max(r.scaled), 1.0)


@pytest.mark.parametrize("k", [0, 6, 2.5])
def test_feature_sequence_rejects_bad_k(k):
    with pytest.raises(ValueError):
        feature_sequence(k)


def test_feature_sequence_keeps_nulls_in_place(spark):
    df = spark.createDataFrame([(1.0, 2.0, None, 4.0, float("nan"))], "open double, high double, low double, close double, price double")
    seq = df.select(feature_sequence(5).alias("f")).first().f
    assert seq[:2] == [1.0, 2.0] and seq[2] is None and seq[3] == 4.0 and seq[4] != seq[4]
