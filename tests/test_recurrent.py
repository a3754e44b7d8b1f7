"""LSTM inference: vectorised forward pass against a step-by-step one, and
scoring through the pandas model hook."""

import math

import numpy as np

from tickwise.operators import forecast as FC
from tickwise.operators.recurrent import LstmWeights, lstm_forward, lstm_loader


def random_weights(seed, units=4, features=1):
    # Made-up network weights for the test.
    r = np.random.default_rng(seed)
    return LstmWeights(r.normal(size=(features, 4 * units)), r.normal(size=(units, 4 * units)),
                       r.normal(size=4 * units), r.normal(size=(units, 1)), r.normal(size=1))


def step_by_step(seq, w):
    u = w.units
    h, c = [0.0] * u, [0.0] * u
    def sig(v):
        return 1 / (1 + math.exp(-v))
    for x in seq:
        z = [x * w.kernel[0][j] + sum(h[k] * w.recurrent_kernel[k][j] for k in range(u)) + w.bias[j]
             for j in range(4 * u)]
        i = [sig(v) for v in z[:u]]
        f = [sig(v) for v in z[u:2 * u]]
        g = [math.tanh(v) for v in z[2 * u:3 * u]]
        o = [sig(v) for v in z[3 * u:]]
        c = [f[j] * c[j] + i[j] * g[j] for j in range(u)]
        h = [o[j] * math.tanh(c[j]) for j in range(u)]
    return sum(h[j] * w.dense_kernel[j][0] for j in range(u)) + w.dense_bias[0]


def test_vectorised_forward_equals_step_by_step():
    w = random_weights(1)
    x = np.random.default_rng(2).random((5, 3, 1))
    got = lstm_forward(x, w)
    for row, value in zip(x, got):
        assert abs(step_by_step(row[:, 0], w) - value) < 1e-12


def test_scoring_through_pandas_hook(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    ticks = spark.createDataFrame(
        [("A", 1, ts, 105.0, 1.0, 1.0, 90.0, 105.0, 1.0), ("B", 2, ts, 12.0, 1.0, 1.0, 10.0, 11.0, 1.0),
         ("A", 3, ts, 100.0, 1.0, 1.0, None, 100.0, 1.0)],
        "symbol string, seq long, ts timestamp, price double, open double, high double, low double, "
        "close double, volume double")
    models = spark.createDataFrame([(7, "A", [0.0], 0.0, ts), (8, "B", [0.0], 0.0, ts)],
                                   "model_id long, symbol string, weights array<double>, bias double, "
                                   "created_at timestamp")
    nets = {7: random_weights(3), 8: random_weights(4)}
    out = {r.seq: r for r in FC.forecast(ticks, models, scorer=FC.score_with(lstm_loader(nets))).collect()}
    a = out[1]
    expect = step_by_step([(v - 90.0) / 15.0 for v in (90.0, 105.0, 105.0)], nets[7])
    assert abs(a.model_output - expect) < 1e-9
    assert abs(a.predicted_price - (90.0 + 15.0 * expect)) < 1e-9
    assert out[3].model_output is None and out[3].predicted_price is None
