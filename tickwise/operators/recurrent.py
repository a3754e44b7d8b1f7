"""Inference with per-symbol recurrent networks (one LSTM layer and a dense
output), the kind of model a symbol's forecaster may be.

Weights use the common Keras layout: ``kernel`` (features, 4u),
``recurrent_kernel`` (u, 4u), ``bias`` (4u) with gates in the order input,
forget, cell, output; then ``dense_kernel`` (u, 1) and ``dense_bias`` (1).
The forward pass is vectorised over a batch of sequences, so one call
scores every row of an Arrow batch routed to that model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from tickwise.operators.forecast import forecast, score_with

# Networks shipped with one scoring pass, about 10 kB each.
MAX_NETWORKS = 2_000


@dataclass(frozen=True)
class LstmWeights:
    kernel: np.ndarray
    recurrent_kernel: np.ndarray
    bias: np.ndarray
    dense_kernel: np.ndarray
    dense_bias: np.ndarray

    @property
    def units(self) -> int:
        return self.recurrent_kernel.shape[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def lstm_forward(x: np.ndarray, w: LstmWeights) -> np.ndarray:
    """Outputs for a batch x of shape (m, steps, features): the dense layer
    applied to the last hidden state."""
    m, steps, _ = x.shape
    u = w.units
    h = np.zeros((m, u))
    c = np.zeros((m, u))
    for t in range(steps):
        z = x[:, t, :] @ w.kernel + h @ w.recurrent_kernel + w.bias
        i, f, g, o = _sigmoid(z[:, :u]), _sigmoid(z[:, u:2 * u]), np.tanh(z[:, 2 * u:3 * u]), _sigmoid(z[:, 3 * u:])
        c = f * c + i * g
        h = o * np.tanh(c)
    return (h @ w.dense_kernel + w.dense_bias).reshape(-1)


def lstm_loader(weights: Mapping[int, LstmWeights]) -> Callable[[int], Callable[[np.ndarray], np.ndarray]]:
    """Loader for ``forecast.score_with``: model_id -> scoring function.  The
    mapping is shipped with the scoring function, so keep it to the models
    being scored (a few kilobytes per network)."""
    def load(model_id: int):
        w = weights[model_id]
        return lambda x: lstm_forward(x, w)
    return load


def stored_weights(row: Row) -> LstmWeights:
    """The weights of a stored network, whose matrices are flat arrays."""
    u = row.units
    return LstmWeights(np.array(row.kernel).reshape(1, 4 * u), np.array(row.recurrent_kernel).reshape(u, 4 * u),
                       np.array(row.bias), np.array(row.dense_weights).reshape(u, 1), np.array([row.dense_bias]))


# Scores ticks with the models given, by a scorer that knows their networks.
Scored = Callable[[DataFrame, Callable[[Column, Column], Column]], DataFrame]


def each_network_group(models: DataFrame, networks: DataFrame, scored: Scored, max_networks: int = MAX_NETWORKS) -> DataFrame:
    """All that `scored` returns for the models with a network.  With more than
    `max_networks` networks it runs in several passes, so that no task holds all of them."""
    ids = sorted(r.model_id for r in networks.select("model_id").collect())
    out = None
    for start in range(0, max(len(ids), 1), max_networks):
        some = ids[start:start + max_networks]
        weights = {r.model_id: stored_weights(r) for r in networks.filter(networks.model_id.isin(some)).collect()}
        rows = scored(models.filter(models.model_id.isin(some)), score_with(lstm_loader(weights)))
        out = rows if out is None else out.unionByName(rows)
    return out


def lstm_forecast(ticks: DataFrame, models: DataFrame, networks: DataFrame, max_networks: int = MAX_NETWORKS) -> DataFrame:
    """``forecast.forecast`` with each symbol's trained network in place of the registry's
    linear model.  Ticks whose model has no network are dropped."""
    return each_network_group(models, networks, lambda some, scorer: forecast(ticks, some, scorer=scorer), max_networks)
