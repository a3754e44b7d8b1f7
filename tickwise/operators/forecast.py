"""Per-symbol model scoring.

Each symbol has at most one registered model.  A tick's input is a short
sequence of its own fields, scaled by the sequence's own minimum and range;
the model's output is mapped back to a price.  The registry's linear models
are scored as Spark expressions; any other model is scored by a vectorised
pandas UDF (see ``score_with``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import features as X

MODEL_COLUMNS = ("model_id", "weights", "bias")


def _registry(models: DataFrame) -> DataFrame:
    # The registry holds at most one model per listed symbol.  No broadcast hint:
    # the planner broadcasts it when its measured size is under the broadcast
    # threshold, and otherwise shuffles, with adaptive execution splitting a
    # skewed symbol's partition.
    return models.select("symbol", *MODEL_COLUMNS)


def supported_symbols(ticks: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): ticks whose symbol equals a model's symbol exactly, and
    the rest.  Symbols are compared as exact strings; nothing is trimmed."""
    reg = _registry(models).select("symbol")
    return ticks.join(reg, "symbol", "left_semi"), ticks.join(reg, "symbol", "left_anti")


def model_route(ticks: DataFrame, models: DataFrame) -> DataFrame:
    """Attach model_id, weights and bias; ticks without a model are dropped."""
    return ticks.join(_registry(models), "symbol", "inner")


def with_scaling(df: DataFrame, k: int = 3) -> DataFrame:
    """Add ``features`` (the last k of [open, high, low, close, price]),
    ``seq_min``, ``seq_range``, ``scaled`` and the element columns
    ``_scaled_1`` .. ``_scaled_k`` that scoring reads."""
    elems, mn, rng = X.field_scaling(k)
    df = (df.withColumn("features", X.feature_sequence(k))
            .withColumn("seq_min", mn).withColumn("seq_range", rng))
    for j, e in enumerate(elems, 1):
        df = df.withColumn(f"_scaled_{j}", e)
    parts = [F.col(f"_scaled_{j}") for j in range(1, len(elems) + 1)]
    return df.withColumn("scaled", F.when(F.col("seq_min").isNotNull(), F.array(*parts)))


def linear_output(k: int = 3) -> Column:
    """The registry's linear model on the scaled element columns."""
    return X.linear_output_of([F.col(f"_scaled_{j}") for j in range(1, k + 1)], "weights", "bias")


ModelLoader = Callable[[int], Callable[[np.ndarray], np.ndarray]]


def score_with(loader: ModelLoader) -> Callable[[Column, Column], Column]:
    """Build a scorer column function for arbitrary models.

    `loader(model_id)` returns a function from an (m, k, 1) array of scaled
    sequences to m outputs, e.g. a recurrent network.  Each Arrow batch is
    split by model, each model is loaded once per Python worker and called
    once per batch; rows with a NULL sequence are not sent to any model.
    """
    @F.pandas_udf(T.DoubleType())
    def score(model_id: pd.Series, scaled: pd.Series) -> pd.Series:
        cache = score.__dict__.setdefault("_models", {})
        out = np.full(len(model_id), np.nan)
        present = scaled.notna().to_numpy()
        ids, seqs = model_id.to_numpy(), scaled.to_numpy()
        for mid in pd.unique(ids[present]):
            rows = np.flatnonzero(present & (ids == mid))
            if mid not in cache:
                cache[mid] = loader(int(mid))
            batch = np.stack(seqs[rows]).astype("float64")
            out[rows] = np.asarray(cache[mid](batch[:, :, None]), dtype="float64").reshape(-1)
        return pd.Series(out).where(present, None)

    return lambda model_id, scaled: score(model_id, scaled)


def linear_loader(models: pd.DataFrame) -> ModelLoader:
    """Loader for registry rows (model_id, weights, bias) scored in Python;
    it gives the same outputs as the Spark expression path."""
    table = {int(r.model_id): (np.asarray(r.weights, dtype="float64"), float(r.bias))
             for r in models.itertuples()}

    def load(model_id: int):
        w, b = table[model_id]
        return lambda x: b + x[:, :, 0] @ w
    return load


def forecast(ticks: DataFrame, models: DataFrame, k: int = 3,
             scorer: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Route, scale, score and unscale: adds features, seq_min, seq_range,
    scaled, model_output and predicted_price to every tick with a model.
    Each row depends only on itself and its model."""
    scored = with_scaling(model_route(ticks, models), k)
    out = scorer(F.col("model_id"), F.col("scaled")) if scorer else linear_output(k)
    scored = scored.withColumn("model_output", F.when(F.col("scaled").isNotNull(), out))
    return (scored.withColumn("predicted_price", X.minmax_inverse("model_output", "seq_min", "seq_range"))
                  .drop(*[f"_scaled_{j}" for j in range(1, k + 1)]))
