"""Fitting the registry's linear models to stored history.

A model maps three closes, scaled by their own minimum and range, to the next one.  Its
squared error over all windows of a symbol depends on a few sums only, which Spark adds up
with partial aggregation; a small system of equations per symbol then gives the model."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.indicators import with_lags

MIN_WINDOWS = 30
TERMS = ("a1", "a2", "a3", "a4", "y")      # inputs above their minimum, their range, the target above it
PRODUCTS = tuple(combinations_with_replacement(range(len(TERMS)), 2))


FIT = T.StructType([T.StructField("weights", T.ArrayType(T.DoubleType())), T.StructField("bias", T.DoubleType()),
                    T.StructField("rmse", T.DoubleType())])


@F.pandas_udf(FIT)
def _solved(n: pd.Series, products: pd.Series) -> pd.DataFrame:
    out = []
    for count, sums in zip(n, products):
        m = np.zeros((5, 5))
        for (i, k), value in zip(PRODUCTS, sums):
            m[i, k] = m[k, i] = value
        # In units of each term's size, so that the least squares are well conditioned.
        size = np.sqrt(np.where(np.diag(m) > 0, np.diag(m), 1.0))
        m /= np.outer(size, size)
        x = np.linalg.lstsq(m[:4, :4], m[:4, 4], rcond=1e-13)[0]
        error = max(0.0, m[4, 4] - 2 * x @ m[:4, 4] + x @ m[:4, :4] @ x)
        x *= size[4] / size[:4]
        out.append((x[:3].tolist(), float(x[3]), float(size[4] * np.sqrt(error / count))))
    return pd.DataFrame(out, columns=["weights", "bias", "rmse"])


def refit_models(ticks: DataFrame, min_windows: int = MIN_WINDOWS) -> DataFrame:
    """The linear model of each symbol with the least squared error in predicting the next
    close from three: symbol, n_windows, weights, bias and rmse in price units.

    Windows whose inputs are all equal say nothing about weights and are left out, as are
    symbols with fewer than `min_windows` others.
    """
    rows = with_lags(ticks, 3)
    inputs = [F.col("close_3"), F.col("close_2"), F.col("close_1")]
    low, high = F.least(*inputs), F.greatest(*inputs)
    terms = [*[c - low for c in inputs], high - low, F.col("close") - low]
    rows = rows.filter(F.col("close_3").isNotNull() & (high > low)).select("symbol", *[t.alias(n) for t, n in zip(terms, TERMS)])
    sums = [F.sum(F.col(TERMS[i]) * F.col(TERMS[k])).alias(f"s{i}{k}") for i, k in PRODUCTS]
    fitted = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_windows"), *sums).filter(F.col("n_windows") >= min_windows)
    solved = _solved("n_windows", F.array(*[f"s{i}{k}" for i, k in PRODUCTS]))
    return fitted.select("symbol", "n_windows", solved.alias("m")).select("symbol", "n_windows", "m.weights", "m.bias", "m.rmse")
