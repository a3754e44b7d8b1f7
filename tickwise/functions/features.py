"""Model input and output arithmetic, as column expressions.

A forecasting model sees a short sequence taken from one tick, scaled to
[0, 1] by that sequence's own minimum and range; its output is mapped back
to a price with the same minimum and range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.core import as_column, is_finite

# Fields a tick offers to a model, oldest first; the model takes the last k.
SEQUENCE_FIELDS = ("open", "high", "low", "close", "price")


def _check_k(k: int) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or not 1 <= k <= len(SEQUENCE_FIELDS):
        raise ValueError(f"k must be an integer from 1 to {len(SEQUENCE_FIELDS)}, got {k!r}")
    return k


def feature_sequence(k: int = 3) -> Column:
    """The last k of [open, high, low, close, price]; k = 3 gives [low, close, price].
    NULL and non-finite values stay in place."""
    return F.array(*[F.col(name).cast("double") for name in SEQUENCE_FIELDS[-_check_k(k):]])


def _all_finite(seq: Column) -> Column:
    return F.forall(seq, lambda x: is_finite(x))


def minmax_range(seq: str | Column) -> tuple[Column, Column]:
    """(minimum, range) of a sequence; a zero range becomes 1 so that a constant
    sequence scales to zeros.  Both NULL when any element is NULL or non-finite."""
    s = as_column(seq)
    ok = _all_finite(s) & (F.size(s) > 0)
    mn = F.array_min(s)
    spread = F.array_max(s) - mn
    rng = F.when(spread == 0, F.lit(1.0)).otherwise(spread)
    return F.when(ok, mn), F.when(ok, rng)


def minmax_scaled(seq: str | Column, seq_min: Column, seq_range: Column) -> Column:
    """Each element's (x - min) / range; NULL when min or range is NULL."""
    s = as_column(seq)
    return F.when(seq_min.isNotNull() & seq_range.isNotNull(),
                  F.transform(s, lambda x: (x - seq_min) / seq_range))


def linear_model_output(weights: str | Column, bias: str | Column, scaled: str | Column) -> Column:
    """bias + sum(weights[j] * scaled[j]): the registry's linear models; NULL
    when the scaled sequence is NULL (the model is not consulted)."""
    w, b, s = as_column(weights), as_column(bias), as_column(scaled)
    dot = F.aggregate(F.zip_with(w, s, lambda wj, sj: wj * sj), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(s.isNotNull(), b + dot)


def minmax_inverse(output: str | Column, seq_min: str | Column, seq_range: str | Column) -> Column:
    """min + range * output, not clipped; NULL when the output is NULL."""
    return as_column(seq_min) + as_column(seq_range) * as_column(output)


def field_scaling(k: int = 3) -> tuple[list[Column], Column, Column]:
    """Column-wise form of the scaling for the last k tick fields:
    (scaled element columns, minimum, range), all plain arithmetic that stays
    in generated code.  Everything is NULL unless all k fields are finite."""
    fields = [F.col(name).cast("double") for name in SEQUENCE_FIELDS[-_check_k(k):]]
    ok = is_finite(fields[0])
    for f in fields[1:]:
        ok = ok & is_finite(f)
    lo = F.least(*fields) if len(fields) > 1 else fields[0]
    hi = F.greatest(*fields) if len(fields) > 1 else fields[0]
    mn = F.when(ok, lo)
    rng = F.when(ok, F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo))
    return [(f - mn) / rng for f in fields], mn, rng


def linear_output_of(scaled: list[Column], weights: str | Column, bias: str | Column) -> Column:
    """bias + sum(weights[j] * scaled[j]) over element columns; NULL when the
    weights do not have one entry per element or any element is NULL."""
    w, b = as_column(weights), as_column(bias)
    total = b
    for j, x in enumerate(scaled, 1):
        total = total + F.try_element_at(w, F.lit(j)) * x
    return F.when(F.size(w) == F.lit(len(scaled)), total)


def prediction_error(price: str | Column, predicted: str | Column) -> Column:
    """100 * |price - predicted| / price against the same tick's price; NULL
    when price is 0 or NULL or the prediction is NULL; never infinite."""
    p, q = as_column(price), as_column(predicted)
    err = F.try_divide(F.abs(p - q), F.when(p != 0, p)) * F.lit(100.0)
    return F.when(is_finite(err), err)
