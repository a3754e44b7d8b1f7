"""Column functions: all built from Spark's own expressions, so they stay in
whole-stage code generation and need no Python at run time."""

from tickwise.functions.core import (
    as_column,
    epoch_seconds,
    is_finite,
    finite_or_null,
    text_to_double,
    ts_from_epoch,
    utc_day,
    utc_readable,
    utc_readable_from_epoch,
)
from tickwise.functions.labels import change_direction, rsi_zone
from tickwise.functions.features import (
    feature_sequence,
    linear_model_output,
    minmax_inverse,
    minmax_range,
    minmax_scaled,
    prediction_error,
)

__all__ = [
    "as_column", "epoch_seconds", "is_finite", "finite_or_null", "text_to_double", "ts_from_epoch",
    "utc_day", "utc_readable", "utc_readable_from_epoch", "change_direction", "rsi_zone",
    "feature_sequence", "linear_model_output", "minmax_inverse", "minmax_range", "minmax_scaled",
    "prediction_error",
]
