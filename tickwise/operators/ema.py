"""Exponential moving average, the one recursive indicator.

e[i] = x[i] for positions i <= n, then e[i] = a*x[i] + (1-a)*e[i-1] with
a = 2/(n+1): raw values through warm-up, seeded by x[n].

No finite window frame computes a recursion, so each halo block is scanned
as an Arrow table (``groupBy(series, block).applyInArrow``).  A block that starts
after warm-up seeds its scan with the first halo value; the seed's error is
multiplied by (1-a) at every step, and the halo is long enough
(``ema_halo``) for it to fall below 2**-64 of the value range before the
block's own rows begin, i.e. under the last bit of a double.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickwise.operators.series import BLOCK, POS

# Remaining weight of a wrong seed after the halo: 2**-64.
_SEED_DECAY_BITS = 64


def ema_halo(n: int) -> int:
    """Rows of history a block needs so that EMA(n) is exact to double precision."""
    if n < 1:
        raise ValueError("EMA period must be at least 1")
    a = 2.0 / (n + 1)
    if a >= 1.0:
        return n
    return max(n, math.ceil(_SEED_DECAY_BITS * math.log(2.0) / -math.log1p(-a)) + 1)


def ema_values(x: np.ndarray, pos: np.ndarray, n: int) -> np.ndarray:
    """EMA(n) of consecutive values `x` at sorted positions `pos`."""
    out = x.astype("float64", copy=True)
    start = int(np.searchsorted(pos, n))  # first row at position >= n, or the block start
    if start < len(out):
        out[start:] = pd.Series(out[start:]).ewm(alpha=2.0 / (n + 1), adjust=False).mean().to_numpy()
    return out


def trailing_mean(v: np.ndarray, n: int) -> np.ndarray:
    """Plain mean of v over each trailing frame of up to n+1 values, each
    frame summed on its own (no running sum that could leave residue)."""
    padded = np.concatenate([np.full(n, np.nan), v])
    frames = np.lib.stride_tricks.sliding_window_view(padded, n + 1)
    return np.nanmean(frames, axis=1) if len(v) else v.copy()


MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")


def _block_scan(periods: dict[str, int], value: str, signal: int | None,
                previous: Sequence[str]):
    def scan(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(POS)
        x = rows[value].to_numpy().astype("float64")
        pos = rows[POS].to_numpy()
        new = {name: ema_values(x, pos, n) for name, n in periods.items()}
        if signal is not None:
            line = new["ema_short"] - new["ema_long"]
            mean = trailing_mean(line, signal)
            new |= {"macd": line, "macd_signal": mean, "macd_hist": line - mean}
        for name in previous:
            now = new[name] if name in new else rows[name].to_numpy().astype("float64")
            new["prev_" + name] = np.concatenate([[np.nan], now[:-1]])
        for name, values in new.items():
            # Only new columns turn NaN into NULL; the block's own stay as they are.
            rows = rows.append_column(name, pa.array(values, pa.float64(), from_pandas=True))
        return rows
    return scan


def add_ema(blocked: DataFrame, periods: Mapping[str, int], by: Sequence[str],
            value: str = "close", signal: int | None = None,
            previous: Sequence[str] = ()) -> DataFrame:
    """Add one EMA column per (name, period) to a halo-blocked frame.

    With `signal`, `periods` must name ``ema_short`` and ``ema_long``, and the
    MACD line, its plain-mean signal over signal+1 rows and the histogram are
    added in the same scan.  Run window frames before this step: the scan's
    output keeps the rows but not Spark's knowledge of their partitioning.
    Each column named in `previous` also gets ``prev_<name>``, its value on
    the series' previous row (NULL on the first row).
    """
    periods = dict(periods)
    extra = list(periods) + (list(MACD_COLUMNS) if signal is not None else [])
    extra += ["prev_" + name for name in previous]
    schema = T.StructType(list(blocked.schema.fields)
                          + [T.StructField(name, T.DoubleType()) for name in extra])
    return (blocked.groupBy(*by, BLOCK)
                   .applyInArrow(_block_scan(periods, value, signal, tuple(previous)), schema=schema))
