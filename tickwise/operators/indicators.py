"""Technical indicators per series: price change, RSI, moving mean and
deviation, Bollinger Bands, EMA and MACD.

Frames are trailing ROWS frames: a period n covers positions
max(1, i-n) .. i, so up to n+1 rows, and short frames at the start of a
series still give values.  Series are ordered by (ts, seq) and keyed by the
exact symbol text.  Every function takes raw ticks (repeated rows and invalid
rows allowed) and returns one row per valid, distinct tick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.core import is_finite
from tickwise.operators import series as S
from tickwise.operators.ema import add_ema, ema_halo

# Default periods: RSI 14, bands 20 with 2 deviations, MACD 12/26/9.
RSI_PERIOD = 14
BANDS_PERIOD = 20
BANDS_WIDTH = 2.0
MACD_SHORT = 12
MACD_LONG = 26
MACD_SIGNAL = 9


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-n, 0)


# --- column steps on a halo-blocked frame (window `w` = series.block_window) ---

def add_price_change(df: DataFrame, w: WindowSpec, value: str = "close") -> DataFrame:
    return df.withColumn("price_change", F.col(value) - F.lag(value).over(w))


def add_gain_loss(df: DataFrame) -> DataFrame:
    d = F.col("price_change")
    # greatest() skips NULL, so the first row gets 0 and 0.
    return (df.withColumn("gain", F.greatest(d, F.lit(0.0)))
              .withColumn("loss", F.greatest(-d, F.lit(0.0))))


def add_avg_gain_loss(df: DataFrame, w: WindowSpec, n: int) -> DataFrame:
    frame = trailing(w, n)
    return (df.withColumn("avg_gain", F.avg("gain").over(frame))
              .withColumn("avg_loss", F.avg("loss").over(frame)))


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """100 - 100 / (1 + G/L); NULL when L = 0 (never 100)."""
    rs = F.try_divide(avg_gain, F.when(avg_loss != 0, avg_loss))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def add_rsi(df: DataFrame, w: WindowSpec, n: int) -> DataFrame:
    df = add_avg_gain_loss(add_gain_loss(add_price_change(df, w)), w, n)
    return df.withColumn("rsi", rsi_from_means(F.col("avg_gain"), F.col("avg_loss")))


def add_moving_avg(df: DataFrame, w: WindowSpec, n: int, value: str = "close",
                   name: str = "moving_avg") -> DataFrame:
    return df.withColumn(name, F.avg(value).over(trailing(w, n)))


def add_moving_stddev(df: DataFrame, w: WindowSpec, n: int, value: str = "close",
                      name: str = "stddev") -> DataFrame:
    return df.withColumn(name, F.stddev_samp(value).over(trailing(w, n)))


def add_bollinger(df: DataFrame, w: WindowSpec, n: int, k: float) -> DataFrame:
    df = add_moving_stddev(add_moving_avg(df, w, n, name="bb_mid"), w, n, name="_bb_sd")
    return (df.withColumn("bb_high", F.col("bb_mid") + F.lit(float(k)) * F.col("_bb_sd"))
              .withColumn("bb_low", F.col("bb_mid") - F.lit(float(k)) * F.col("_bb_sd"))
              .drop("_bb_sd"))


# --- whole operators ---

def _run(ticks: DataFrame, halo: int, by: Sequence[str], block_rows: int, bucket: Column | None,
         steps, ema_periods: dict[str, int] | None = None, signal: int | None = None,
         previous: Sequence[str] = ()) -> DataFrame:
    """Number and block valid ticks, apply window `steps`, then the EMA scan
    (last, so that all frames share the block shuffle), keep own rows."""
    blocked = S.prepare(S.valid_ticks(ticks), halo, by, S.DEFAULT_ORDER, block_rows, bucket)
    return _run_blocked(blocked, by, steps, ema_periods, signal, previous)


def _run_blocked(blocked: DataFrame, by: Sequence[str], steps, ema_periods: dict[str, int] | None,
                 signal: int | None, previous: Sequence[str]) -> DataFrame:
    w = S.block_window(by)
    for step in steps:
        blocked = step(blocked, w)
    if ema_periods:
        blocked = add_ema(blocked, ema_periods, by, signal=signal, previous=previous)
    return S.own_rows(blocked)


def tick_positions(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY,
                   bucket: Column | None = None) -> DataFrame:
    """Valid, distinct ticks with ``pos``, their 1-based position in their series."""
    return S.number_series(S.valid_ticks(ticks), by, S.DEFAULT_ORDER, bucket,
                           method="buckets" if bucket is not None else "sort")


def with_previous(ticks: DataFrame, cols: Sequence[str] = ("close", "ts"), by: Sequence[str] = S.DEFAULT_BY,
                  block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """Valid distinct ticks with ``prev_<col>``: each column's value on the
    previous tick of the series (NULL on the first)."""
    def step(d, w):
        for c in cols:
            d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
        return d
    return _run(ticks, 1, by, block_rows, bucket, [step])


def with_lags(ticks: DataFrame, n: int, cols: Sequence[str] = ("close",), by: Sequence[str] = S.DEFAULT_BY,
              block_rows: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Valid distinct ticks with ``<col>_k``, each column's value k ticks back, for k from 1 to n."""
    def step(d, w):
        for c in cols:
            for k in range(1, n + 1):
                d = d.withColumn(f"{c}_{k}", F.lag(c, k).over(w))
        return d
    return _run(ticks, n, by, block_rows, None, [step])


def log_returns(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY,
                block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """``log_return`` = ln(close / previous close) per valid tick; NULL on a
    series' first tick or when either close is not positive."""
    prev = with_previous(ticks, ("close",), by, block_rows, bucket)
    ok = (F.col("close") > 0) & (F.col("prev_close") > 0)
    return prev.withColumn("log_return", F.when(ok, F.log(F.col("close") / F.col("prev_close"))))


def price_delta(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY,
                block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """Close minus the previous close of the series; NULL on its first tick."""
    return _run(ticks, 1, by, block_rows, bucket, [lambda d, w: add_price_change(d, w)])


def gain_loss(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY,
              block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """The change split into non-negative gain and loss (both 0 on a first tick)."""
    return _run(ticks, 1, by, block_rows, bucket,
                [lambda d, w: add_gain_loss(add_price_change(d, w))])


def avg_gain_loss(ticks: DataFrame, n: int = RSI_PERIOD, by: Sequence[str] = S.DEFAULT_BY,
                  block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """Trailing plain means of gain and loss over n+1 ticks."""
    return _run(ticks, n + 1, by, block_rows, bucket,
                [lambda d, w: add_avg_gain_loss(add_gain_loss(add_price_change(d, w)), w, n)])


def rsi(ticks: DataFrame, n: int = RSI_PERIOD, by: Sequence[str] = S.DEFAULT_BY,
        block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """Relative Strength Index from plain means of gain and loss."""
    return _run(ticks, n + 1, by, block_rows, bucket, [lambda d, w: add_rsi(d, w, n)])


def moving_avg(ticks: DataFrame, n: int = BANDS_PERIOD, by: Sequence[str] = S.DEFAULT_BY,
               block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    return _run(ticks, n, by, block_rows, bucket, [lambda d, w: add_moving_avg(d, w, n)])


def moving_stddev(ticks: DataFrame, n: int = BANDS_PERIOD, by: Sequence[str] = S.DEFAULT_BY,
                  block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """Trailing sample standard deviation of close (NULL for a one-row frame)."""
    return _run(ticks, n, by, block_rows, bucket, [lambda d, w: add_moving_stddev(d, w, n)])


def bollinger(ticks: DataFrame, n: int = BANDS_PERIOD, k: float = BANDS_WIDTH,
              by: Sequence[str] = S.DEFAULT_BY, block_rows: int = S.DEFAULT_BLOCK_ROWS,
              bucket: Column | None = None) -> DataFrame:
    """Trailing mean of close plus and minus k sample standard deviations."""
    return _run(ticks, n, by, block_rows, bucket, [lambda d, w: add_bollinger(d, w, n, k)])


def ema(ticks: DataFrame, n: int = MACD_SHORT, by: Sequence[str] = S.DEFAULT_BY,
        block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """EMA(n) of close per series.  Ticks with symbol and ts but a NULL or
    non-finite close are returned too, with a NULL ema, and take no position."""
    valid = _run(ticks, ema_halo(n), by, block_rows, bucket, [], {"ema": n})
    skipped = (ticks.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull()
                            & ~is_finite("close"))
                    .distinct()
                    .withColumn(S.POS, F.lit(None).cast("long"))
                    .withColumn("ema", F.lit(None).cast("double")))
    return valid.unionByName(skipped)


def macd_line(ticks: DataFrame, short: int = MACD_SHORT, long: int = MACD_LONG,
              by: Sequence[str] = S.DEFAULT_BY, block_rows: int = S.DEFAULT_BLOCK_ROWS,
              bucket: Column | None = None) -> DataFrame:
    """EMA(short), EMA(long) and their difference."""
    halo = ema_halo(max(short, long))
    out = _run(ticks, halo, by, block_rows, bucket, [], {"ema_short": short, "ema_long": long})
    return out.withColumn("macd", F.col("ema_short") - F.col("ema_long"))


def macd(ticks: DataFrame, short: int = MACD_SHORT, long: int = MACD_LONG, signal: int = MACD_SIGNAL,
         by: Sequence[str] = S.DEFAULT_BY, block_rows: int = S.DEFAULT_BLOCK_ROWS,
         bucket: Column | None = None, previous: Sequence[str] = ()) -> DataFrame:
    """MACD line, plain-mean signal over signal+1 ticks, and histogram.
    Columns named in `previous` also come with their previous-tick value."""
    halo = ema_halo(max(short, long)) + signal + (1 if previous else 0)
    return _run(ticks, halo, by, block_rows, bucket, [],
                {"ema_short": short, "ema_long": long}, signal, previous)


# A histogram within this share of max(1, |close|) of zero counts as zero.
ZERO_TOLERANCE = 1e-9


def crossover_direction(zero_tol: float = ZERO_TOLERANCE) -> Column:
    """'bullish' where macd_hist goes from <= 0 to > 0, 'bearish' from >= 0 to < 0, from
    macd_hist, close and their ``prev_`` values; NULL elsewhere."""
    def sign(hist: Column, close: Column) -> Column:
        tol = F.lit(zero_tol) * F.greatest(F.lit(1.0), F.abs(close))
        return F.when(F.abs(hist) <= tol, F.lit(0)).otherwise(F.signum(hist).cast("int"))
    now, before = sign(F.col("macd_hist"), F.col("close")), sign(F.col("prev_macd_hist"), F.col("prev_close"))
    return (F.when((before <= 0) & (now > 0), F.lit("bullish"))
             .when((before >= 0) & (now < 0), F.lit("bearish")))


def macd_crossovers(ticks: DataFrame, short: int = MACD_SHORT, long: int = MACD_LONG,
                    signal: int = MACD_SIGNAL, by: Sequence[str] = S.DEFAULT_BY,
                    block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None,
                    zero_tol: float = ZERO_TOLERANCE) -> DataFrame:
    """Ticks where the MACD histogram changes sign, with their `direction`."""
    m = macd(ticks, short, long, signal, by, block_rows, bucket, previous=("macd_hist", "close"))
    return m.withColumn("direction", crossover_direction(zero_tol)).filter(F.col("direction").isNotNull())


def indicator_halo(rsi_n: int = RSI_PERIOD, bands_n: int = BANDS_PERIOD, short: int = MACD_SHORT,
                   long: int = MACD_LONG, signal: int = MACD_SIGNAL) -> int:
    """Rows of history every indicator of a tick needs (EMA to double precision)."""
    return max(rsi_n + 1, bands_n, ema_halo(max(short, long)) + signal)


def indicators_numbered(numbered: DataFrame, rsi_n: int = RSI_PERIOD, bands_n: int = BANDS_PERIOD,
                        bands_k: float = BANDS_WIDTH, short: int = MACD_SHORT, long: int = MACD_LONG,
                        signal: int = MACD_SIGNAL, by: Sequence[str] = S.DEFAULT_BY,
                        block_rows: int = S.DEFAULT_BLOCK_ROWS, rows: int = 0,
                        previous: Sequence[str] = (), only: DataFrame | None = None) -> DataFrame:
    """``indicators`` on `rows` rows that already carry their series position ``pos``.
    Columns named in `previous` also come with their previous-tick value; `only` limits
    the work to some blocks."""
    halo = indicator_halo(rsi_n, bands_n, short, long, signal) + (1 if previous else 0)
    steps = [lambda d, w: add_rsi(d, w, rsi_n),
             lambda d, w: add_bollinger(d, w, bands_n, bands_k)]
    blocked = S.with_blocks(numbered, halo, block_rows, by, rows, only)
    return _run_blocked(blocked, by, steps, {"ema_short": short, "ema_long": long}, signal, previous)


def indicators_at(ticks: DataFrame, wanted: DataFrame, block_rows: int, by: Sequence[str] = S.DEFAULT_BY) -> DataFrame:
    """``indicators`` of the ticks whose seq is in `wanted`.  Only blocks that hold such a
    tick are evaluated, so short blocks suit few ticks."""
    numbered, rows = S.sorted_positions(S.valid_ticks(ticks).distinct(), list(by), S.DEFAULT_ORDER)
    held = numbered.join(wanted, "seq", "left_semi").select(*by, S.block_of(block_rows).alias(S.BLOCK)).distinct()
    found = indicators_numbered(numbered, by=by, block_rows=block_rows, rows=rows, only=held)
    return found.join(wanted, "seq", "left_semi")


def latest_indicators(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY) -> DataFrame:
    """The last valid tick of each series with its indicators and ``n_ticks``, the
    series' number of valid ticks.  Only the rows that this tick's indicators
    look back on are evaluated."""
    numbered = S.number_series(S.valid_ticks(ticks), by)
    length = numbered.groupBy(*by).agg(F.max(S.POS).alias("n_ticks"))
    recent = numbered.join(length, list(by)).filter(F.col(S.POS) >= F.col("n_ticks") - F.lit(indicator_halo()))
    return indicators_numbered(recent, by=by).filter(F.col(S.POS) == F.col("n_ticks"))


def indicators(ticks: DataFrame, rsi_n: int = RSI_PERIOD, bands_n: int = BANDS_PERIOD,
               bands_k: float = BANDS_WIDTH, short: int = MACD_SHORT, long: int = MACD_LONG,
               signal: int = MACD_SIGNAL, by: Sequence[str] = S.DEFAULT_BY,
               block_rows: int = S.DEFAULT_BLOCK_ROWS, bucket: Column | None = None) -> DataFrame:
    """RSI, Bollinger Bands and MACD on every valid tick, in one pass: one
    numbering, one block shuffle, one EMA scan and windows sharing one spec."""
    halo = indicator_halo(rsi_n, bands_n, short, long, signal)
    steps = [lambda d, w: add_rsi(d, w, rsi_n),
             lambda d, w: add_bollinger(d, w, bands_n, bands_k)]
    return _run(ticks, halo, by, block_rows, bucket, steps,
                {"ema_short": short, "ema_long": long}, signal)
