"""Summary cards per symbol (and per symbol and day): change, direction,
extremes, latest snapshot volume and tick counts.

All are aggregations with map-side partial aggregation, so a symbol holding
many ticks costs one partial row per task, not a hot reducer.  Distinct ticks
are counted apart, since that count shuffles every (group, seq) once.  First
and last prices are taken by the (ts, seq) order with min_by / max_by, so a
late tick counts at its event time.  Volumes are day-to-date snapshots and
are never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.core import is_finite, utc_day
from tickwise.functions.labels import change_direction


def priced_ticks(ticks: DataFrame, price: str = "price") -> DataFrame:
    """Ticks with symbol and ts present and a finite price."""
    return ticks.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & is_finite(price))


# DECIMAL(38,0) factors of the event-order key: 10**20 leaves room for the
# tie-breaker, and 2**63 shifts any long tie-breaker to be non-negative.
_TIME_SCALE = "100000000000000000000"
_TIE_SHIFT = "9223372036854775808"
_KEY_TYPE = "decimal(38,0)"


def event_order(ts: str = "ts", tie: str = "seq") -> Column:
    """Order key for (ts, tie) as one DECIMAL(38,0): ts in microseconds times
    10**20 plus the tie-breaker shifted to be non-negative.  It keeps the
    (ts, tie) order exactly for every timestamp Spark holds, and being fixed
    width it lets min_by / max_by run as hash aggregations in generated code
    (a struct key would force a sort-based aggregation)."""
    scale, shift = F.lit(_TIME_SCALE).cast(_KEY_TYPE), F.lit(_TIE_SHIFT).cast(_KEY_TYPE)
    return F.unix_micros(F.col(ts)).cast(_KEY_TYPE) * scale + (F.col(tie).cast(_KEY_TYPE) + shift)


def change_pct(first: Column, last: Column) -> Column:
    """100 * (last - first) / first; NULL when first is 0."""
    return F.try_divide((last - first) * F.lit(100.0), F.when(first != 0, first))


def summary_aggs(price: str = "price", volume: str = "volume", ts: str = "ts",
                 tie: str = "seq") -> list[Column]:
    order = event_order(ts, tie)
    vol_ok = is_finite(volume)
    return [
        F.min_by(price, order).alias("first_price"),
        F.max_by(price, order).alias("last_price"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
        # max_by ignores rows whose ordering is NULL: only finite volumes compete.
        F.max_by(volume, F.when(vol_ok, order)).alias("volume"),
        F.max_by(ts, F.when(vol_ok, order)).alias("as_of"),
    ]


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("price_change_pct", change_pct(F.col("first_price"), F.col("last_price")))
              .withColumn("direction", change_direction("price_change_pct")))


def with_tick_counts(groups: DataFrame, rows: DataFrame, by: Sequence[str], key: str = "seq") -> DataFrame:
    """Add n_ticks, the distinct `key` values that each group has in `rows`.
    Columns of `by` are not NULL."""
    counts = rows.select(*by, key).distinct().groupBy(*by).agg(F.count(key).alias("n_ticks"))
    return groups.join(counts, list(by))


def market_summary(ticks: DataFrame, by: Sequence[str] = ("symbol",), count_key: str = "seq",
                   price: str = "price") -> DataFrame:
    """One row per group of `by`: first_price, last_price, price_change_pct,
    direction, lowest_price, highest_price, latest finite volume (as_of its
    ts) and n_ticks (distinct `count_key`)."""
    rows = priced_ticks(ticks, price)
    cards = rows.groupBy(*by).agg(*summary_aggs(price, tie=count_key))
    return _finish(with_tick_counts(cards, rows, by, count_key))


def daily_market_summary(ticks: DataFrame, price: str = "price") -> DataFrame:
    """market_summary per symbol and UTC day."""
    return market_summary(ticks.withColumn("day", utc_day("ts")), ("symbol", "day"), price=price)


def price_extremes(ticks: DataFrame, price: str = "price") -> DataFrame:
    """Lowest and highest finite price per symbol (over price, not low/high)."""
    return (priced_ticks(ticks, price).groupBy("symbol")
            .agg(F.min(price).alias("lowest_price"), F.max(price).alias("highest_price")))


def price_change(ticks: DataFrame, price: str = "price") -> DataFrame:
    """first_price, last_price and price_change_pct (and its direction) per symbol."""
    order = event_order()
    out = (priced_ticks(ticks, price).groupBy("symbol")
           .agg(F.min_by(price, order).alias("first_price"), F.max_by(price, order).alias("last_price")))
    return _finish(out)


def latest_volume(ticks: DataFrame, price: str = "price") -> DataFrame:
    """Volume of each symbol's latest tick that has a finite price and volume,
    with as_of = that tick's ts.  Symbols without such a tick are absent."""
    rows = priced_ticks(ticks, price).filter(is_finite("volume"))
    order = event_order()
    return (rows.groupBy("symbol")
            .agg(F.max_by("volume", order).alias("volume"), F.max_by("ts", order).alias("as_of")))


def ohlc_bars(ticks: DataFrame, interval_seconds: int = 60, price: str = "price") -> DataFrame:
    """Candlesticks per symbol and fixed UTC interval: open and close are the
    first and last price by (ts, seq), high and low the extremes, volume the
    interval's latest finite snapshot volume, n_ticks its distinct ticks."""
    if interval_seconds < 1:
        raise ValueError("interval_seconds must be at least 1")
    width = interval_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(width)) * F.lit(width))
    order = event_order()
    vol_ok = is_finite("volume")
    rows = priced_ticks(ticks, price).withColumn("bar_start", start)
    bars = (rows.groupBy("symbol", "bar_start")
            .agg(F.min_by(price, order).alias("open"), F.max(price).alias("high"),
                 F.min(price).alias("low"), F.max_by(price, order).alias("close"),
                 F.max_by("volume", F.when(vol_ok, order)).alias("volume")))
    return with_tick_counts(bars, rows, ("symbol", "bar_start"))
