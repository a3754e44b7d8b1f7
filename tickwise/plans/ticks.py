"""Queries over the stored tick history: hygiene, ordering and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.core import utc_day, utc_readable
from tickwise.functions.labels import rsi_zone
from tickwise.operators import indicators as I
from tickwise.operators import ticks as K
from tickwise.sources import tables

INDICATOR_RECORD_COLUMNS = ("symbol", "price", "open", "high", "low", "close", "volume", "timestamp",
                            "rsi", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal", "macd_hist",
                            "seq", "ts")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tables.tick_history(spark, root)


def _closes(spark: SparkSession, root: str) -> DataFrame:
    """The columns that every close-based series needs, so that no other is read,
    shuffled or checkpointed.  Copies of a tick stay equal in them."""
    return _history(spark, root).select("symbol", "seq", "ts", "close")


def tick_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stored ticks with exact repeated rows (same seq) kept once."""
    return K.distinct_ticks(_history(spark, root))


def tick_order(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's valid ticks with their 1-based position in event order."""
    return K.tick_order(_closes(spark, root)).select("symbol", "seq", "ts", "close", "pos")


def tick_ordinal(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Event-order ordinal of each valid tick and whether it is in the
    warm-up of a period-n indicator."""
    return K.tick_ordinal(_closes(spark, root), n).select("symbol", "seq", "ordinal", "warmup")


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that landed after a later-timed tick of their symbol, and by how much."""
    return (K.late_ticks(_closes(spark, root))
            .select("symbol", "seq", "ts", "prior_max_ts", "lateness_seconds"))


def price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Close minus the previous close of the same symbol."""
    return I.price_delta(_closes(spark, root)).select("symbol", "seq", "ts", "close", "price_change")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change split into gain and loss."""
    return I.gain_loss(_closes(spark, root)).select("symbol", "seq", "price_change", "gain", "loss")


def avg_gain_loss(spark: SparkSession, root: str, n: int = I.RSI_PERIOD) -> DataFrame:
    """Trailing mean gain and loss over n+1 ticks."""
    return I.avg_gain_loss(_closes(spark, root), n).select("symbol", "seq", "avg_gain", "avg_loss")


def rsi(spark: SparkSession, root: str, n: int = I.RSI_PERIOD) -> DataFrame:
    """Relative Strength Index of every valid tick."""
    return I.rsi(_closes(spark, root), n).select("symbol", "seq", "ts", "close", "rsi")


def moving_avg(spark: SparkSession, root: str, n: int = I.BANDS_PERIOD) -> DataFrame:
    """Trailing mean of close over n+1 ticks."""
    return I.moving_avg(_closes(spark, root), n).select("symbol", "seq", "moving_avg")


def moving_stddev(spark: SparkSession, root: str, n: int = I.BANDS_PERIOD) -> DataFrame:
    """Trailing sample standard deviation of close over n+1 ticks."""
    return I.moving_stddev(_closes(spark, root), n).select("symbol", "seq", "stddev")


def bollinger(spark: SparkSession, root: str, n: int = I.BANDS_PERIOD,
              k: float = I.BANDS_WIDTH) -> DataFrame:
    """Bollinger Bands of every valid tick."""
    return (I.bollinger(_closes(spark, root), n, k)
            .select("symbol", "seq", "ts", "close", "bb_mid", "bb_high", "bb_low"))


def ema(spark: SparkSession, root: str, n: int = I.MACD_SHORT) -> DataFrame:
    """EMA(n) of close; ticks with an unusable close get NULL."""
    return I.ema(_closes(spark, root), n).select("symbol", "seq", "close", "ema")


def macd_line(spark: SparkSession, root: str) -> DataFrame:
    """EMA(12), EMA(26) and their difference."""
    return I.macd_line(_closes(spark, root)).select("symbol", "seq", "ema_short", "ema_long", "macd")


def macd_signal(spark: SparkSession, root: str, n: int = I.MACD_SIGNAL) -> DataFrame:
    """MACD line and its plain-mean signal over n+1 ticks."""
    return I.macd(_closes(spark, root), signal=n).select("symbol", "seq", "macd", "macd_signal")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram."""
    return (I.macd(_closes(spark, root))
            .select("symbol", "seq", "ts", "close", "macd", "macd_signal", "macd_hist"))


INDICATOR_COLUMNS = ("symbol", "seq", "ts", "price", "open", "high", "low", "close", "volume", "rsi",
                     "bb_high", "bb_low", "bb_mid", "ema_short", "ema_long", "macd", "macd_signal",
                     "macd_hist")


def indicators(spark: SparkSession, root: str) -> DataFrame:
    """RSI, Bollinger Bands and MACD on every valid stored tick."""
    return I.indicators(_history(spark, root)).select(*INDICATOR_COLUMNS)


def indicator_records(ind: DataFrame) -> DataFrame:
    """Published indicator fields: price from close and a readable UTC time."""
    return (ind.withColumn("price", F.col("close"))
               .withColumn("timestamp", utc_readable("ts"))
               .select(*INDICATOR_RECORD_COLUMNS))


def indicator_record(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen published indicator fields per tick, plus seq and ts."""
    return indicator_records(I.indicators(_history(spark, root)))


def rsi_zones(spark: SparkSession, root: str) -> DataFrame:
    """Overbought / oversold / neutral label per tick from its RSI."""
    return (I.rsi(_closes(spark, root))
            .select("symbol", "seq", "rsi", rsi_zone("rsi").alias("zone")))


def rsi_zone_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day, ticks per RSI zone (RSI over the whole history)."""
    z = rsi_zone("rsi")

    def n(label: str):
        return F.count(F.when(z == F.lit(label), F.lit(1))).alias(label)
    return (I.rsi(_closes(spark, root)).withColumn("day", utc_day("ts"))
            .groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("n_ticks"), n("overbought"), n("oversold"), n("neutral"),
                 F.count(F.when(z.isNull(), F.lit(1))).alias("no_rsi")))


def bollinger_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks whose close lies outside the bands, with the side of the breach."""
    side = (F.when(F.col("close") > F.col("bb_high"), F.lit("above"))
             .when(F.col("close") < F.col("bb_low"), F.lit("below")))
    return (I.bollinger(_closes(spark, root)).withColumn("side", side)
            .filter(F.col("side").isNotNull())
            .select("symbol", "seq", "ts", "close", "bb_low", "bb_high", "side"))


def macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Ticks where the MACD histogram changes sign."""
    return (I.macd_crossovers(_closes(spark, root))
            .select("symbol", "seq", "ts", "close", "macd", "macd_signal", "direction"))


def latest_indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest indicator values and its number of valid ticks."""
    cols = ("seq", "ts", "close", "rsi", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal", "macd_hist")
    return I.latest_indicators(_closes(spark, root)).select("symbol", *cols, "n_ticks")


def daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: realized volatility, the sample standard
    deviation of log returns between consecutive valid ticks (a return
    belongs to the day of its later tick, and returns cross midnight), with
    the number of returns and the day's net log return."""
    r = I.log_returns(_closes(spark, root)).filter(F.col("log_return").isNotNull())
    return (r.withColumn("day", utc_day("ts")).groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 F.stddev_samp("log_return").alias("volatility"),
                 F.sum("log_return").alias("net_log_return")))


# Silence on a symbol longer than this is reported as a feed gap.
DEFAULT_GAP_SECONDS = 3600.0


def tick_gap_report(spark: SparkSession, root: str, min_gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Stale-feed report: consecutive valid ticks of a symbol (event order)
    more than `min_gap_seconds` apart, with the gap's start, end and length."""
    prev = I.with_previous(_closes(spark, root), ("ts",))
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return (prev.withColumn("gap_seconds", gap)
            .filter(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))
            .select("symbol", "seq", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    "gap_seconds"))
