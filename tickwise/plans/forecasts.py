"""Queries that score stored ticks with the model registry, and the
summary cards the dashboard derives from stored ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.core import utc_readable
from tickwise.functions.features import SEQUENCE_FIELDS
from tickwise.functions.features import feature_sequence as sequence_of
from tickwise.functions.features import prediction_error as error_pct
from tickwise.operators import dashboard as D
from tickwise.operators import forecast as FC
from tickwise.operators import indicators as I
from tickwise.operators import summary as SU
from tickwise.operators.recurrent import lstm_forecast
from tickwise.operators.ticks import distinct_ticks
from tickwise.session import fresh_dir
from tickwise.sources import tables

TICK_COLUMNS = ("symbol", "seq", "ts", "price", "open", "high", "low", "close", "volume")
FORECAST_RECORD_COLUMNS = ("symbol", "price", "volume", "open", "high", "low", "close", "timestamp",
                           "predicted_price", "seq", "ts")


# What a forecast reads of a tick, and what names the tick.
FORECAST_INPUT = ("symbol", "seq", "ts", "low", "close", "price")


def distinct_history(spark: SparkSession, root: str, columns: Sequence[str] = TICK_COLUMNS) -> DataFrame:
    """Stored ticks, one row per seq.  Copies are removed by comparing rows, so
    only the named `columns`, which must include seq, are read and shuffled."""
    return distinct_ticks(tables.tick_history(spark, root).select(*columns))


def _models(spark: SparkSession, root: str) -> DataFrame:
    return tables.models(spark, root)


def supported_symbols_split(spark: SparkSession, root: str,
                            columns: Sequence[str] = TICK_COLUMNS) -> tuple[DataFrame, DataFrame]:
    return FC.supported_symbols(distinct_history(spark, root, columns), _models(spark, root))


def supported_symbols(spark: SparkSession, root: str, dropped_path: str | None = None) -> DataFrame:
    """Ticks whose symbol has a model.  The dropped ticks of unsupported
    symbols are written as Parquet to `dropped_path` (default: a new folder
    under the session's work folder)."""
    kept, dropped = supported_symbols_split(spark, root)
    dropped.write.mode("overwrite").parquet(dropped_path or fresh_dir(spark, "unsupported_ticks"))
    return kept.select(*TICK_COLUMNS)


def unsupported_symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with stored ticks but no model, with their distinct tick counts."""
    _, dropped = supported_symbols_split(spark, root, ("symbol", "seq"))
    return dropped.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_ticks"))


def model_route(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with its symbol's model."""
    return (FC.model_route(distinct_history(spark, root, ("symbol", "seq")), _models(spark, root))
            .select("symbol", "seq", "model_id", "weights", "bias"))


def feature_sequence(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each tick's model input: the last k of [open, high, low, close, price]."""
    ticks = distinct_history(spark, root, ("symbol", "seq", *SEQUENCE_FIELDS))
    return ticks.select("symbol", "seq", sequence_of(k).alias("features"))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each tick's [low, close, price] scaled by its own minimum and range."""
    ticks = distinct_history(spark, root, FORECAST_INPUT)
    return FC.with_scaling(ticks).select("symbol", "seq", "seq_min", "seq_range", "scaled")


def scored_ticks(spark: SparkSession, root: str, columns: Sequence[str] = FORECAST_INPUT) -> DataFrame:
    """Every distinct tick with a model, routed, scaled, scored and unscaled."""
    return FC.forecast(distinct_history(spark, root, columns), _models(spark, root))


def model_score(spark: SparkSession, root: str) -> DataFrame:
    """Model output per routed tick."""
    return scored_ticks(spark, root).select("symbol", "seq", "model_id", "model_output")


def minmax_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Model output mapped back to a price."""
    return scored_ticks(spark, root).select("symbol", "seq", "model_output", "predicted_price")


def forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price of every tick whose symbol has a model."""
    return scored_ticks(spark, root).select("symbol", "seq", "ts", "price", "predicted_price", "model_id")


def forecast_with_trained_lstm(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price of every tick whose symbol's model has a trained recurrent network."""
    scored = lstm_forecast(distinct_history(spark, root, FORECAST_INPUT), _models(spark, root), tables.lstm_networks(spark, root))
    return scored.select("symbol", "seq", "ts", "price", "predicted_price", "model_id")


def forecast_records(scored: DataFrame) -> DataFrame:
    return scored.withColumn("timestamp", utc_readable("ts")).select(*FORECAST_RECORD_COLUMNS)


def forecast_record(spark: SparkSession, root: str) -> DataFrame:
    """The nine published forecast fields per scored tick, plus seq and ts."""
    return forecast_records(scored_ticks(spark, root, TICK_COLUMNS))


def _errors(spark: SparkSession, root: str) -> DataFrame:
    return scored_ticks(spark, root).withColumn("error_pct", error_pct("price", "predicted_price"))


def prediction_error(spark: SparkSession, root: str) -> DataFrame:
    """Absolute percentage error of each forecast against the tick's own price."""
    return _errors(spark, root).select("symbol", "seq", "price", "predicted_price", "error_pct")


def forecast_accuracy_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: forecasts counted, mean and worst error, share within 1 %."""
    # Aggregates skip NULL errors themselves.  A filter here would be pushed
    # into the registry join as a condition and evaluate the forecast twice.
    e = F.col("error_pct")
    out = _errors(spark, root).groupBy("symbol").agg(
        F.count(e).alias("n_forecasts"),
        F.avg(e).alias("mean_error_pct"),
        F.max(e).alias("max_error_pct"),
        F.avg(F.when(e <= 1.0, F.lit(1.0)).when(e > 1.0, F.lit(0.0))).alias("within_1pct"),
    )
    return out.filter(F.col("n_forecasts") > 0)


# Rank accuracy of the error quantiles: 1/ACCURACY of the count, well inside 1 %.
QUANTILE_ACCURACY = 1000


def forecast_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of forecast error per symbol, from a
    mergeable quantile sketch (partial aggregation, no sort of a symbol)."""
    q = F.percentile_approx("error_pct", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_errors(spark, root).groupBy("symbol")
            .agg(F.count("error_pct").alias("n_forecasts"), q.alias("_q"))
            .filter(F.col("n_forecasts") > 0)
            .select("symbol", "n_forecasts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def price_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the joint range of actual and predicted prices, padded by 10."""
    return D.price_envelope(scored_ticks(spark, root))


def dashboard_frame(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid tick with its indicators and, where its symbol has a
    model, the forecast and its error.  The forecast is computed on the same
    row (it depends only on the row), so nothing is joined by seq."""
    ind = I.indicators(tables.tick_history(spark, root))
    reg = _models(spark, root).select("symbol", *FC.MODEL_COLUMNS)
    scored = FC.with_scaling(ind.join(reg, "symbol", "left"))
    out = FC.linear_output()
    scored = (scored.withColumn("model_output", F.when(F.col("model_id").isNotNull(), out))
                    .withColumn("predicted_price", F.col("seq_min") + F.col("seq_range") * F.col("model_output"))
                    .withColumn("error_pct", error_pct("price", "predicted_price")))
    return scored.select("symbol", "seq", "ts", "price", "close", "rsi", "bb_high", "bb_low", "bb_mid",
                         "macd", "macd_signal", "macd_hist", "predicted_price", "error_pct")


# --- summary cards over stored ticks ---

def price_change_pct(spark: SparkSession, root: str) -> DataFrame:
    """Signed percentage change from each symbol's first to its last price."""
    return (SU.price_change(tables.tick_history(spark, root))
            .select("symbol", "first_price", "last_price", "price_change_pct"))


def change_direction(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's price change labelled up or down."""
    return SU.price_change(tables.tick_history(spark, root)).select("symbol", "price_change_pct", "direction")


def price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest price per symbol."""
    return SU.price_extremes(tables.tick_history(spark, root))


def summary_volume(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot volume per symbol, never summed."""
    return SU.latest_volume(tables.tick_history(spark, root)).select("symbol", "volume", "as_of")


SUMMARY_COLUMNS = ("symbol", "price_change_pct", "direction", "lowest_price", "highest_price", "volume",
                   "n_ticks")


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary cards for every symbol."""
    return SU.market_summary(tables.tick_history(spark, root)).select(*SUMMARY_COLUMNS)


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary cards per symbol and UTC day."""
    return (SU.daily_market_summary(tables.tick_history(spark, root))
            .select("symbol", "day", *SUMMARY_COLUMNS[1:]))


def ohlc_bars(spark: SparkSession, root: str, interval_seconds: int = 60) -> DataFrame:
    """One-minute candlesticks per symbol from stored ticks."""
    return SU.ohlc_bars(tables.tick_history(spark, root), interval_seconds).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "n_ticks")
