"""Queries and jobs that judge signals, forecasts and posted records by stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.core import is_finite, text_to_double
from tickwise.operators import backtest as B
from tickwise.operators import dashboard as D
from tickwise.operators import indicators as I
from tickwise.operators import ingest as G
from tickwise.operators.audit import compare_records
from tickwise.operators.correlation import hourly_returns, return_correlation
from tickwise.operators.forecast import forecast
from tickwise.operators.refit import refit_models
from tickwise.plans.forecasts import FORECAST_INPUT, TICK_COLUMNS, distinct_history
from tickwise.session import fresh_dir
from tickwise.sources import tables

CLOSES = ("symbol", "seq", "ts", "close")
# Ticks evaluated together when only some ticks of a series are asked for.
AUDIT_BLOCK_ROWS = 2_000


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return tables.tick_history(spark, root).select(*CLOSES)


def crossover_backtest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every position of a trader who follows the MACD crossovers, with its return."""
    out = out or fresh_dir(spark, "crossover_backtest")
    B.crossover_positions(I.macd_crossovers(_closes(spark, root))).write.mode("overwrite").parquet(f"{out}/positions")
    return spark.read.parquet(f"{out}/positions")


def symbol_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols."""
    return return_correlation(hourly_returns(_closes(spark, root)))


def model_refit_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit one linear model per symbol to its history, so that three closes predict the
    next; also written in the form of the model registry."""
    out = out or fresh_dir(spark, "model_refit")
    refit_models(_closes(spark, root)).write.mode("overwrite").parquet(f"{out}/fits")
    fits = spark.read.parquet(f"{out}/fits")
    registry = fits.select(F.xxhash64("symbol").alias("model_id"), "symbol", "weights", "bias", F.current_timestamp().alias("created_at"))
    registry.write.mode("overwrite").parquet(f"{out}/models")
    return fits


def forecast_skill_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, how much better forecasts predict the next close than no change does."""
    scored = forecast(distinct_history(spark, root, FORECAST_INPUT), tables.models(spark, root))
    return B.forecast_skill(scored.select(*CLOSES, "predicted_price"))


def next_price_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The next close forecast at every tick from the last three, beside the close that came."""
    out = out or fresh_dir(spark, "next_price_forecast")
    made = B.next_close_forecasts(_closes(spark, root), tables.models(spark, root), tables.lstm_networks(spark, root))
    made.write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def published_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each field of each posted record against the value recomputed from its stored tick."""
    posts = D.results_scan(tables.posted_results(spark, root), ("seq",))
    history, named = tables.tick_history(spark, root), posts.select("seq").distinct()
    indicators = I.indicators_at(history, named, AUDIT_BLOCK_ROWS).withColumn("price", F.col("close"))
    forecasts = forecast(history.select(*TICK_COLUMNS).join(named, "seq", "left_semi").distinct(), tables.models(spark, root))
    return compare_records(posts, {"indicator": indicators, "forecast": forecasts})


def feed_reconciliation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each accepted quote beside the latest tick stored for its symbol at that moment;
    quotes without a symbol or a price are set aside in a table."""
    out = out or fresh_dir(spark, "feed_reconciliation")
    accepted, _ = G.response_filter(tables.quote_responses(spark, root))
    quotes = G.quote_normalize(accepted).withColumn("quote_price", text_to_double("price"))
    usable = F.col("symbol").isNotNull() & is_finite("quote_price")
    quotes.filter(~usable).drop("quote_price").write.mode("overwrite").parquet(f"{out}/unusable")
    found = B.latest_ticks_at(quotes.filter(usable).select("response_id", "symbol", "fetched_at", "quote_price"), _closes(spark, root))
    age = (F.unix_micros("fetched_at") - F.unix_micros("ts")) / F.lit(1e6)
    diff = F.try_divide(F.lit(100.0) * (F.col("close") - F.col("quote_price")), F.col("quote_price"))
    return found.withColumn("age_seconds", age).withColumn("diff_pct", diff)
