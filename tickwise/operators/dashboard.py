"""What the dashboard shows: posted records read back, one symbol selected
with the whole-table fallback, chart series in long format, the price
envelope of the forecast chart and the combined indicator/forecast frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.core import is_finite, text_to_double
from tickwise.functions.features import prediction_error
from tickwise.operators.summary import market_summary

# Numeric fields a posted record may carry (as numbers or number text).
RECORD_NUMBERS = ("price", "open", "high", "low", "close", "volume", "rsi", "bb_high", "bb_low",
                  "bb_mid", "macd", "macd_signal", "macd_hist", "predicted_price")
# Fixed lines on the RSI chart.
RSI_LINES = {"overbought": 70.0, "oversold": 30.0}
# Absolute padding of the forecast chart's price axis, in price units.
ENVELOPE_PAD = 10.0

_PAYLOAD = T.MapType(T.StringType(), T.StringType())


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC; NULL when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def results_scan(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from posted JSON records, with the columns named in `keep`.  Payloads that are not JSON objects
    are skipped.  kind is 'forecast' when the object has a predicted_price key
    (even a null one).  Numbers may be JSON numbers or number text; missing,
    non-numeric or non-finite values become NULL."""
    m = F.from_json(F.col("payload"), _PAYLOAD)
    parsed = records.withColumn("_m", m).filter(F.col("_m").isNotNull())
    cols = [
        "record_id", "received_at", *keep,
        F.when(F.map_contains_key("_m", "predicted_price"), F.lit("forecast"))
         .otherwise(F.lit("indicator")).alias("kind"),
        F.col("_m")["symbol"].alias("symbol"),
        F.col("_m")["timestamp"].alias("timestamp"),
        parse_timestamp(F.col("_m")["timestamp"]).alias("ts"),
    ]
    for name in RECORD_NUMBERS:
        v = text_to_double(F.col("_m")[name])
        cols.append(F.when(is_finite(v), v).alias(name))
    return parsed.select(*cols)


def symbol_select(records: DataFrame, symbol: str, fallback: bool = True) -> DataFrame:
    """Records of `symbol` (exact match).  When no record has it, every record
    with `fallback`, none without.  Presence is decided over the whole table
    by an uncorrelated scalar subquery that runs once."""
    match = F.col("symbol") == F.lit(symbol)
    if not fallback:
        return records.filter(match)
    present = records.filter(match).select(F.count(F.lit(1))).scalar()
    return records.filter(F.when(present > 0, F.coalesce(match, F.lit(False))).otherwise(F.lit(True)))


def _series(chart: str, series: str, value: Column) -> Column:
    return F.struct(F.lit(chart).alias("chart"), F.lit(series).alias("series"),
                    value.cast("double").alias("value"))


def chart_series(scanned: DataFrame) -> DataFrame:
    """One row per (record, chart, series) with a non-NULL value.  Forecast
    records feed the price and accuracy charts; indicator records the RSI,
    MACD and Bollinger charts."""
    forecast = F.array(
        _series("price", "price", F.col("price")),
        _series("price", "predicted_price", F.col("predicted_price")),
        _series("accuracy", "error_pct", prediction_error("price", "predicted_price")),
    )
    indicator = F.array(
        _series("rsi", "rsi", F.col("rsi")),
        _series("rsi", "overbought", F.lit(RSI_LINES["overbought"])),
        _series("rsi", "oversold", F.lit(RSI_LINES["oversold"])),
        _series("macd", "macd", F.col("macd")),
        _series("macd", "macd_signal", F.col("macd_signal")),
        _series("macd", "macd_hist", F.col("macd_hist")),
        _series("bollinger", "bb_high", F.col("bb_high")),
        _series("bollinger", "bb_low", F.col("bb_low")),
        _series("bollinger", "price", F.col("price")),
    )
    points = F.when(F.col("kind") == "forecast", forecast).otherwise(indicator)
    return (scanned.select("record_id", "symbol", "ts", F.inline(points))
            .filter(F.col("value").isNotNull()))


def price_envelope(df: DataFrame, by: str = "symbol", price: str = "price",
                   predicted: str = "predicted_price", pad: float = ENVELOPE_PAD) -> DataFrame:
    """Joint range of actual and predicted prices, padded by `pad` each way.
    A side without values is left out; groups with no value are dropped."""
    p = F.when(is_finite(price), F.col(price))
    q = F.when(is_finite(predicted), F.col(predicted))
    out = df.groupBy(by).agg(F.min(p).alias("_pmin"), F.max(p).alias("_pmax"),
                             F.min(q).alias("_qmin"), F.max(q).alias("_qmax"))
    return (out.select(by,
                       (F.least("_pmin", "_qmin") - F.lit(pad)).alias("env_low"),
                       (F.greatest("_pmax", "_qmax") + F.lit(pad)).alias("env_high"))
               .filter(F.col("env_low").isNotNull()))


def dashboard_summary(scanned: DataFrame) -> DataFrame:
    """Summary cards from posted records of both kinds with a finite price and
    a readable time; first and last by (ts, record_id)."""
    rows = scanned.filter(F.col("ts").isNotNull())
    out = market_summary(rows, ("symbol",), count_key="record_id")
    return out.withColumnRenamed("n_ticks", "n_records")
