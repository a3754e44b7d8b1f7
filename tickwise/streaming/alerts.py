"""Trading alerts: raised on the tick where a condition begins to hold.

Every tick comes with the indicators of the tick before it, across micro-batches and
restarts, so an alert is neither lost nor raised twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.labels import rsi_zone
from tickwise.operators.indicators import crossover_direction
from tickwise.streaming.indicators import Periods, indicator_stream, to_table

BAND_TOLERANCE = 1e-9       # of the close: nearer to a band is on it
COMPARED = ("close", "rsi", "bb_high", "bb_low", "macd_hist")
ALERT_COLUMNS = ("partition", "seq", "alert", "symbol", "ts", "close")


def _conditions(prefix: str = "") -> dict[str, Column]:
    """What holds on a tick, or with `prefix` on the tick before it."""
    close, rsi, high, low = (F.col(prefix + c) for c in ("close", "rsi", "bb_high", "bb_low"))
    slack = F.lit(BAND_TOLERANCE) * F.abs(close)
    holds = {"overbought": rsi_zone(rsi) == "overbought", "oversold": rsi_zone(rsi) == "oversold",
             "above_band": close - high > slack, "below_band": low - close > slack}
    return {name: F.coalesce(c, F.lit(False)) for name, c in holds.items()}


def alerts_of(rows: DataFrame) -> DataFrame:
    """One row per alert from indicator rows with the previous values of COMPARED.  A
    symbol's first tick and late ticks raise none."""
    before = _conditions("prev_")
    begun = [F.when(now & ~before[name], F.lit(name)) for name, now in _conditions().items()]
    raised = F.array_compact(F.array(*begun, crossover_direction()))
    return (rows.filter(F.col("prev_close").isNotNull()).withColumn("alert", F.explode(raised))
                .select(*ALERT_COLUMNS))


def alert_stream(messages: DataFrame, alerts: str, state: str, checkpoint: str, periods: Periods = Periods(),
                 trigger: dict | None = None) -> StreamingQuery:
    """Append the alerts of every micro-batch to the table `alerts`."""
    return indicator_stream(messages, to_table(alerts, alerts_of), state, checkpoint, periods, trigger, previous=COMPARED)
