"""Candlesticks kept over a tick stream.

A tick counts unless its bar had ended at its watermark, the greatest ts of earlier
messages of its symbol less the allowed lateness.  That is decided message by message,
so micro-batches of any size give the same bars.  Each batch adds what it knows of a bar
as one row, readers merge the rows of a bar, and ticks that are too late go to a table of
their own.  The only state is each symbol's greatest ts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.core import is_finite
from tickwise.operators import ingest as G
from tickwise.operators.summary import event_order
from tickwise.operators.ticks import prior_max_ts
from tickwise.streaming.indicators import ARRIVAL, batch_path, read_state, state_path

BAR_SECONDS = 60
LATENESS_SECONDS = 600
SEEN_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("max_ts", T.TimestampType())])
BAR_COLUMNS = ("symbol", "bar_start", "open", "high", "low", "close", "volume", "n_ticks")


def _judged(ticks: DataFrame, seen: DataFrame, bar_seconds: int, lateness: int) -> DataFrame:
    """Valid ticks with bar_start and too_late, given each symbol's greatest ts so far."""
    width = F.lit(bar_seconds * 1_000_000)
    start = F.floor(F.unix_micros("ts") / width) * width
    watermark = F.unix_micros(F.greatest("prior_max_ts", "max_ts")) - F.lit(lateness * 1_000_000)
    return (prior_max_ts(ticks, ("symbol",), ARRIVAL).join(seen, "symbol", "left")
            .withColumn("bar_start", F.timestamp_micros(start))
            .withColumn("too_late", F.coalesce(start + width <= watermark, F.lit(False))))


def _partial_bars(ticks: DataFrame) -> DataFrame:
    order = event_order()
    with_volume = F.when(is_finite("volume"), order)
    return ticks.groupBy("symbol", "bar_start").agg(
        F.min_by("close", order).alias("open"), F.max("close").alias("high"), F.min("close").alias("low"),
        F.max_by("close", order).alias("close"), F.max_by("volume", with_volume).alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"), F.min(order).alias("first"), F.max(order).alias("last"),
        F.max(with_volume).alias("volume_at"))


def ohlc_stream(messages: DataFrame, bars: str, late: str, state: str, checkpoint: str, bar_seconds: int = BAR_SECONDS,
                lateness: int = LATENESS_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Keep the bars of every symbol in the table `bars` (see ``read_bars``) and ticks
    that came too late in `late`.  A replayed micro-batch replaces its own rows."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ticks = G.tick_cast(batch).filter(F.col("is_valid")).drop("is_valid").persist()
        seen = read_state(batch.sparkSession, state, batch_id, SEEN_SCHEMA)
        judged = _judged(ticks, seen, bar_seconds, lateness).persist()
        try:
            _partial_bars(judged.filter(~F.col("too_late"))).write.mode("overwrite").parquet(batch_path(bars, batch_id))
            judged.filter("too_late").select(*ticks.columns).write.mode("overwrite").parquet(batch_path(late, batch_id))
            newest = ticks.select("symbol", F.col("ts").alias("max_ts")).unionByName(seen)
            newest.groupBy("symbol").agg(F.max("max_ts").alias("max_ts")).write.mode("overwrite").parquet(state_path(state, batch_id))
        finally:
            judged.unpersist()
            ticks.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_bars(spark: SparkSession, bars: str) -> DataFrame:
    """One row per symbol and bar, those still growing included: open and close by (ts,
    seq), high, low, the latest finite volume and the number of messages."""
    return spark.read.parquet(bars).groupBy("symbol", "bar_start").agg(
        F.min_by("open", "first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"), F.max_by("volume", "volume_at").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"))
