"""Streaming jobs over the tick topic.  Each returns the started
StreamingQuery objects; every sink has its own checkpoint, so a stopped job
restarts where it left off without losing or repeating messages (the file
sink commits each micro-batch exactly once)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.core import utc_day, utc_readable
from tickwise.operators import forecast as FC
from tickwise.operators import ingest as G
from tickwise.operators import summary as SU
from tickwise.sources.http import Poster, http_stream_sink
from tickwise.streaming import indicators as SI
from tickwise.streaming.indicators import BATCH_ID, INDICATOR_FIELDS, Periods

INDICATOR_RECORD_COLUMNS = ("symbol", "price", "open", "high", "low", "close", "volume", "timestamp",
                            "rsi", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal", "macd_hist",
                            "partition", "seq", "ts", "late")
FORECAST_RECORD_COLUMNS = ("symbol", "price", "volume", "open", "high", "low", "close", "timestamp",
                           "predicted_price", "partition", "seq", "ts", "model_id")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_to(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              partition_by: tuple[str, ...] = (), name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(path)


def typed_ticks(messages: DataFrame) -> DataFrame:
    """Decode and type a message stream (or batch) with the wire schema."""
    return G.tick_cast(messages)


# --- jobs ---

def stream_sink(messages: DataFrame, table: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append every typed tick (valid or not) to `table`."""
    return append_to(typed_ticks(messages), table, checkpoint, trigger)


def message_digest() -> Column:
    """Names a message's key and value; a NULL key differs from an empty one."""
    return F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256)


def landed_ticks(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid first deliveries of stored messages as canonical ticks with their
    UTC day, the lowest offset of each retried message (plus `message`, its
    digest, if named in `keep`)."""
    firsts = G.first_deliveries(messages).withColumn("message", message_digest())
    ticks = G.cast_wire(G.tick_decode(firsts, keep)).select(*G.TICK_CAST_COLUMNS, *keep)
    return ticks.filter(F.col("is_valid")).withColumn("day", utc_day("ts")).drop("is_valid")


def land_each_batch(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that lands each message once.

    A retry repeats its original's value, so its event time and its day.  Each
    micro-batch therefore drops copies among its own messages and those that
    earlier batches landed on the same days, however long ago.  It writes
    ``day=<day>/batch_id=<id>``, so a replayed batch replaces its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ticks = landed_ticks(batch, keep=("message",)).persist()
        try:
            fresh = ticks
            if batch_id > 0:
                days = [r.day for r in ticks.select("day").distinct().collect()]
                schema = T.StructType([*ticks.schema.fields, T.StructField(BATCH_ID, T.LongType())])
                earlier = (batch.sparkSession.read.schema(schema).parquet(table)
                           .filter(F.col("day").isin(days) & (F.col(BATCH_ID) < batch_id)))
                fresh = ticks.join(earlier.select("day", "partition", "message"),
                                   ["day", "partition", "message"], "left_anti")
            (fresh.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
                  .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("day", BATCH_ID).parquet(table))
        finally:
            ticks.unpersist()
    return write


def tick_landing(messages: DataFrame, ticks_table: str, quarantine_table: str, checkpoint_root: str,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Land the topic as canonical ticks partitioned by day, with invalid
    messages quarantined with a reason, each sink with its own checkpoint."""
    ticks = (messages.writeStream.option("checkpointLocation", f"{checkpoint_root}/ticks")
             .foreachBatch(land_each_batch(ticks_table)))
    return [
        _trigger(ticks, trigger).start(),
        append_to(G.quarantine(messages), quarantine_table, f"{checkpoint_root}/quarantine", trigger),
    ]


SNAPSHOT_FIELDS = ("price", "open", "high", "low", "volume")


def indicator_records(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("price", F.col("close"))
                .withColumn("timestamp", utc_readable("ts"))
                .select(*INDICATOR_RECORD_COLUMNS))


def indicator_stream(messages: DataFrame, results_table: str, quarantine_table: str,
                     checkpoint_root: str, periods: Periods = Periods(),
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Consumer job: indicator records of every micro-batch in the results table;
    undecodable or invalid messages in the quarantine table."""
    return [
        SI.indicator_stream(messages, SI.to_table(results_table, indicator_records), f"{checkpoint_root}/tail",
                            f"{checkpoint_root}/records", periods, trigger, carry=SNAPSHOT_FIELDS),
        append_to(G.quarantine(messages), quarantine_table, f"{checkpoint_root}/quarantine", trigger),
    ]


def post_records(spark: SparkSession, records: str, make_poster: Callable[[], Poster], checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Post every row that another job appends to the table `records`, each as
    a JSON object.  The checkpoint remembers what was posted before a restart."""
    rows = spark.readStream.schema(spark.read.parquet(records).schema).parquet(records)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(http_stream_sink(make_poster)))
    return _trigger(writer, trigger).start()


def forecast_rows(messages: DataFrame, models: DataFrame) -> DataFrame:
    """Stateless scoring of every message with symbol and ts whose symbol has
    a model (a stream-static join with the registry)."""
    ticks = typed_ticks(messages).filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    return FC.forecast(ticks, models)


def forecast_stream(messages: DataFrame, models: DataFrame, results_table: str,
                    unsupported_table: str, checkpoint_root: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Forecast job: forecast records for symbols with a model, and the
    messages of unsupported symbols listed in their own table."""
    records = (forecast_rows(messages, models).withColumn("timestamp", utc_readable("ts"))
               .select(*FORECAST_RECORD_COLUMNS))
    ticks = typed_ticks(messages).filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    unsupported = ticks.join(models.select("symbol"), "symbol", "left_anti")
    return [
        append_to(records, results_table, f"{checkpoint_root}/records", trigger),
        append_to(unsupported.select("partition", "seq", "symbol", "ts"), unsupported_table,
                  f"{checkpoint_root}/unsupported", trigger),
    ]


def overwrite_each_trigger(df: DataFrame, table: str, checkpoint: str, mode: str = "complete",
                           trigger: dict | None = None) -> StreamingQuery:
    """Rewrite `table` with the full result at every trigger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger).start()


def summary_stream(messages: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Summary cards per symbol, kept in state and rewritten each trigger.
    Retries count as ticks; late ticks count at their event time."""
    ticks = SU.priced_ticks(typed_ticks(messages))
    cards = (ticks.groupBy("symbol")
             .agg(*SU.summary_aggs(), F.count(F.lit(1)).alias("n_ticks"))
             .withColumn("price_change_pct", SU.change_pct(F.col("first_price"), F.col("last_price")))
             .withColumn("direction", F.when(F.col("price_change_pct") < 0, "down")
                                       .when(F.col("price_change_pct") >= 0, "up")))
    return overwrite_each_trigger(cards, table, checkpoint, "complete", trigger)


UPSERT_COLUMNS = ("partition", "seq", "symbol", "ts", "close", "late") + tuple(
    c for c in INDICATOR_FIELDS if c not in ("ema_short", "ema_long")) + ("predicted_price",)


def scored_messages(models: DataFrame, keep: tuple[str, ...] = ()) -> Callable[[DataFrame], DataFrame]:
    """Typed messages with symbol and ts, each with the forecast of its symbol's model and
    the message columns named in `keep`."""
    def scored(messages: DataFrame) -> DataFrame:
        ticks = G.cast_wire(G.tick_decode(messages, keep)).filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        rows = FC.with_scaling(ticks.join(models.select("symbol", *FC.MODEL_COLUMNS), "symbol", "left"))
        output = F.when(F.col("model_id").isNotNull(), FC.linear_output())
        return rows.withColumn("predicted_price", F.col("seq_min") + F.col("seq_range") * output).select(
            *G.TICK_CAST_COLUMNS, *keep, "model_id", "predicted_price")
    return scored


def upsert_each_batch(table: str) -> SI.BatchWriter:
    """Upserts by (partition, seq) on Parquet: one row per message with indicators (for
    valid, non-late ticks) and forecast (where a model exists) side by side.

    Each micro-batch overwrites its own folder ``batch_id=<id>`` (split by
    day), so a replayed batch replaces what it wrote before instead of adding
    to it.  Readers keep, per key, the row of the latest batch
    (``read_upserted``)."""
    def write(rows: DataFrame, ticks: DataFrame, batch_id: int) -> None:
        absent = [F.lit(None).cast("double").alias(c) for c in INDICATOR_FIELDS]
        others = ticks.filter(~F.col("is_valid") & F.col("model_id").isNotNull()).select(
            "partition", "seq", "symbol", "ts", F.lit(None).cast("double").alias("close"), "predicted_price",
            F.lit(None).cast("boolean").alias("late"), *absent)
        (rows.unionByName(others).select(*UPSERT_COLUMNS).withColumn("day", utc_day("ts"))
             .write.mode("overwrite").partitionBy("day").parquet(SI.batch_path(table, batch_id)))
    return write


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of an upserted table: the latest version of each key."""
    rows = spark.read.parquet(table)
    latest = Window.partitionBy("partition", "seq").orderBy(F.col(BATCH_ID).desc())
    return (rows.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
                .select(*UPSERT_COLUMNS))


def compact_upserted(spark: SparkSession, table: str, out: str) -> None:
    """Rewrite the current rows of an upserted table as one batch folder
    under `out` (a new table), dropping superseded versions."""
    (read_upserted(spark, table).withColumn(BATCH_ID, F.lit(0).cast("long"))
     .withColumn("day", utc_day("ts")).hint("rebalance", "day")
     .write.mode("overwrite").partitionBy(BATCH_ID, "day").parquet(out))


def results_upsert(messages: DataFrame, models: DataFrame, table: str, checkpoint: str,
                   periods: Periods = Periods(), trigger: dict | None = None) -> StreamingQuery:
    """Merge indicator and forecast results per message into one table,
    upserted by (partition, seq)."""
    return SI.indicator_stream(messages, upsert_each_batch(table), f"{checkpoint}/tail", f"{checkpoint}/stream", periods, trigger,
                               carry=("predicted_price",), typed=scored_messages(models))
