"""Batch jobs that write tables: backfills by day, topic landing, the quote
publisher and the dashboard refresh.  Each writes under a folder it is given
(default: a new folder of the session's work folder) and returns the main
table read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.core import is_finite, utc_day, utc_readable
from tickwise.operators import dashboard as D
from tickwise.operators import indicators as I
from tickwise.operators import ingest as G
from tickwise.plans import forecasts, ticks
from tickwise.plans.records import DEFAULT_SYMBOL
from tickwise.plans.streams import indicator_stream_job
from tickwise.operators.series import sorted_positions
from tickwise.session import fresh_dir, is_written
from tickwise.sources import tables
from tickwise.sources.delivery import deliver_rows, recorded_endpoint
from tickwise.sources.quotes import Transport, fetch_quotes, recorded_rounds
from tickwise.sources.topic import publish_to_files, publish_to_kafka
from tickwise.streaming import indicators as SI
from tickwise.streaming.jobs import append_to, landed_ticks, scored_messages

LANDED_COLUMNS = ("partition", "seq", "symbol", "ts", "price", "open", "high", "low", "close", "volume",
                  "day")


def write_by_day(df: DataFrame, path: str) -> None:
    """Overwrite the table at `path`, one folder per UTC day.  The rebalance
    hint clusters rows by day and lets adaptive execution split a busy day
    over several tasks and merge small ones, so files come out near the
    advisory partition size without a separate sampling pass."""
    df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def indicator_backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute indicator records over the whole stored history and write
    them by day; invalid rows are set aside in their own table.  A re-run
    overwrites both."""
    out = out or fresh_dir(spark, "indicator_backfill")
    history = tables.tick_history(spark, root)
    records = ticks.indicator_records(I.indicators(history)).withColumn("day", utc_day("ts"))
    write_by_day(records, f"{out}/records")
    usable = F.col("symbol").isNotNull() & F.col("ts").isNotNull() & is_finite("close")
    history.filter(~usable).distinct().write.mode("overwrite").parquet(f"{out}/invalid")
    return spark.read.parquet(f"{out}/records").select(*ticks.INDICATOR_RECORD_COLUMNS, "day")


def forecast_backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the whole stored history with the registry and write forecast
    records by day (a NULL day for ticks without a time); overwritten on re-run."""
    out = out or fresh_dir(spark, "forecast_backfill")
    scored = forecasts.scored_ticks(spark, root, forecasts.TICK_COLUMNS)
    records = (scored.withColumn("timestamp", utc_readable("ts"))
               .select(*forecasts.FORECAST_RECORD_COLUMNS, "model_id")
               .withColumn("day", utc_day("ts")))
    write_by_day(records, f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(*forecasts.FORECAST_RECORD_COLUMNS, "model_id", "day")


def tick_landing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the stored topic as canonical ticks: decode, type, drop producer
    retries, quarantine invalid messages, write ticks by day."""
    out = out or fresh_dir(spark, "tick_landing")
    messages = tables.tick_messages(spark, root)
    write_by_day(landed_ticks(messages), f"{out}/ticks")
    G.quarantine(messages).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ticks").select(*LANDED_COLUMNS)


def publish_quotes(responses: DataFrame, out: str, kafka_servers: str | None = None,
                   topic: str = G.DEFAULT_TOPIC, headers: tuple[str, ...] = ()) -> DataFrame:
    """Accepted responses become JSON wire ticks keyed by symbol and are
    published as topic files, and to Kafka when servers are given; rejected
    responses are kept in a rejects table.  A poll with no accepted response
    publishes nothing.  The columns `headers` stay beside each message in the files."""
    accepted, rejected = G.response_filter(responses)
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    messages = G.topic_messages(G.quote_normalize(accepted, headers), topic)
    if kafka_servers:
        publish_to_kafka(messages, kafka_servers)
    publish_to_files(messages.withColumn("value", F.col("value_text")), f"{out}/topic", headers)
    return (responses.sparkSession.read.parquet(f"{out}/topic")
            .select("response_id", "symbol", "key", F.col("value").cast("string").alias("value"), *headers))


def quote_publish_job(spark: SparkSession, root: str, out: str | None = None,
                      kafka_servers: str | None = None, topic: str = G.DEFAULT_TOPIC) -> DataFrame:
    """Producer job over stored quote responses."""
    return publish_quotes(tables.quote_responses(spark, root), out or fresh_dir(spark, "quote_publish"),
                          kafka_servers, topic)


def poll_quotes(symbols: DataFrame, make_transport: Callable[[], Transport], poll_id: int, out: str,
                   kafka_servers: str | None = None, topic: str = G.DEFAULT_TOPIC) -> DataFrame:
    """Fetch one quote per symbol and publish what was accepted.  The responses
    are stored before they are used, so every symbol is asked once per poll."""
    fetch_quotes(symbols, make_transport, poll_id).write.mode("overwrite").parquet(f"{out}/responses")
    return publish_quotes(symbols.sparkSession.read.parquet(f"{out}/responses"), out, kafka_servers, topic)


POLLED_COLUMNS = ("response_id", "round", "requested_symbol", "symbol", "ts", "price", "open", "high", "low", "close", "volume")


def quote_fetch(spark: SparkSession, root: str) -> DataFrame:
    """One quote per listed symbol: the first answer that the stored responses hold for it.
    Symbols without any get no row."""
    first = recorded_rounds(tables.symbols(spark, root), tables.quote_responses(spark, root)).filter("round = 1")
    return first.select("response_id", "symbol", "status", "body", "fetched_at")


def quote_poll_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Producer job over stored answers: poll every listed symbol round after round,
    publish what was accepted and keep the rejects.  Returns the published ticks."""
    answers = recorded_rounds(tables.symbols(spark, root), tables.quote_responses(spark, root))
    sent = publish_quotes(answers.withColumn("requested_symbol", F.col("symbol")), out or fresh_dir(spark, "quote_poll"),
                          headers=("round", "requested_symbol"))
    wire = sent.select("response_id", "round", "requested_symbol", G.decode_value("value").alias("tick"))
    return G.cast_wire(wire.select("*", "tick.*")).select(*POLLED_COLUMNS)


LIVE_COLUMNS = ("response_id", "symbol", "ts", "price", "close", "rsi", "bb_high", "bb_low", "bb_mid", "macd",
                "macd_signal", "macd_hist", "predicted_price")
LIVE_MESSAGE = "key binary, value string, response_id long, offset long"


def live_feed_job(spark: SparkSession, root: str, out: str | None = None, parts: int = 2) -> DataFrame:
    """The whole live path over stored answers: poll, publish, consume the same topic, and
    keep indicators and forecast of every valid message in a results table.

    Producer and consumer take turns, `parts` times in all.  A job that is started again
    with the same `out` publishes only what is missing, and its consumer goes on from its
    checkpoints; invalid messages are set aside with a reason."""
    out = out or fresh_dir(spark, "live_feed")
    answers = recorded_rounds(tables.symbols(spark, root), tables.quote_responses(spark, root))
    # The topic's order is that of the answers, so no tick comes late.
    sent, n = sorted_positions(answers, [], ["fetched_at", "response_id"])
    sent, models = sent.withColumnRenamed("pos", "offset"), tables.models(spark, root)
    for part in range(parts):
        if not is_written(spark, f"{out}/published/{part}/topic"):
            due = F.col("offset").between(n * part // parts + 1, n * (part + 1) // parts)
            publish_quotes(sent.filter(due), f"{out}/published/{part}", headers=("offset",))
        topic = spark.readStream.schema(LIVE_MESSAGE).parquet(f"{out}/published/*/topic").withColumn("partition", F.lit(0))
        for query in (
                SI.indicator_stream(topic, SI.to_table(f"{out}/results", lambda rows: rows.select(*LIVE_COLUMNS)), f"{out}/tail",
                                    f"{out}/checkpoints/results", carry=("response_id", "price", "predicted_price"),
                                    typed=scored_messages(models, ("response_id",))),
                append_to(G.quarantine(topic), f"{out}/quarantine", f"{out}/checkpoints/quarantine")):
            query.awaitTermination()
    return spark.read.parquet(f"{out}/results").select(*LIVE_COLUMNS)


def http_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post the indicator record of every valid topic message, against recorded answers of
    the endpoint; a row per message with its tries and what became of it."""
    out = out or fresh_dir(spark, "http_sink")
    records = indicator_stream_job(spark, root, f"{out}/records").withColumnRenamed("seq", "offset")
    endpoint = recorded_endpoint(tables.endpoint_replies(spark, root), ("partition", "offset"))
    return deliver_rows(records, ("partition", "offset"), endpoint, f"{out}/ledger")


def dashboard_refresh_job(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                          out: str | None = None) -> DataFrame:
    """Dashboard refresh: posted records selected by symbol with fallback;
    writes the chart series and price envelope of the selection and returns
    the summary cards."""
    out = out or fresh_dir(spark, "dashboard_refresh")
    chosen = D.symbol_select(D.results_scan(tables.published_records(spark, root)), symbol)
    D.chart_series(chosen).write.mode("overwrite").parquet(f"{out}/chart_series")
    D.price_envelope(chosen).write.mode("overwrite").parquet(f"{out}/price_envelope")
    return D.dashboard_summary(chosen).select(
        "symbol", "price_change_pct", "direction", "lowest_price", "highest_price", "volume", "n_records")
