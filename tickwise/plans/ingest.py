"""Queries over quote polls and the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.core import utc_readable_from_epoch
from tickwise.operators import ingest as G
from tickwise.session import fresh_dir
from tickwise.sources import tables
from tickwise.sources.topic import publish_to_files, publish_to_kafka

RESPONSE_COLUMNS = ("response_id", "poll_id", "symbol", "status", "body", "fetched_at")
WIRE_COLUMNS = ("response_id",) + schemas.WIRE_FIELDS


def response_filter(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Quote responses with status 200; the rest are written to a rejects
    table at `rejects_path` (default: a new folder under the work folder)."""
    accepted, rejected = G.response_filter(tables.quote_responses(spark, root))
    rejected.write.mode("overwrite").parquet(rejects_path or fresh_dir(spark, "rejected_responses"))
    return accepted.select(*RESPONSE_COLUMNS)


def _wire(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = G.response_filter(tables.quote_responses(spark, root))
    return G.quote_normalize(accepted)


def quote_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Wire tick per accepted quote response."""
    return _wire(spark, root).select(*WIRE_COLUMNS)


def ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Each response's fetch time as fractional epoch seconds."""
    return G.ingest_time(tables.quote_responses(spark, root)).select("response_id", "fetched_at", "timestamp")


def tick_encode(spark: SparkSession, root: str) -> DataFrame:
    """JSON text of each accepted response's wire tick."""
    w = _wire(spark, root)
    return w.select("response_id", G.tick_encode(w).alias("value"))


def kafka_publish(spark: SparkSession, root: str, topic: str = G.DEFAULT_TOPIC, out: str | None = None,
                  kafka_servers: str | None = None) -> DataFrame:
    """Topic messages for accepted quotes (symbol key, JSON value, topic),
    produced to Kafka when servers are given and written as topic files
    under `out` (default: a new work folder), each symbol in fetch order."""
    messages = G.topic_messages(_wire(spark, root), topic)
    if kafka_servers:
        publish_to_kafka(messages, kafka_servers)
    target = out or fresh_dir(spark, "topic")
    publish_to_files(messages, target)
    return spark.read.parquet(target).select("response_id", "key", "value", "topic")


def response_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per requested symbol, successes and failure classes of the polls."""
    return G.response_reject_report(tables.quote_responses(spark, root))


def kafka_scan(spark: SparkSession, root: str, starting: dict[int, int] | None = None,
               ending: dict[int, int] | None = None) -> DataFrame:
    """The stored tick topic between optional per-partition offsets."""
    return G.replay(tables.tick_messages(spark, root), starting, ending)


def tick_decode(spark: SparkSession, root: str) -> DataFrame:
    """Wire-tick columns of every topic message, with the offset as seq."""
    return G.tick_decode(tables.tick_messages(spark, root))


def tick_cast(spark: SparkSession, root: str) -> DataFrame:
    """Canonical typed tick of every topic message, with is_valid."""
    return G.tick_cast(tables.tick_messages(spark, root))


def readable_time(spark: SparkSession, root: str) -> DataFrame:
    """Each message's epoch timestamp as a UTC 'yyyy-MM-dd HH:mm:ss' string."""
    return (G.tick_decode(tables.tick_messages(spark, root))
            .select("partition", "seq", "timestamp",
                    utc_readable_from_epoch("timestamp").alias("readable")))


def rejected_tick_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Messages that cannot become valid ticks, with the first reason; also
    written to their own table at `path` (default: a new work folder)."""
    q = G.quarantine(tables.tick_messages(spark, root))
    target = path or fresh_dir(spark, "quarantine")
    q.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Rank accuracy of the latency percentiles: 1/ACCURACY of the count.
LATENCY_ACCURACY = 1000


def feed_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how long valid ticks took from their event time to the
    broker's append time, in seconds: count, mean, approximate median and
    95th percentile (mergeable sketch) and the worst delay."""
    messages = tables.tick_messages(spark, root).withColumnRenamed("timestamp", "appended_at")
    typed = G.cast_wire(G.tick_decode(messages, keep=("appended_at",))).filter(F.col("is_valid"))
    lat = typed.withColumn("latency", (F.unix_micros("appended_at") - F.unix_micros("ts")) / F.lit(1e6))
    q = F.percentile_approx("latency", [0.5, 0.95], LATENCY_ACCURACY)
    return (lat.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.avg("latency").alias("mean_seconds"), q.alias("_q"),
                 F.max("latency").alias("max_seconds"))
            .select("symbol", "n_ticks", "mean_seconds", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p95_seconds"), "max_seconds"))
