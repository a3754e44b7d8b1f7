"""Writing the tick topic: Spark's Kafka sink, or topic files of the same
row shape when no broker is at hand."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_to_kafka(messages: DataFrame, servers: str) -> None:
    """Produce messages (key, value, topic) with Spark's Kafka sink (needs its
    connector), each symbol's messages in fetch order.  Order per key needs
    one writer per key, as the key's topic partition is itself one ordered log;
    messages without a key have no order and are spread over all writers."""
    writer = F.when(F.col("key").isNull(), F.xxhash64("response_id")).otherwise(F.xxhash64("key"))
    (messages.repartition(writer).sortWithinPartitions("key", "fetched_at", "response_id")
     .select("key", "value", "topic")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def publish_to_files(messages: DataFrame, path: str, headers: Sequence[str] = ()) -> None:
    """Write messages as files ordered by (key, fetch time): range
    partitioning gives each file a contiguous, sorted slice of that order, so
    reading the files in name order replays every symbol in fetch order, and
    a busy symbol is spread over several files instead of one task.  The columns
    `headers` are written beside each message."""
    (messages.repartitionByRange("key", "fetched_at", "response_id")
     .sortWithinPartitions("key", "fetched_at", "response_id")
     .select("key", "value", "topic", "response_id", "symbol", "fetched_at", *headers)
     .write.mode("overwrite").parquet(path))


def offsets_json(topic: str, offsets: dict[int, int] | None, default: str) -> str:
    """Kafka source offsets option: per-partition offsets, or -2/-1 (earliest/latest)."""
    if not offsets:
        return default
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_topic(spark: SparkSession, servers: str, topic: str, starting: dict[int, int] | None = None,
               ending: dict[int, int] | None = None) -> DataFrame:
    """Replay a Kafka topic as a batch between per-partition offsets (needs
    Spark's Kafka connector).  Kafka's ending offsets are exclusive, so the
    given inclusive ends are passed on plus one."""
    ends = {p: o + 1 for p, o in ending.items()} if ending else None
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", offsets_json(topic, starting, "earliest"))
            .option("endingOffsets", offsets_json(topic, ends, "latest"))
            .load())
