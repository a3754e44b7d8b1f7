"""Stored tables: one Parquet dataset per table under a common root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise import schemas

# Declared schema of each table the library reads; columns are selected and
# cast to these types so that downstream code never depends on inference.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tick_history": schemas.TICK,
    "tick_messages": schemas.KAFKA_MESSAGE,
    "quote_responses": schemas.QUOTE_RESPONSE,
    "models": schemas.MODEL,
    "published_records": schemas.PUBLISHED_RECORD,
    "lstm_networks": schemas.LSTM_NETWORK,
    "endpoint_replies": schemas.ENDPOINT_REPLY,
    "posted_results": schemas.POSTED_RESULT,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema (no schema
    discovery pass; columns are matched by name and pruned at the scan)."""
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


def tick_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_history")


def tick_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_messages")


def quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "models")


def published_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_records")


def symbols(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbols")


def lstm_networks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lstm_networks")


def endpoint_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "endpoint_replies")


def posted_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posted_results")
