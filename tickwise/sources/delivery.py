"""Posting rows with a ledger of every try.

All rows are posted once, then those that failed for a passing reason again, and so on.
The answers to each try are written before the next begins.  A job that is started again
with the same ledger goes on from there: it posts nothing that was delivered or refused.
Within a try, a task that Spark runs again posts its share again."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import is_written
from tickwise.sources.http import RETRIED_STATUSES, Poster

MAX_TRIES = 5
# Takes rows with `body` and `attempt`, and returns them with the `status` of the answer.
Endpoint = Callable[[DataFrame], DataFrame]


def delivery_outcome(status: str | Column = "status") -> Column:
    """'delivered' for 2xx; 'failed' if another try may succeed: no answer, a status of
    RETRIED_STATUSES or 5xx; 'refused' for all else."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s.isNull() | s.isin(*RETRIED_STATUSES) | s.between(500, 599), F.lit("failed"))
             .when(s.between(200, 299), F.lit("delivered")).otherwise(F.lit("refused")))


def http_endpoint(make_poster: Callable[[], Poster]) -> Endpoint:
    """Post each body from the executors, with one poster per task."""
    def post(rows: DataFrame) -> DataFrame:
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            poster = make_poster()
            for batch in batches:
                yield batch.drop(columns="body").assign(status=pd.array([poster(b) for b in batch["body"]], "Int32"))
        kept = [f for f in rows.schema.fields if f.name != "body"]
        return rows.mapInPandas(send, T.StructType([*kept, T.StructField("status", T.IntegerType())]))
    return post


def recorded_endpoint(replies: DataFrame, key: Sequence[str]) -> Endpoint:
    """Answer from a table of `key`, attempt and status, for a dry run; any try that is
    not listed gets 200, and a listed NULL is no answer."""
    listed = replies.select(*key, "attempt", F.struct("status").alias("reply"))

    def post(rows: DataFrame) -> DataFrame:
        status = F.when(F.col("reply").isNull(), F.lit(200)).otherwise(F.col("reply.status"))
        return rows.drop("body").join(listed, [*key, "attempt"], "left").withColumn("status", status).drop("reply")
    return post


def deliver_rows(records: DataFrame, key: Sequence[str], endpoint: Endpoint, ledger: str, max_tries: int = MAX_TRIES,
                 backoff: float = 0.0) -> DataFrame:
    """Post every row of `records` as JSON until it is delivered, refused or was tried
    `max_tries` times.  `key` names a row.  Returns the key, tries, the last status and the
    outcome ('delivered', 'refused' or 'failed') of each row."""
    spark = records.sparkSession
    body = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    rows, schema = records.select(*key, body.alias("body")), T.StructType(
        [records.schema[c] for c in key] + [T.StructField("status", T.IntegerType())])
    for attempt in range(1, max_tries + 1):
        path = f"{ledger}/attempt={attempt}"
        if not is_written(spark, path):
            endpoint(rows.withColumn("attempt", F.lit(attempt))).select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
        failed = spark.read.schema(schema).parquet(path).filter(delivery_outcome() == "failed").select(*key)
        if failed.isEmpty():
            break
        rows = records.select(*key, body.alias("body")).join(failed, list(key), "left_semi")
        time.sleep(backoff * 2 ** (attempt - 1))
    return delivery_report(spark.read.parquet(ledger), key)


def delivery_report(ledger: DataFrame, key: Sequence[str]) -> DataFrame:
    """The tries, the last status and the outcome of each row of a ledger."""
    last = F.max_by("status", "attempt")
    return ledger.groupBy(*key).agg(F.count(F.lit(1)).alias("tries"), last.alias("status")).withColumn("outcome", delivery_outcome())
