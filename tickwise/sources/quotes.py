"""Distributed quote polling: one request per listed symbol, spread over
tasks by a repartition of the symbol table."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.series import sorted_positions

# A transport answers one symbol's request with (HTTP status, body text).
Transport = Callable[[str], tuple[int | None, str | None]]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def http_transport(base_url: str, timeout: float = 10.0) -> Transport:
    """GET ``base_url?symbol=<symbol>``; HTTP errors keep their status and
    body, and a failure to connect gives (None, None)."""
    def get(symbol: str) -> tuple[int | None, str | None]:
        url = f"{base_url}?{urllib.parse.urlencode({'symbol': symbol})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError):
            return None, None
    return get


def fetch_quotes(symbols: DataFrame, make_transport: Callable[[], Transport], poll_id: int,
                tasks: int | None = None) -> DataFrame:
    """One response row per symbol: poll_id, response_id, symbol, status,
    body and its own fetch time.  `make_transport` runs once per task, so a
    connection is reused for the task's symbols.  Each evaluation fetches
    again: persist the result (write it) before using it twice."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in batches:
            rows = []
            for symbol in pdf["symbol"]:
                try:
                    status, body = transport(symbol)
                except Exception:
                    status, body = None, None
                rows.append((symbol, status, body, pd.Timestamp.now(tz="UTC")))
            out = pd.DataFrame(rows, columns=["symbol", "status", "body", "fetched_at"])
            out["status"] = out["status"].astype("Int32")
            yield out

    parts = tasks or int(symbols.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fetched = symbols.select("symbol").repartition(parts, "symbol").mapInPandas(fetch, RESPONSE_SCHEMA)
    return (fetched.withColumn("poll_id", F.lit(poll_id).cast("long"))
                   .withColumn("response_id", F.xxhash64(F.lit(poll_id), F.col("symbol")))
                   .select("response_id", "poll_id", "symbol", "status", "body", "fetched_at"))


def recorded_rounds(symbols: DataFrame, responses: DataFrame) -> DataFrame:
    """What polling every symbol round after round gives, if the quote service answers
    each request with the symbol's next stored response, in order of fetch time.

    One row per answer, with its `round` from 1; a symbol is not asked again once its
    answers are used up.  All rounds are worked out at once by numbering each symbol's
    responses, so a symbol with many is spread over tasks.
    """
    asked = responses.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    answers, _ = sorted_positions(asked, ["symbol"], ["fetched_at", "response_id"])
    return answers.withColumnRenamed("pos", "round")
