"""HTTP sink: every result row posted as a JSON object.

Rows are serialised by Spark (``to_json``, NULL fields written as null); each
partition opens one transport and posts its rows.  Any status 2xx is a delivery; no
answer, 5xx and RETRIED_STATUSES are tried again, other statuses are refusals.
When a row is refused or retries run out, the task fails (and Spark retries the task), or, with
``on_error="log"``, the row is reported and skipped.  Delivery is at least
once: a retried task posts its rows again."""

from __future__ import annotations

import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A poster sends one JSON body and returns the HTTP status (None when the
# request did not complete).
Poster = Callable[[str], int | None]

# Statuses besides 5xx after which another try may succeed: request timeout, too early, too many requests.
RETRIED_STATUSES = (408, 425, 429)

log = logging.getLogger(__name__)


def http_poster(endpoint: str, timeout: float = 10.0) -> Poster:
    def post(body: str) -> int | None:
        req = urllib.request.Request(endpoint, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as err:
            return err.code
        except (urllib.error.URLError, OSError):
            return None
    return post


class DeliveryError(RuntimeError):
    """A row could not be delivered after all retries."""


def json_rows(df: DataFrame) -> DataFrame:
    """One column ``body``: each row as a JSON object, NULLs written as null."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("body"))


def deliver(bodies: Iterable[str], poster: Poster, retries: int = 3, backoff: float = 0.5,
            on_error: str = "fail") -> int:
    """Post each body until it is delivered; returns the rows delivered."""
    if on_error not in ("fail", "log"):
        raise ValueError("on_error must be 'fail' or 'log'")
    sent = 0
    for body in bodies:
        for attempt in range(retries + 1):
            status = poster(body)
            passing = status is None or status in RETRIED_STATUSES or 500 <= status < 600
            if not passing or attempt == retries:
                break
            time.sleep(backoff * (2 ** attempt))
        if status is not None and 200 <= status < 300:
            sent += 1
        elif on_error == "fail":
            raise DeliveryError(f"delivery failed with status {status}")
        else:
            log.warning("row not delivered (status %s)", status)
    return sent


def http_sink(df: DataFrame, make_poster: Callable[[], Poster], retries: int = 3,
              backoff: float = 0.5, on_error: str = "fail") -> None:
    """Post every row of `df` as JSON, one poster per partition."""
    def send(rows) -> None:
        deliver((r.body for r in rows), make_poster(), retries, backoff, on_error)
    json_rows(df).foreachPartition(send)


def http_stream_sink(make_poster: Callable[[], Poster], retries: int = 3, backoff: float = 0.5,
                     on_error: str = "fail") -> Callable[[DataFrame, int], None]:
    """foreachBatch function that posts each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        http_sink(batch, make_poster, retries, backoff, on_error)
    return write
