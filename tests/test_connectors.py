"""Quote polling and the HTTP sink with in-process transports (no network)."""

import json
import uuid
from functools import partial
from pathlib import Path

import pytest

from tickwise.plans import jobs
from tickwise.sources import delivery, http, quotes
from tickwise.streaming.jobs import post_records


def fake_quotes():
    # Quote service made up for the tests: one symbol fails, one is rate limited.
    def get(symbol):
        if symbol == "DOWN":
            raise OSError("unreachable")
        if symbol == "SLOW":
            return 429, "{}"
        return 200, json.dumps({"symbol": symbol, "lastPrice": "1.5"})
    return get


def test_quote_fetch_one_response_per_symbol(spark):
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("DOWN",), ("SLOW",)], "symbol string")
    got = {r.symbol: r for r in quotes.fetch_quotes(symbols, fake_quotes, poll_id=7, tasks=2).collect()}
    assert set(got) == {"AAA", "BBB", "DOWN", "SLOW"}
    assert got["AAA"].status == 200 and json.loads(got["AAA"].body)["symbol"] == "AAA"
    assert got["DOWN"].status is None and got["SLOW"].status == 429
    assert all(r.poll_id == 7 and r.fetched_at is not None for r in got.values())


class Flaky:
    """Made-up endpoint that fails a given number of times before accepting."""

    def __init__(self, failures):
        self.failures, self.bodies = failures, []

    def __call__(self, body):
        if self.failures > 0:
            self.failures -= 1
            return 500
        self.bodies.append(json.loads(body))
        return 200


def test_deliver_retries_then_succeeds():
    poster = Flaky(1)
    assert http.deliver(['{"a": 1}', '{"a": null}'], poster, retries=2, backoff=0) == 2
    assert poster.bodies == [{"a": 1}, {"a": None}]


def test_deliver_fails_or_logs_after_retries():
    with pytest.raises(http.DeliveryError):
        http.deliver(['{"a": 1}'], Flaky(10), retries=1, backoff=0)
    assert http.deliver(['{"a": 1}'], Flaky(10), retries=1, backoff=0, on_error="log") == 0


def test_http_sink_posts_every_row_as_json(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, s string")
    assert [json.loads(r.body) for r in http.json_rows(df).orderBy("body").collect()] == [
        {"id": 1, "s": None}, {"id": 2, "s": "x"}]
    http.http_sink(df, lambda: Flaky(0), backoff=0)


def test_polled_quotes_become_messages(spark, scratch):
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("DOWN",), ("SLOW",)], "symbol string")
    sent = jobs.poll_quotes(symbols, fake_quotes, 7, f"{scratch}/poll").collect()
    assert sorted(r.symbol for r in sent) == ["AAA", "BBB"]
    assert all(float(json.loads(r.value)["price"]) == 1.5 for r in sent)
    assert spark.read.parquet(f"{scratch}/poll/rejects").count() == 2


def to_folder(folder):
    """Stands in for an endpoint: every body it gets becomes a file."""
    def post(body):
        (Path(folder) / uuid.uuid4().hex).write_text(body)
        return 200
    return post


def test_appended_records_are_posted_once(spark, scratch):
    received = Path(scratch) / "received"
    received.mkdir()
    for first in (0, 10):           # the second run starts where the first ended
        spark.range(first, first + 5).write.mode("append").parquet(f"{scratch}/records")
        post_records(spark, f"{scratch}/records", partial(to_folder, str(received)), f"{scratch}/posts").awaitTermination()
    assert sorted(json.loads(f.read_text())["id"] for f in received.iterdir()) == [*range(5), *range(10, 15)]


def test_ledger_goes_on_where_a_stopped_delivery_ended(spark, scratch):
    records = spark.range(6).selectExpr("id", "id * 2 AS value")
    # Made-up answers: 1 succeeds at the third try, 2 is refused, 3 never succeeds, 4 is answered with 204.
    replies = [(1, 1, 500), (1, 2, None), (2, 1, 404), *((3, n, 429) for n in (1, 2, 3)), (4, 1, 204)]
    answer = delivery.recorded_endpoint(spark.createDataFrame(replies, "id long, attempt int, status int"), ["id"])
    asked = []

    def breaks_down(rows):
        asked.append(sorted(r.id for r in rows.collect()))
        if len(asked) == 2:
            raise OSError("stopped")
        return answer(rows)

    with pytest.raises(OSError):
        delivery.deliver_rows(records, ["id"], breaks_down, f"{scratch}/ledger", max_tries=3)
    got = delivery.deliver_rows(records, ["id"], breaks_down, f"{scratch}/ledger", max_tries=3).collect()
    assert asked == [[0, 1, 2, 3, 4, 5], [1, 3], [1, 3], [1, 3]]
    assert {r.id: (r.tries, r.status, r.outcome) for r in got} == {
        0: (1, 200, "delivered"), 1: (3, 200, "delivered"), 2: (1, 404, "refused"), 3: (3, 429, "failed"),
        4: (1, 204, "delivered"), 5: (1, 200, "delivered")}


def test_rows_are_posted_from_the_executors(spark, scratch):
    received = Path(scratch) / "received"
    received.mkdir()
    endpoint = delivery.http_endpoint(partial(to_folder, str(received)))
    got = delivery.deliver_rows(spark.createDataFrame([(1, None), (2, "x")], "id int, s string"), ["id"], endpoint, f"{scratch}/ledger")
    assert {r.outcome for r in got.collect()} == {"delivered"}
    assert sorted(f.read_text() for f in received.iterdir()) == ['{"id":1,"s":null}', '{"id":2,"s":"x"}']


def test_refusals_are_not_tried_again():
    tried = []
    with pytest.raises(http.DeliveryError):
        http.deliver(["{}"], lambda body: tried.append(body) or 404, backoff=0)
    assert len(tried) == 1 and http.deliver(["{}"], lambda body: 201, backoff=0) == 1
