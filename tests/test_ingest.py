"""Quote responses to wire ticks, and topic messages to typed ticks."""

import datetime as dt
import json

from tickwise import schemas
from tickwise.operators import ingest as G

FETCHED = dt.datetime(2024, 1, 1, 0, 0, 0, 900000, tzinfo=dt.timezone.utc)
GOOD_BODY = ('{"symbol":"AAA","lastPrice":"105","openPrice":"100","highPrice":"110",'
             '"lowPrice":"90","volume":"7","extra":1}')


def responses(spark):
    rows = [(1, 1, "AAA", 200, GOOD_BODY, FETCHED), (2, 1, "AAA", 429, "{}", FETCHED),
            (3, 1, "AAA", None, None, FETCHED), (4, 1, "AAA", 200, '{"symbol":"AAA"}', FETCHED),
            (5, 2, "BBB", 503, "<html>busy</html>", FETCHED)]
    return spark.createDataFrame(rows, schemas.QUOTE_RESPONSE)


def test_filter_normalize_and_encode_round_trip(spark):
    accepted, rejected = G.response_filter(responses(spark))
    assert sorted(r.response_id for r in accepted.collect()) == [1, 4]
    assert sorted(r.response_id for r in rejected.collect()) == [2, 3, 5]
    wire = G.quote_normalize(accepted)
    first = wire.filter("response_id = 1").first()
    assert (first.price, first.close, first.open, first.high, first.low, first.volume) == (
        "105", "105", "100", "110", "90", "7")
    assert abs(first.timestamp - 1704067200.9) < 1e-6
    encoded = wire.select("response_id", G.tick_encode(wire).alias("value"))
    for r in encoded.collect():
        obj = json.loads(r.value)
        assert list(obj) == list(schemas.WIRE_FIELDS)
    partial = json.loads(encoded.filter("response_id = 4").first().value)
    assert partial["volume"] is None and partial["symbol"] == "AAA"
    back = encoded.select(G.decode_value("value").alias("w")).select("w.*")
    assert sorted(back.columns) == sorted(schemas.WIRE_FIELDS)


def test_reject_report_counts_sum(spark):
    rep = {r.symbol: r for r in G.response_reject_report(responses(spark)).collect()}
    a = rep["AAA"]
    assert (a.n_responses, a.n_ok, a.n_rate_limited, a.n_server_error, a.n_transport_error, a.n_other) == (
        4, 2, 1, 0, 1, 0)
    assert rep["BBB"].n_server_error == 1


VALID = {"symbol": "AAA", "price": "105", "open": "100", "high": "110", "low": "90",
         "close": "105", "volume": "7", "timestamp": 1704067200.9}


def messages(spark, values):
    rows = [(b"AAA", None if v is None else v.encode("utf-8"), "t", 0, i, FETCHED, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.KAFKA_MESSAGE)


def test_decode_cast_and_quarantine_reasons(spark):
    def variant(**changes):
        d = dict(VALID)
        for k, v in changes.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)
    # Deliberately broken message values, made up for the test.
    values = [json.dumps(VALID), "{bad", None, variant(close="abc"), variant(close=""),
              variant(close="NaN"), variant(close="Infinity"), variant(close=1.50),
              variant(timestamp="1704067200.9"), variant(volume=KeyError), variant(symbol=KeyError),
              "[1, 2]"]
    typed = {r.seq: r for r in G.tick_cast(messages(spark, values)).collect()}
    assert typed[0].is_valid and typed[0].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    assert [typed[i].is_valid for i in range(len(values))] == [
        True, False, False, False, False, False, False, True, False, True, False, False]
    assert typed[7].close == 1.5 and typed[9].volume is None
    assert typed[5].close != typed[5].close and typed[6].close == float("inf")
    reasons = {r.seq: r.reason for r in G.quarantine(messages(spark, values)).collect()}
    assert reasons == {1: "undecodable", 2: "undecodable", 3: "bad_close", 4: "bad_close",
                       5: "bad_close", 6: "bad_close", 8: "no_time", 10: "no_symbol",
                       11: "undecodable"}


def test_readable_time_truncates(spark):
    from tickwise.functions.core import utc_readable_from_epoch
    df = spark.createDataFrame([(1704067200.9,), (1704067199.999999,), (None,), (float("nan"),)], "t double")
    got = [r.s for r in df.select(utc_readable_from_epoch("t").alias("s")).collect()]
    assert got == ["2024-01-01 00:00:00", "2023-12-31 23:59:59", None, None]


def test_replay_bounds_and_retries(spark):
    values = [json.dumps(VALID)] * 3 + [json.dumps(dict(VALID, close="106"))]
    msgs = messages(spark, values)
    assert G.replay(msgs, {0: 1}, {0: 2}).count() == 2
    assert G.replay(msgs).count() == 4
    firsts = {r.offset for r in G.first_deliveries(msgs).collect()}
    assert firsts == {0, 3}


def test_published_values_round_trip_to_wire_ticks(spark, scratch):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from tickwise.plans import ingest, jobs
    root = data_dir("sf0.01")
    wire = {r.response_id: r for r in ingest.quote_normalize(spark, root).collect()}
    encoded = ingest.tick_encode(spark, root)
    published = ingest.kafka_publish(spark, root, out=f"{scratch}/topic")
    job = jobs.quote_publish_job(spark, root, out=f"{scratch}/job")
    for df, text in ((encoded, F.col("value")), (published, F.col("value").cast("string")),
                     (job, F.col("value"))):
        back = df.select("response_id", G.decode_value(text).alias("w")).collect()
        assert {r.response_id for r in back} == set(wire)
        for r in back:
            w = wire[r.response_id]
            for c in schemas.WIRE_FIELDS[:-1]:
                a, b = getattr(r.w, c), getattr(w, c)
                assert a == b or float(a) == float(b), (r.response_id, c, a, b)
            assert r.w.timestamp == w.timestamp
    keys = {r.response_id: r.key for r in published.collect()}
    assert all(keys[i] == (None if w.symbol is None else w.symbol.encode("utf-8")) for i, w in wire.items())


def test_out_of_range_epochs_give_null_not_errors(spark):
    from tickwise.functions.core import ts_from_epoch, utc_readable_from_epoch
    # Made-up epoch values far outside any real clock.
    df = spark.createDataFrame([(1e300,), (-1e300,), (9.3e12,), (1704067200.5,)], "t double")
    got = df.select(ts_from_epoch("t").alias("ts"), utc_readable_from_epoch("t").alias("s")).collect()
    assert [r.ts is None for r in got] == [True, True, True, False]
    assert [r.s for r in got] == [None, None, None, "2024-01-01 00:00:00"]
    msgs = messages(spark, [json.dumps(dict(VALID, timestamp=1e300))])
    assert G.tick_cast(msgs).first().is_valid is False
    assert G.quarantine(msgs).first().reason == "no_time"


def test_number_text_takes_no_typed_literals(spark):
    from tickwise.functions.core import text_to_double
    texts = ["12d", "1.5f", "0x1p3", "abc", "", "1e3", " 7 ", "Infinity", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", text_to_double("t").alias("x"))
    assert [r.x for r in rows.orderBy("i").collect()] == [None] * 5 + [1000.0, 7.0, float("inf"), None]


def test_times_cover_the_years_1_to_9999(spark):
    from tickwise.functions.core import utc_readable_from_epoch
    rows = spark.createDataFrame([(-62135596801.0,), (-62135596800.0,), (253402300799.0,), (253402300800.0,)], "s double")
    got = {r.s: r.t for r in rows.select("s", utc_readable_from_epoch("s").alias("t")).collect()}
    assert list(got.values()) == [None, "0001-01-01 00:00:00", "9999-12-31 23:59:59", None]
