"""From quote polls to the tick topic, and from the topic to typed ticks.

Producer side: keep status-200 responses, map the quote body to a wire tick
(lastPrice is both price and close), stamp it with the fetch time, encode it
as JSON and key it by symbol.  Consumer side: decode the JSON value with the
declared wire schema, cast to doubles without failing on bad text, flag the
ticks indicators can use and quarantine the rest with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.core import epoch_seconds, is_finite, text_to_double, ts_from_epoch

OK_STATUS = 200
# Reject reasons of a topic message, in the order they are checked.
REJECT_REASONS = ("undecodable", "no_symbol", "no_time", "bad_close")
# Topic the producer writes by default.
DEFAULT_TOPIC = "cryptocurrency"


# --- quote responses ---

def is_ok(status: str = "status") -> Column:
    """True only for status 200; a NULL status (transport error) is false."""
    return F.coalesce(F.col(status) == F.lit(OK_STATUS), F.lit(False))


def response_filter(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): status 200 versus everything else, rows unchanged.
    The body is not inspected."""
    return responses.filter(is_ok()), responses.filter(~is_ok())


def ingest_time(responses: DataFrame) -> DataFrame:
    """Add ``timestamp``: each response's own fetch time in epoch seconds."""
    return responses.withColumn("timestamp", epoch_seconds("fetched_at"))


def quote_normalize(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire tick per accepted response, with the columns named in `keep`.  The body symbol is taken verbatim;
    lastPrice maps to both price and close; values stay as text (a JSON
    number keeps its number text).  An unparsable body gives NULL fields."""
    body = F.from_json(F.col("body"), schemas.QUOTE_BODY)
    return (accepted.withColumn("_q", body)
            .select(
                "response_id",
                F.col("_q.symbol").alias("symbol"),
                F.col("_q.lastPrice").alias("price"),
                F.col("_q.openPrice").alias("open"),
                F.col("_q.highPrice").alias("high"),
                F.col("_q.lowPrice").alias("low"),
                F.col("_q.lastPrice").alias("close"),
                F.col("_q.volume").alias("volume"),
                epoch_seconds("fetched_at").alias("timestamp"),
                "fetched_at", *keep,
            ))


def tick_encode(wire: DataFrame) -> Column:
    """JSON text of a wire tick: the eight wire keys in order, NULL written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in schemas.WIRE_FIELDS]),
                     {"ignoreNullFields": "false"})


def topic_messages(wire: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages for a Kafka sink: key = UTF-8 symbol bytes (NULL without a
    symbol), value = UTF-8 JSON wire tick, topic."""
    return (wire.withColumn("value_text", tick_encode(wire))
                .withColumn("key", F.encode(F.col("symbol"), "UTF-8"))
                .withColumn("value", F.encode(F.col("value_text"), "UTF-8"))
                .withColumn("topic", F.lit(topic)))


def response_reject_report(responses: DataFrame) -> DataFrame:
    """Per requested symbol: responses, successes and failure classes."""
    s = F.col("status")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))
    return responses.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_responses"),
        n(s == 200).alias("n_ok"),
        n(s == 429).alias("n_rate_limited"),
        n(s.between(500, 599)).alias("n_server_error"),
        n(s.isNull()).alias("n_transport_error"),
        n(s.isNotNull() & (s != 200) & (s != 429) & ~s.between(500, 599)).alias("n_other"),
    )


# --- topic messages ---

def decode_value(value: str | Column = "value") -> Column:
    """Struct of wire fields from a message value.  A quoted timestamp is not
    a number and gives NULL; other fields keep their text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), schemas.WIRE_TICK, {"allowNonNumericNumbers": "false"})


def tick_decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """partition, seq = offset and the eight wire fields per message (plus
    the message columns named in `keep`); undecodable values give all-NULL
    fields and keep their row."""
    return (messages.withColumn("_w", decode_value("value"))
            .select("partition", F.col("offset").alias("seq"), *keep,
                    *[F.col(f"_w.{c}").alias(c) for c in schemas.WIRE_FIELDS]))


def is_valid_tick() -> Column:
    return F.col("symbol").isNotNull() & F.col("ts").isNotNull() & is_finite("close")


def cast_wire(decoded: DataFrame) -> DataFrame:
    """Wire fields to canonical types: ts from epoch seconds, prices to
    doubles (bad text -> NULL, 'NaN'/'Infinity' kept), plus ``is_valid``."""
    out = decoded.withColumn("ts", ts_from_epoch("timestamp"))
    for c in schemas.PRICE_FIELDS:
        out = out.withColumn(c, text_to_double(c))
    return out.withColumn("is_valid", is_valid_tick())


TICK_CAST_COLUMNS = ("partition", "seq", "symbol", "ts", "price", "open", "high", "low", "close",
                     "volume", "is_valid")


def tick_cast(messages: DataFrame) -> DataFrame:
    """Decode and type every message into a canonical tick with ``is_valid``."""
    return cast_wire(tick_decode(messages)).select(*TICK_CAST_COLUMNS)


def reject_reason(struct_col: str = "_w", text_col: str = "_text") -> Column:
    """First reason a decoded message cannot become a valid tick, else NULL.
    A value that is not a JSON object decodes to NULL fields, so object-ness
    is checked on the text itself, and only for rows that are not valid."""
    w = F.col(struct_col)
    symbol_ok = w["symbol"].isNotNull()
    time_ok = ts_from_epoch(w["timestamp"]).isNotNull()
    close_ok = is_finite(text_to_double(w["close"]))
    return (F.when(symbol_ok & time_ok & close_ok, F.lit(None).cast("string"))
             .when(w.isNull() | F.json_object_keys(F.col(text_col)).isNull(), F.lit("undecodable"))
             .when(~symbol_ok, F.lit("no_symbol"))
             .when(~time_ok, F.lit("no_time"))
             .otherwise(F.lit("bad_close")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot become valid ticks: partition, seq, value text and
    the first reason found."""
    return (messages.withColumn("_text", F.col("value").cast("string"))
            .withColumn("_w", decode_value("_text"))
            .withColumn("reason", reject_reason())
            .filter(F.col("reason").isNotNull())
            .select("partition", F.col("offset").alias("seq"), F.col("_text").alias("value"), "reason"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Drop producer retries: a message whose partition, key and value repeat
    an earlier offset.  Grouped with map-side partial aggregation, so many
    retries of one message never meet in one task unaggregated."""
    # Topic and timestamp type are the same for copies; grouping on them keeps
    # every aggregate buffer fixed-width, so the aggregation is hash based.
    return (messages.groupBy("topic", "partition", "key", "value", "timestampType")
            .agg(F.min("offset").alias("offset"), F.min_by("timestamp", F.col("offset")).alias("timestamp")))


def replay(messages: DataFrame, starting: dict[int, int] | None = None,
           ending: dict[int, int] | None = None) -> DataFrame:
    """Messages with start <= offset <= end for their partition (inclusive);
    a partition missing from a bound is unbounded on that side."""
    cond = F.lit(True)
    for bounds, at_least in ((starting, True), (ending, False)):
        if not bounds:
            continue
        pairs = [F.lit(x) for part, off in sorted(bounds.items()) for x in (int(part), int(off))]
        limit = F.element_at(F.create_map(*pairs), F.col("partition"))
        check = (F.col("offset") >= limit) if at_least else (F.col("offset") <= limit)
        cond = cond & (limit.isNull() | check)
    return messages.filter(cond)
