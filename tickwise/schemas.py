"""Declared schemas of every record the library reads or writes."""

from pyspark.sql import types as T

# Quote body fields read from a poll response (all strings on the wire).
QUOTE_BODY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("lastPrice", T.StringType()),
    T.StructField("openPrice", T.StringType()),
    T.StructField("highPrice", T.StringType()),
    T.StructField("lowPrice", T.StringType()),
    T.StructField("volume", T.StringType()),
])

# Wire tick: seven strings and an epoch-seconds double, in published key order.
WIRE_FIELDS = ("symbol", "price", "open", "high", "low", "close", "volume", "timestamp")
WIRE_TICK = T.StructType(
    [T.StructField(name, T.StringType()) for name in WIRE_FIELDS[:-1]]
    + [T.StructField("timestamp", T.DoubleType())]
)

PRICE_FIELDS = ("price", "open", "high", "low", "close", "volume")

# Canonical stored tick.
TICK = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("seq", T.LongType()),
     T.StructField("ts", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]
)

# Rows of a Kafka source, as Spark's Kafka connector returns them.
KAFKA_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

QUOTE_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MODEL = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

PUBLISHED_RECORD = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Published records that also name the stored tick they were made from.
POSTED_RESULT = T.StructType([*PUBLISHED_RECORD.fields[:2], T.StructField("seq", T.LongType()), PUBLISHED_RECORD.fields[2]])

# Trained recurrent networks: gate weights row after row, in the order input, forget, cell, output.
LSTM_NETWORK = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("kernel", T.ArrayType(T.DoubleType())),
    T.StructField("recurrent_kernel", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("dense_weights", T.ArrayType(T.DoubleType())),
    T.StructField("dense_bias", T.DoubleType()),
])

# Recorded answers of the endpoint that takes results, by message and try.
ENDPOINT_REPLY = T.StructType([
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
])

# Field names of the two published record kinds, in published order.
INDICATOR_RECORD_FIELDS = ("symbol", "price", "open", "high", "low", "close", "volume", "timestamp",
                           "rsi", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal", "macd_hist")
FORECAST_RECORD_FIELDS = ("symbol", "price", "volume", "open", "high", "low", "close", "timestamp",
                          "predicted_price")
