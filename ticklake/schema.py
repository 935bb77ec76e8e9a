"""Schemas shared by every job: ticks, stored ticks, topic records and quote responses."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a tick message, in the order producers write them.
TICK_FIELDS = ("event_time", "symbol", "price", "volume", "source")

TICK_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

# A stored tick is a tick plus the instant parsed from its event_time.
STORED_TICK_COLUMNS = TICK_FIELDS + ("timestamp",)

STORED_TICK_SCHEMA = T.StructType(
    list(TICK_SCHEMA.fields) + [T.StructField("timestamp", T.TimestampType(), True)]
)

STORED_TICK_DDL = (
    "event_time STRING, symbol STRING, price DOUBLE, volume DOUBLE, source STRING, timestamp TIMESTAMP"
)

# Indicator columns appended to stored ticks.
INDICATOR_COLUMNS = ("sma", "ret", "volatility")

# A captured topic record, the shape a Kafka source produces.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One stored price-API response.
QUOTE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("poller", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("requested_ids", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

QUOTE_TICK_COLUMNS = ("response_id", "pos") + TICK_FIELDS

COIN_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("display_name", T.StringType(), True),
        T.StructField("watch_slot", T.IntegerType(), True),
    ]
)

QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType(), True),
        T.StructField("asked_at", T.TimestampType(), True),
        T.StructField("asked_by", T.StringType(), True),
        T.StructField("question", T.StringType(), True),
    ]
)

# Topic records as captured by `sources.topic.publish`, with the quote ingest's headers.
CAPTURED_QUOTE_SCHEMA = T.StructType(
    list(TOPIC_RECORD_SCHEMA.fields)
    + [
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]),
                True,
            ),
            True,
        )
    ]
)

# Per-batch outputs written by the streaming jobs (see `streaming.batches`).
WINDOW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("write_id", T.LongType(), True),
    ]
)

LATEST_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("write_id", T.LongType(), True),
    ]
)
