"""Schemaless view of the tick topic: every message as raw text and as parsed JSON.

Any JSON value parses (objects, arrays, strings, numbers, booleans, JSON null, and the
literals NaN and Infinity); anything else becomes SQL NULL, so a bad message never stops
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.codec import all_fields_null, decode_ticks, parse_any_json, utf8_text


def inspect_messages(records: DataFrame) -> DataFrame:
    """`partition`, `offset`, `raw` text and `payload` (VARIANT) for every record."""
    raw = utf8_text(F.col("value"))
    return records.select("partition", "offset", raw.alias("raw")).withColumn("payload", parse_any_json(F.col("raw")))


ALL_ROWS = 2**31 - 1


def start_console(df: DataFrame, mode: str = "append", rows: int = ALL_ROWS, checkpoint: str | None = None) -> StreamingQuery:
    """Print each batch to the console, untruncated; every row unless `rows` caps it.

    The console sink gathers each batch on the driver, so bound batches at the source
    (`maxOffsetsPerTrigger`, `maxFilesPerTrigger`)."""
    writer = df.writeStream.outputMode(mode).format("console").option("truncate", "false").option("numRows", str(rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records whose decoded tick has all five fields NULL, with the broker time and raw text."""
    ticks = decode_ticks(
        records.select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value"),
        keep=("partition", "offset", "broker_ts"),
    )
    return ticks.filter(all_fields_null()).select(
        "partition", "offset", F.col("broker_ts").alias("timestamp"), F.col("_raw").alias("raw")
    )
