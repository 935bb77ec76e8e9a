"""Starting a stateful query with its own number of state partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state_partitions(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None, start=None
) -> StreamingQuery:
    """Start `writer`; with `state_partitions`, a new query keeps that many state partitions.

    Spark takes a stateful query's partition count from the session when the query first
    starts and keeps it in the checkpoint; the query copies the session's settings at
    start, so the setting is changed only around `start()` and then restored.
    """
    begin = start or writer.start
    if not state_partitions:
        return begin()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return begin()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
