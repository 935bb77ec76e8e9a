"""Windowed average price on the tick stream, with a watermark and late-row accounting.

Spark's lateness rule: the watermark in force for batch k is the greatest event time seen
before batch k minus the delay; a row is dropped when its window ends at or before the
watermark of the previous batch. Dropped rows are counted by the stateful operator
(`numRowsDroppedByWatermark`); Spark counts them after map-side combining, so rows of one
window that are late together in one task count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.aggregates import windowed_avg
from ticklake.streaming._start import start_with_state_partitions
from ticklake.streaming.batches import append_batch, committed_batches


def windowed_price_stream(
    ticks: DataFrame, duration: str = "30 seconds", watermark: str = "1 minute", time: str = "timestamp"
) -> DataFrame:
    """Streaming mean price per symbol and tumbling window, behind a watermark."""
    return windowed_avg(ticks.filter(F.col(time).isNotNull()).withWatermark(time, watermark), duration, time=time)


def _emit(log_path: str | None, console: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        if log_path and console:
            batch = batch.persist()  # both read it, but its input counts once
        if log_path:
            append_batch(batch, log_path, batch_id)
        if console:
            print(f"-------- window updates, batch {batch_id} --------")
            for row in batch.orderBy("window_start", "symbol").toLocalIterator():
                print(*row, sep=" | ")
        if log_path and console:
            batch.unpersist()

    return write


def start_windowed_stream(
    windows: DataFrame,
    checkpoint: str | None = None,
    log_path: str | None = None,
    console: bool = True,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit changed windows each batch (update mode): every row to the console and/or
    appended to an update log (`batch_id` plus the window columns). `state_partitions`
    sets the window state's partition count for a new checkpoint."""
    writer = windows.writeStream.outputMode("update").foreachBatch(_emit(log_path, console))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return start_with_state_partitions(windows.sparkSession, writer, state_partitions)


def update_log(written: DataFrame) -> DataFrame:
    """The update log as emitted: one row per window update, each batch once."""
    return committed_batches(written)


def final_windows(log: DataFrame) -> DataFrame:
    """Each window's last emitted value, from an update log (see `update_log`)."""
    return log.groupBy("window_start", "window_end", "symbol").agg(
        F.max_by("avg_price", "batch_id").alias("avg_price")
    )


def late_row_report(query: StreamingQuery) -> list[dict]:
    """Per finished micro-batch: input rows, the watermark in force and rows dropped as late.

    Read from the query's retained progress (`spark.sql.streaming.numRecentProgressUpdates`
    batches, 100 by default).
    """
    report = []
    for progress in query.recentProgress:
        operators = progress.stateOperators or []
        report.append(
            {
                "batch_id": progress.batchId,
                "num_input_rows": progress.numInputRows,
                "watermark": (progress.eventTime or {}).get("watermark"),
                "rows_dropped_late": sum(op.numRowsDroppedByWatermark for op in operators),
                "state_rows": sum(op.numRowsTotal for op in operators),
            }
        )
    return report
