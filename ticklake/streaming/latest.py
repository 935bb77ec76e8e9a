"""Latest price per symbol kept current from the tick stream.

A streaming aggregate keyed by symbol holds, per symbol, the greatest event time seen and
the price at it, so a late row with an older time never replaces a newer one and the
result does not depend on arrival order or batch boundaries. No watermark: nothing is
dropped for lateness, and the state is one row per symbol. After each batch the whole
(small) state is written over the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.aggregates import latest_prices
from ticklake.streaming._start import start_with_state_partitions
from ticklake.streaming.batches import append_batch


def latest_prices_stream(ticks: DataFrame) -> DataFrame:
    """Streaming latest price per symbol (complete output)."""
    return latest_prices(ticks)


def start_latest_prices(
    latest: DataFrame,
    checkpoint: str,
    out_path: str,
    trigger: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep `out_path` holding the current latest prices, rewritten after each batch.

    Each batch appends a full snapshot tagged with its batch id; readers take the newest
    committed snapshot (`current_latest`), so a reader never sees a half-written table and
    a replayed batch only adds a newer copy of the same snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, out_path, batch_id)

    writer = latest.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return start_with_state_partitions(latest.sparkSession, writer, state_partitions)


def current_latest(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot written by `start_latest_prices`."""
    newest_batch = snapshots.agg(F.max("batch_id")).scalar()
    last = snapshots.filter(F.col("batch_id") == newest_batch)
    newest_write = last.agg(F.max("write_id")).scalar()
    return last.filter(F.col("write_id") == newest_write).select("symbol", "timestamp", "price")
