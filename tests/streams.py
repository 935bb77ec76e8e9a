"""Helpers that lay down captured-topic files one batch per file, in order."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

RECORD_TYPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def tick_value(event_time, symbol, price, volume=1.0, source="test") -> bytes:
    return json.dumps(
        {"event_time": event_time, "symbol": symbol, "price": price, "volume": volume, "source": source}
    ).encode()


def write_batch(folder: str, index: int, values: list[bytes | None], start_offset: int = 0) -> None:
    """One captured-topic file holding `values`; files are written in call order."""
    os.makedirs(folder, exist_ok=True)
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=index)
    table = pa.table(
        {
            "key": [None] * len(values),
            "value": values,
            "topic": ["quote_ticks"] * len(values),
            "partition": [0] * len(values),
            "offset": list(range(start_offset, start_offset + len(values))),
            "timestamp": [now] * len(values),
            "timestampType": [0] * len(values),
        },
        schema=RECORD_TYPE,
    )
    pq.write_table(table, os.path.join(folder, f"part-{index:05d}.parquet"))
    time.sleep(0.02)
