"""Live indicators on the tick stream: n-row SMA, return and volatility per symbol.

Spark rejects row-count windows on streams, so each symbol keeps a small state: its last
n+1 known positions (price and time). Each micro-batch's rows of a symbol are put in
event-time order after that state and the same definitions as the batch indicators are
applied with pandas' vectorised rolling windows. Within a batch rows follow event time;
across batches they follow arrival, as a live feed must. When the whole input arrives in
one batch the result equals `full_history_indicators`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticklake.schema import STORED_TICK_COLUMNS

OUTPUT_SCHEMA = (
    "event_time string, symbol string, price double, volume double, source string, timestamp timestamp, "
    "price_text string, volume_text string, sma double, ret double, volatility double"
)
# pandas takes NaN for NULL, so the numbers as they came travel beside it as text.
EXACT = {"price_text": "price", "volume_text": "volume"}
STATE_SCHEMA = "prices array<double>"


def _step(n: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["timestamp", "price", "volume", "event_time", "source"], kind="mergesort", na_position="first")
        history = list(state.get[0]) if state.exists else []
        raw = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
        clean = np.where(np.isfinite(raw), raw, np.nan)
        series = pd.Series(np.concatenate([np.array([np.nan if v is None else v for v in history], dtype="float64"), clean]))
        k = len(history)
        sma = series.rolling(n, min_periods=n).mean()
        prev = series.shift(1)
        ret = (series / prev - 1).where(prev != 0)
        if k == 0:
            ret.iloc[:1] = np.nan
        vol = ret.rolling(n, min_periods=n).std(ddof=1)
        out = pdf[[*STORED_TICK_COLUMNS, *EXACT]].copy()
        out["sma"] = sma.iloc[k:].to_numpy()
        out["ret"] = ret.iloc[k:].to_numpy()
        out["volatility"] = vol.iloc[k:].to_numpy()
        tail = series.iloc[-(n + 1):].tolist()
        state.update(([None if np.isnan(v) else float(v) for v in tail],))
        yield out

    return update


def stream_indicators(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Streaming indicators per symbol (append output); rows need a symbol and a time."""
    rows = ticks.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()).select(
        *STORED_TICK_COLUMNS, *[F.col(name).cast("string").alias(text) for text, name in EXACT.items()]
    )
    stepped = rows.groupBy("symbol").applyInPandasWithState(
        _step(n), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return stepped.withColumns({name: F.col(text).cast("double") for text, name in EXACT.items()}).drop(*EXACT)
