"""Results do not depend on row order or partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ticklake.operators.aggregates import latest_prices, mean_prices, windowed_avg
from ticklake.operators.indicators import full_history_indicators



def rounded():
    return [F.round(c, 9).alias(c) for c in ("sma", "ret", "volatility")]

TICK_COLS = ["event_time", "symbol", "price", "volume", "source", "timestamp"]


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_indicators_ignore_partitioning(spark, odd, parts):
    ticks = spark.read.parquet(os.path.join(odd, "price_ticks.parquet"))
    shuffled = ticks.repartition(parts).orderBy(F.rand(parts))
    a = full_history_indicators(ticks, target_rows=400).select(*TICK_COLS, *rounded())
    b = full_history_indicators(shuffled, target_rows=400).select(*TICK_COLS, *rounded())
    assert same(a, b)


@pytest.mark.parametrize("parts", [1, 9])
def test_aggregates_ignore_partitioning(spark, odd, parts):
    ticks = spark.read.parquet(os.path.join(odd, "price_ticks.parquet"))
    shuffled = ticks.repartition(parts).orderBy(F.rand(3))
    assert same(mean_prices(ticks).select("symbol", "n_prices"), mean_prices(shuffled).select("symbol", "n_prices"))
    assert same(latest_prices(ticks).select("symbol", "timestamp"), latest_prices(shuffled).select("symbol", "timestamp"))
    assert same(
        windowed_avg(ticks).select("window_start", "symbol", F.round("avg_price", 6)),
        windowed_avg(shuffled).select("window_start", "symbol", F.round("avg_price", 6)),
    )
