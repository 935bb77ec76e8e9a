"""Newest-N slices, chronological order and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timeparse import clock_label


def recent(ticks: DataFrame, n: int | None = 200, time: str = "timestamp", tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The `n` rows with the greatest time across all symbols, NULL times last.

    Two phases, so a huge table is read narrowly: a top-k over the time column alone
    finds the n-th greatest time (one small job, one scalar to the driver), then only
    rows at or after it are read, with that bound pushed into the scan where file and
    row-group statistics skip the rest. Both phases plan as `TakeOrderedAndProject`: each
    partition keeps its own best `n`, so there is no full sort or shuffle. Rows tied at
    the cut are taken in any order. `n=None` keeps every row.
    """
    if n is None:
        return ticks
    order = [F.desc_nulls_last(time)] + [F.desc_nulls_last(c) for c in tiebreak]
    cut = (
        ticks.select(time)
        .filter(F.col(time).isNotNull())
        .orderBy(F.desc(time))
        .limit(n)
        .agg(F.unix_micros(F.min(time)).alias("cut"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    if cut["n"] < n:
        return ticks.orderBy(*order).limit(n)
    # Epoch microseconds, so the bound is exact whatever the Python process's time zone;
    # the expression folds to a literal and is pushed into the scan.
    bound = F.timestamp_micros(F.lit(cut["cut"]))
    return ticks.filter(F.col(time) >= bound).orderBy(*order).limit(n)


def newest_tick(ticks: DataFrame, time: str = "timestamp") -> DataFrame:
    """The single newest row."""
    return recent(ticks, 1, time)


def chronological(ticks: DataFrame, time: str = "timestamp") -> DataFrame:
    """Rows in ascending time, missing times last; for presenting results."""
    return ticks.orderBy(F.asc_nulls_last(time))


def series(ticks: DataFrame, *measures: str, time: str = "timestamp", key: str = "symbol") -> DataFrame:
    """Chart series: time, its `HH:mm:ss` label, symbol and the given measures."""
    return ticks.select(time, clock_label(F.col(time)).alias("clock"), key, *measures)
