"""The cleaned tick table: repaired times and symbols, no unusable rows, no replayed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import finite_or_null
from ticklake.functions.timeparse import parse_event_time

CLEAN_COLUMNS = ("symbol", "timestamp", "price", "volume", "source")
OUTER_SPACE = " \t\r\n"


def _repaired(ticks: DataFrame) -> DataFrame:
    """Ticks with `_time` and `_symbol` repaired, and `reason` for those that are of no use."""
    price = finite_or_null(F.col("price"))
    repaired = ticks.select(
        "*",
        parse_event_time(F.col("event_time")).alias("_time"),
        F.upper(F.trim("symbol", F.lit(OUTER_SPACE))).alias("_symbol"),
    )
    reason = (
        F.when(F.col("_time").isNull(), F.lit("no_time"))
        .when(F.col("_symbol").isNull() | (F.col("_symbol") == ""), F.lit("no_symbol"))
        .when(price.isNull() | (price <= 0), F.lit("no_price"))
    )
    return repaired.withColumn("reason", reason)


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct usable tick, times read as UTC and symbols trimmed and upper-cased.

    NULL equals NULL and NaN equals NaN, so storing a row again changes nothing. Copies are combined
    before the shuffle: a row stored very often is no single task's load.
    """
    usable = _repaired(ticks).where(F.col("reason").isNull())
    return usable.select(F.col("_symbol").alias("symbol"), F.col("_time").alias("timestamp"), "price", "volume", "source").distinct()


def unusable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that `clean_ticks` leaves out, as they were stored, each with the first `reason`:
    `no_time`, `no_symbol` or `no_price`."""
    return _repaired(ticks).where(F.col("reason").isNotNull()).drop("_time", "_symbol")
