"""Per-symbol aggregates over stored ticks.

All of them group by symbol (and a window), so Spark combines map-side before the
shuffle: a symbol holding a third of all rows reaches the final aggregate as one partial
row per input partition, never as a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import known_price
from ticklake.functions.text import fixed, money


def windowed_avg(
    ticks: DataFrame,
    duration: str = "30 seconds",
    key: str = "symbol",
    value: str = "price",
    time: str = "timestamp",
) -> DataFrame:
    """Mean price per symbol per epoch-aligned tumbling window `[start, end)`.

    Rows with a NULL time are left out; a NULL symbol is a group of its own; the mean is
    over non-NULL prices under IEEE arithmetic (NaN in, NaN out).
    """
    return (
        ticks.groupBy(F.window(F.col(time), duration).alias("w"), F.col(key))
        .agg(F.avg(value).alias("avg_price"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(key).alias("symbol"),
            "avg_price",
        )
    )


def latest_prices(ticks: DataFrame, key: str = "symbol", value: str = "price", time: str = "timestamp") -> DataFrame:
    """Each symbol's latest known price: the price at its greatest timestamp.

    Candidates have a symbol, a timestamp and a price that is neither NULL nor NaN
    (infinite prices count). Rows are placed by timestamp, not by arrival.
    """
    return (
        ticks.filter(F.col(key).isNotNull() & F.col(time).isNotNull() & known_price(F.col(value)))
        .groupBy(F.col(key).alias("symbol"))
        .agg(F.max(time).alias("timestamp"), F.max_by(value, time).alias("price"))
    )


def mean_prices(ticks: DataFrame, key: str = "symbol", value: str = "price") -> DataFrame:
    """Per symbol: number of known prices and their mean (NULL when there are none)."""
    known = F.when(known_price(F.col(value)), F.col(value))
    return (
        ticks.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("symbol"))
        .agg(F.count(known).alias("n_prices"), F.avg(known).alias("avg_price"))
    )


def watchlist(latest: DataFrame, coins: DataFrame, default: float = 0.0) -> DataFrame:
    """Latest price of each watchlist coin, `default` when never priced, with a `$` label.

    `coins` is the coin dimension (`symbol`, `watch_slot`); only rows with a slot are
    watched. The join is on the small watchlist side, which Spark broadcasts by size.
    """
    watched = coins.filter(F.col("watch_slot").isNotNull()).select("watch_slot", "symbol")
    joined = watched.join(latest.select("symbol", F.col("price").alias("_latest")), "symbol", "left")
    price = F.coalesce(F.col("_latest"), F.lit(default))
    return joined.select("watch_slot", "symbol", price.alias("price"), money(price, 2).alias("label"))


def watched_ticks(ticks: DataFrame, coins: DataFrame, key: str = "symbol") -> DataFrame:
    """Only the ticks of watchlist coins (a semi join, so later aggregates read fewer rows)."""
    watched = coins.filter(F.col("watch_slot").isNotNull()).select(F.col("symbol").alias("_w"))
    return ticks.join(watched, ticks[key] == watched["_w"], "left_semi")


def context_text(means: DataFrame, decimals: int = 2) -> DataFrame:
    """Per-symbol means as one text block: `SYMBOL mean` lines in code-point order.

    Exactly one row, also for no input: `context` (lines joined by a newline, no trailing
    newline; empty when there are no symbols) and `n_symbols`. The block is as long as
    there are symbols, a small dimension, which is why gathering it in one row is sound.
    """
    line = F.struct(F.col("symbol").alias("s"), F.concat_ws(" ", "symbol", fixed(F.col("avg_price"), decimals)).alias("t"))
    lines = F.array_sort(F.collect_list(line))
    return means.agg(
        F.array_join(F.transform(lines, lambda x: x.getField("t")), "\n").alias("context"),
        F.count(F.lit(1)).alias("n_symbols"),
    )


def market_context(ticks: DataFrame, decimals: int = 2) -> DataFrame:
    """The analyst's context block over all given ticks: mean prices of priced symbols."""
    means = mean_prices(ticks).filter(F.col("n_prices") > 0)
    return context_text(means, decimals)


def price_bars(ticks: DataFrame, duration: str = "1 hour", time: str = "timestamp") -> DataFrame:
    """Open, high, low and close price of each symbol per tumbling window, for candlestick charts.

    Rows need a symbol, a time and a known price. Of several prices at a bar's first or last instant any
    may be its open or close.
    """
    priced = ticks.filter(F.col("symbol").isNotNull() & F.col(time).isNotNull() & known_price(F.col("price")))
    bars = priced.groupBy("symbol", F.window(time, duration).alias("_bar")).agg(
        F.min_by("price", time).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", time).alias("close"),
        F.count(F.lit(1)).alias("n_prices"),
    )
    return bars.select("symbol", F.col("_bar.start").alias("bar_start"), "open", "high", "low", "close", "n_prices")
