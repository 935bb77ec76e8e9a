"""The market dashboard: newest ticks with indicators, watchlist tiles, chart series and
the analyst's answers, as one lazy plan of DataFrames.

The newest N rows are chosen by stored timestamp across all symbols (a top-k, no
shuffle), then re-timed from their event_time text read as UTC. Indicators warm up inside
that slice; older history is ignored, so the page shows what its own rows support.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import known_price
from ticklake.functions.timeparse import parse_event_time
from ticklake.operators.aggregates import context_text, latest_prices, mean_prices, watchlist
from ticklake.operators.analyst import build_prompts, demo_answers, demo_summary_text
from ticklake.operators.indicators import add_indicators
from ticklake.operators.recent import recent, series


def recent_rows(ticks: DataFrame, n: int = 200) -> DataFrame:
    """The `n` newest stored ticks, NULL timestamps last, as stored."""
    return recent(ticks, n)


def retimed(ticks: DataFrame) -> DataFrame:
    """Ticks with `timestamp` re-derived from event_time read as UTC."""
    return ticks.withColumn("timestamp", parse_event_time(F.col("event_time")))


def dashboard_rows(ticks: DataFrame, n: int = 200, recent_slice: DataFrame | None = None) -> DataFrame:
    """The newest `n` rows, re-timed, with per-symbol sma, ret and volatility."""
    slice_ = recent_slice if recent_slice is not None else recent_rows(ticks, n)
    return add_indicators(retimed(slice_))


def dashboard_tiles(ticks: DataFrame, coins: DataFrame, n: int = 200, recent_slice: DataFrame | None = None) -> DataFrame:
    """Latest price of each watchlist coin among the newest rows, 0.0 when absent, with label."""
    slice_ = recent_slice if recent_slice is not None else recent_rows(ticks, n)
    return watchlist(latest_prices(retimed(slice_)), coins)


def recent_context(ticks: DataFrame, n: int = 200) -> DataFrame:
    """Context block: per-symbol mean of known prices over the newest rows (stored times)."""
    means = mean_prices(recent_rows(ticks, n)).filter(F.col("n_prices") > 0)
    return context_text(means)


@dataclass
class Dashboard:
    rows: DataFrame
    tiles: DataFrame
    price_series: DataFrame
    volume_series: DataFrame
    volatility_series: DataFrame


def dashboard(ticks: DataFrame, coins: DataFrame, n: int = 200) -> Dashboard:
    """Every output of the page, all from one newest-`n` slice (one cut, one narrow scan)."""
    slice_ = recent_rows(ticks, n)
    rows = dashboard_rows(ticks, n, slice_)
    return Dashboard(
        rows=rows,
        tiles=dashboard_tiles(ticks, coins, n, slice_),
        price_series=series(rows, "price", "sma"),
        volume_series=series(rows, "volume"),
        volatility_series=series(rows, "volatility"),
    )


def analyst_prompts(ticks: DataFrame, questions: DataFrame, n: int = 200) -> DataFrame:
    """One prompt per question, built on the newest rows' mean prices."""
    return build_prompts(questions, recent_context(ticks, n))


def demo_market_summary(ticks: DataFrame, coins: DataFrame, questions: DataFrame, n: int = 200) -> DataFrame:
    """Every question answered with the fixed demo text, quoting watch slot 1's tile price."""
    return demo_answers(questions, demo_summary_text(dashboard_tiles(ticks, coins, n), coins))


def priced(ticks: DataFrame) -> DataFrame:
    """Ticks whose price is neither NULL nor NaN."""
    return ticks.filter(known_price(F.col("price")))
