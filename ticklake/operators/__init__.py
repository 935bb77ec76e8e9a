"""DataFrame operators: quotes, indicators, aggregates, recent slices and the analyst."""

from ticklake.operators.aggregates import (
    context_text,
    latest_prices,
    market_context,
    mean_prices,
    watched_ticks,
    watchlist,
    windowed_avg,
)
from ticklake.operators.indicators import (
    add_indicators,
    full_history_indicators,
    returns,
    sma,
    volatility,
)
from ticklake.operators.recent import chronological, newest_tick, recent, series

__all__ = [
    "add_indicators",
    "chronological",
    "context_text",
    "full_history_indicators",
    "latest_prices",
    "market_context",
    "mean_prices",
    "newest_tick",
    "recent",
    "returns",
    "series",
    "sma",
    "volatility",
    "watched_ticks",
    "watchlist",
    "windowed_avg",
]
