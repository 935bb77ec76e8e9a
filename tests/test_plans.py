"""Plan shapes that matter at scale: pruning, pushdown, shuffles and where Python runs."""

from __future__ import annotations

import pytest

from ticklake.operators.indicators import full_history_indicators
from ticklake.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "full_history_indicators",
        "windowed_avg",
        "latest_prices",
        "mean_prices",
        "watchlist_prices",
        "market_context",
        "market_dashboard",
        "dashboard_tiles",
        "retime_ticks",
        "republish_ticks",
        "malformed_messages",
        "quotes_to_ticks_truncate",
    ],
)
def test_batch_jobs_run_without_python(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_dashboard_indicators_need_no_shuffle(spark, sf001):
    text = plan(jobs.market_dashboard(spark, sf001))
    assert "Exchange" not in text
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(timestamp" in text


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    text = plan(jobs.latest_prices(spark, sf001))
    assert "partial_max_by" in text
    assert "ReadSchema: struct<symbol:string,price:double,timestamp:timestamp>" in text


def test_watchlist_reads_only_watched_symbols_before_aggregating(spark, sf001):
    text = plan(jobs.watchlist_prices(spark, sf001))
    assert "LeftSemi" in text


def test_quote_parsing_needs_no_keyed_shuffle(spark, sf001):
    # A small input is only dealt round-robin over the cores; nothing is grouped or sorted.
    text = plan(jobs.quotes_to_ticks_truncate(spark, sf001))
    assert "hashpartitioning" not in text and "rangepartitioning" not in text and "SinglePartition" not in text


def test_history_indicators_split_hot_symbols_into_parts(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet")
    text = plan(full_history_indicators(ticks, target_rows=500))
    assert "hashpartitioning(symbol" in text and "_part" in text


def test_history_indicators_use_one_window_when_the_table_is_small(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet")
    assert "_part" not in plan(full_history_indicators(ticks, target_rows=10**9))
