"""Latest, mean, watchlist, newest-N and the context block on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from ticklake.operators.aggregates import context_text, latest_prices, market_context, mean_prices, price_bars, watchlist, windowed_avg
from ticklake.operators.recent import recent
from ticklake.schema import COIN_SCHEMA, STORED_TICK_SCHEMA

T0 = dt.datetime(2024, 1, 1)
NAN = float("nan")


def at(s):
    return T0 + dt.timedelta(seconds=s)


def ticks(spark):
    rows = [
        (1, "A", 10.0), (2, "A", 20.0), (3, "A", None), (4, "B", 5.0), (4, "B", 7.0),
        (5, "C", NAN), (6, None, 3.0), (7, "a", 1.0), (8, "A ", 2.0),
    ]
    data = [(at(s).isoformat(), sym, p, 0.0, "test", at(s)) for s, sym, p in rows]
    data.append(("bad", "A", 99.0, 0.0, "test", None))
    return spark.createDataFrame(data, STORED_TICK_SCHEMA)


def test_latest_skips_missing_and_keeps_case(spark):
    got = {r.symbol: r.price for r in latest_prices(ticks(spark)).collect()}
    assert got["A"] == 20.0 and got["B"] in (5.0, 7.0) and got["a"] == 1.0 and got["A "] == 2.0
    assert "C" not in got and None not in got


def test_mean_counts_known_prices(spark):
    got = {r.symbol: (r.n_prices, r.avg_price) for r in mean_prices(ticks(spark)).collect()}
    assert got["A"] == (3, 43.0)
    assert got["B"] == (2, 6.0)
    assert got["C"] == (0, None)
    assert None not in got


def test_watchlist_defaults_to_zero(spark):
    coins = spark.createDataFrame(
        [("a", "A", "Alpha", 1), ("b", "B", "Beta", 2), ("c", "ZED", "Zed", 3), ("d", "D", "Delta", None)], COIN_SCHEMA
    )
    rows = {r.watch_slot: (r.symbol, r.price, r.label) for r in watchlist(latest_prices(ticks(spark)), coins).collect()}
    assert rows[1] == ("A", 20.0, "$20.00")
    assert rows[3] == ("ZED", 0.0, "$0.00")
    assert set(rows) == {1, 2, 3}


def test_recent_limit_is_global_and_nulls_last(spark):
    got = [r.timestamp for r in recent(ticks(spark), 2).collect()]
    assert sorted(got) == [at(7), at(8)]
    everything = recent(ticks(spark), 100).collect()
    assert len(everything) == 10 and everything[-1].timestamp is None


def test_context_block(spark):
    row = market_context(ticks(spark).filter("symbol in ('A', 'B')")).first()
    assert row.context == "A 43.00\nB 6.00" and row.n_symbols == 2


def test_context_of_nothing_is_one_empty_row(spark):
    empty = spark.createDataFrame([], "symbol string, avg_price double")
    rows = context_text(empty).collect()
    assert len(rows) == 1 and rows[0].context == "" and rows[0].n_symbols == 0


def test_windowed_average_ieee(spark):
    data = [
        (at(5).isoformat(), "A", 10.0, 0.0, "t", at(5)),
        (at(29).isoformat(), "A", 20.0, 0.0, "t", at(29)),
        (at(30).isoformat(), "A", 30.0, 0.0, "t", at(30)),
        (at(31).isoformat(), "A", NAN, 0.0, "t", at(31)),
        (at(40).isoformat(), None, 1.0, 0.0, "t", at(40)),
        ("x", "A", 7.0, 0.0, "t", None),
        (at(70).isoformat(), "A", None, 0.0, "t", at(70)),
    ]
    df = spark.createDataFrame(data, STORED_TICK_SCHEMA)
    got = {(r.window_start, r.symbol): r.avg_price for r in windowed_avg(df).collect()}
    assert got[(at(0), "A")] == 15.0
    assert got[(at(30), "A")] != got[(at(30), "A")]
    assert got[(at(30), None)] == 1.0
    assert got[(at(60), "A")] is None
    assert len(got) == 4


def test_price_bars(spark):
    rows = [("A", 5, 3.0), ("A", 1, 2.0), ("A", 9, 1.0), ("A", 7, 9.0), ("A", 0, NAN), ("A", 3600, 4.0), ("B", 2, float("inf")), ("B", 3, None), (None, 1, 1.0)]
    data = [(None, symbol, price, 0.0, "test", at(s)) for symbol, s, price in rows] + [(None, "A", 5.0, 0.0, "test", None)]
    got = {(r.symbol, r.bar_start): tuple(r)[2:] for r in price_bars(spark.createDataFrame(data, STORED_TICK_SCHEMA)).collect()}
    inf = float("inf")
    assert got == {("A", at(0)): (2.0, 9.0, 1.0, 1.0, 4), ("A", at(3600)): (4.0, 4.0, 4.0, 4.0, 1), ("B", at(0)): (inf, inf, inf, inf, 1)}
