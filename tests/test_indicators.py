"""Indicators: hand-worked series, and the form cut into parts against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ticklake.operators.indicators import _in_parts, _order_cols, _prepare, add_indicators, full_history_indicators
from ticklake.schema import STORED_TICK_SCHEMA

T0 = dt.datetime(2024, 1, 1)
NAN = float("nan")

# Three interleaved series: a plain one, one with a zero price, one with a gap.
SERIES = {
    "A": [100, 102, 101, 105, 110, 99, 99],
    "Z": [10, 0, 5, 5, 5, 5, 5, 5],
    "N": [10, 11, None, 12, 13, 14, 15, 16, 17],
}


def ticks(spark, series=SERIES, step=1):
    rows = []
    for i in range(max(len(v) for v in series.values())):
        for k, (sym, prices) in enumerate(series.items()):
            if i < len(prices):
                t = T0 + dt.timedelta(seconds=step * (3 * i + k))
                p = prices[i]
                rows.append((t.isoformat(), sym, None if p is None else float(p), 1.0, "test", t))
    return spark.createDataFrame(rows, STORED_TICK_SCHEMA)


def by_symbol(df):
    out = {}
    for r in df.orderBy("timestamp").collect():
        out.setdefault(r.symbol, []).append((r.sma, r.ret, r.volatility))
    return out


def r6(v):
    return None if v is None else round(v, 6)


def column(rows, i):
    return [r6(r[i]) for r in rows]


@pytest.mark.parametrize("cut", [False, True])
def test_worked_series(spark, cut):
    df = ticks(spark)
    out = full_history_indicators(df, target_rows=4) if cut else add_indicators(df)
    got = by_symbol(out)
    assert column(got["A"], 1) == [None, 0.02, -0.009804, 0.039604, 0.047619, -0.1, 0.0]
    assert column(got["A"], 0) == [None, None, None, None, 103.6, 103.4, 102.8]
    assert column(got["A"], 2) == [None] * 5 + [0.059856, 0.058801]
    assert column(got["Z"], 1) == [None, -1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert column(got["Z"], 0) == [None] * 4 + [5.0, 4.0, 5.0, 5.0]
    assert column(got["Z"], 2) == [None] * 7 + [0.0]
    assert column(got["N"], 1) == [None, 0.1, None, None, 0.083333, 0.076923, 0.071429, 0.066667, 0.0625]
    assert column(got["N"], 0) == [None] * 7 + [14.0, 15.0]
    assert column(got["N"], 2) == [None] * 8 + [0.008239]


@pytest.mark.parametrize("cut", [False, True])
def test_pad_fills_returns(spark, cut):
    df = ticks(spark)
    out = full_history_indicators(df, fill="pad", target_rows=4) if cut else add_indicators(df, fill="pad")
    got = by_symbol(out)
    assert column(got["N"], 2) == [None] * 5 + [0.040195, 0.036792, 0.009589, 0.008239]
    assert column(got["N"], 1)[2] == 0.0


def price_order(p):
    """Spark's ascending order: NULL first, NaN after every number."""
    if p is None:
        return (0, 0.0)
    if math.isnan(p):
        return (2, 0.0)
    return (1, p)


def model(rows, n=5, pad=False):
    """Plain-Python indicators over (symbol, t, price) rows, ordered by (t, price)."""
    out = {}
    for sym in {r[0] for r in rows}:
        rs = sorted((r for r in rows if r[0] == sym), key=lambda r: (r[1], price_order(r[2])))
        p = [None if x[2] is None or not math.isfinite(x[2]) else x[2] for x in rs]
        f, last = [], None
        for v in p:
            last = v if v is not None else last
            f.append(last if pad else v)
        ret = [None] + [f[i] / f[i - 1] - 1 if f[i] is not None and f[i - 1] not in (None, 0) else None for i in range(1, len(p))]
        res = []
        for i in range(len(p)):
            w = p[max(0, i - n + 1) : i + 1]
            sma = sum(w) / n if len(w) == n and None not in w else None
            rw = ret[max(0, i - n + 1) : i + 1]
            vol = None
            if len(rw) == n and None not in rw:
                m = sum(rw) / n
                vol = math.sqrt(sum((x - m) ** 2 for x in rw) / (n - 1))
            res.append((rs[i][1], rs[i][2], sma, ret[i], vol))
        out[sym] = res
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("pad", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_parts_equal_model_on_random_gappy_series(spark, pad, seed):
    rnd = random.Random(seed)
    rows = []
    for sym, n_rows in (("HOT", 400), ("COLD", 30), ("RARE", 3)):
        t = 0
        for _ in range(n_rows):
            t += rnd.choice([1, 1, 2, 5, 40, 300])
            price = rnd.choice([None, NAN, float("inf"), 0.0] + [round(rnd.uniform(1, 9), 2)] * 20)
            rows.append((sym, t, price))
            if rnd.random() < 0.05:
                rows.append((sym, t, price))
    data = [
        (None, s, p, 1.0, "test", T0 + dt.timedelta(seconds=t)) for s, t, p in rows
    ] + [(None, None, 1.0, 1.0, "test", T0), (None, "HOT", 1.0, 1.0, "test", None)]
    df = spark.createDataFrame(data, STORED_TICK_SCHEMA)
    want = model(rows, pad=pad)
    for target in (3, 20, 150):
        got = full_history_indicators(df, fill="pad" if pad else None, target_rows=target)
        assert got.count() == len(rows)
        for sym, expected in want.items():
            rows_got = [
                (int((r.timestamp - T0).total_seconds()), r.price, r.sma, r.ret, r.volatility)
                for r in got.filter(got.symbol == sym).collect()
            ]
            assert grouped(rows_got).keys() == grouped(expected).keys()
            for key, values in grouped(rows_got).items():
                other = grouped(expected)[key]
                assert len(values) == len(other)
                for a, b in zip(values, other):
                    assert all(close(x, y) for x, y in zip(a, b)), (sym, target, key, values, other)


def grouped(rows):
    """Indicator triples per (time, price): duplicates may come in either order."""
    out = {}
    for t, price, *rest in rows:
        out.setdefault((t, price_order(price)), []).append(tuple(rest))
    return {k: sorted(v, key=lambda x: [(y is None, y or 0.0) for y in x]) for k, v in out.items()}


@pytest.mark.parametrize("pad", [False, True])
def test_parts_equal_plain_windows(spark, sf001, pad):
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet")
    fill = "pad" if pad else None
    split = full_history_indicators(ticks, fill=fill, target_rows=300)
    plain = add_indicators(ticks, fill=fill)
    rounded = [F.round(c, 9).alias(c) for c in ("sma", "ret", "volatility")]
    cols = ["event_time", "symbol", "price", "volume", "source", "timestamp"]
    assert split.count() == plain.count()
    assert split.select(*cols, *rounded).exceptAll(plain.select(*cols, *rounded)).count() == 0


@pytest.mark.parametrize("pad", [False, True])
def test_copies_equal_plain_windows(spark, pad):
    # A copy group holding most of one symbol's rows, plus copies of a null price.
    rows = []
    for i in range(40):
        t = T0 + dt.timedelta(seconds=i)
        price = None if i % 7 == 3 else float(1 + i % 5)
        rows.append((t.isoformat(), "HOT", price, 1.0, "test", t))
        rows.append((t.isoformat(), "COLD", float(i), 1.0, "test", t))
    burst = T0 + dt.timedelta(seconds=20, milliseconds=500)
    rows += [(burst.isoformat(), "HOT", 9.5, 2.0, "test", burst)] * 2500
    rows += [(burst.isoformat(), "HOT", None, 2.0, "test", burst)] * 7
    df = spark.createDataFrame(rows, STORED_TICK_SCHEMA)
    fill = "pad" if pad else None
    plain = add_indicators(df, fill=fill)
    for target in (40, 700):
        got = full_history_indicators(df, fill=fill, target_rows=target)
        rounded = [F.round(c, 9).alias(c) for c in ("sma", "ret", "volatility")]
        cols = ["event_time", "symbol", "price", "volume", "source", "timestamp"]
        assert got.count() == plain.count()
        assert got.select(*cols, *rounded).exceptAll(plain.select(*cols, *rounded)).count() == 0


@pytest.mark.parametrize("pad", [False, True])
def test_a_symbol_without_prices_and_one_full_instant(spark, pad):
    rows = [(None, "NONE", None, float(i), "test", T0 + dt.timedelta(seconds=i)) for i in range(900)]
    rows += [(None, "ONCE", float(1 + i % 17), float(i), "test", T0) for i in range(900)]
    df = spark.createDataFrame(rows, STORED_TICK_SCHEMA)
    fill = "pad" if pad else None
    got, plain = (f(df, fill=fill, **kw) for f, kw in ((full_history_indicators, {"target_rows": 100}), (add_indicators, {})))
    rounded = [F.round(c, 9).alias(c) for c in ("sma", "ret", "volatility")]
    assert got.count() == len(rows)
    assert got.select("symbol", "volume", *rounded).exceptAll(plain.select("symbol", "volume", *rounded)).count() == 0


def test_no_part_grows_with_a_key_an_instant_or_copies(spark):
    same = [(T0.isoformat(), "HOT", 1.0, 1.0, "test", T0)] * 5000
    prepared = _prepare(spark.createDataFrame(same, STORED_TICK_SCHEMA), "symbol", "price", "timestamp")
    order = _order_cols("timestamp", ("price", "volume"), prepared.columns)
    sizes = [r["count"] for r in _in_parts(prepared, 10, order, "symbol").groupBy("_part").count().collect()]
    assert sum(sizes) == 5000 and len(sizes) == 10 and max(sizes) < 1500


def burst_ticks(spark):
    # A made-up burst: 3,000 distinct HOT rows inside ten seconds, on top of steady ticks.
    rows = []
    for i in range(2000):
        t = T0 + dt.timedelta(seconds=i)
        rows.append((t.isoformat(), "HOT", float(1 + (i * 7) % 11), 1.0, "test", t))
        if i % 4 == 0:
            rows.append((t.isoformat(), "COLD", float(i % 5) or None, 1.0, "test", t))
    for j in range(3000):
        t = T0 + dt.timedelta(seconds=1000, microseconds=3333 * j)
        rows.append((t.isoformat(), "HOT", float(2 + (j * 3) % 13), 1.0, "test", t))
    return spark.createDataFrame(rows, STORED_TICK_SCHEMA)


@pytest.mark.parametrize("pad", [False, True])
def test_split_bursts_equal_plain_windows(spark, pad):
    df = burst_ticks(spark)
    fill = "pad" if pad else None
    got = full_history_indicators(df, fill=fill, target_rows=200)
    plain = add_indicators(df, fill=fill)
    rounded = [F.round(c, 9).alias(c) for c in ("sma", "ret", "volatility")]
    cols = ["event_time", "symbol", "price", "volume", "source", "timestamp"]
    assert got.count() == plain.count()
    assert got.select(*cols, *rounded).exceptAll(plain.select(*cols, *rounded)).count() == 0
