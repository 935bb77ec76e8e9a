"""Per-symbol row indicators: n-row moving average, simple return and rolling volatility.

Definitions, over a symbol's rows in time order (frames count rows, not time):

* `sma`: mean of the row's price and the n-1 before it, when all n are known;
* `ret`: price / previous price - 1; NULL on the first row, when either is NULL, or when
  the previous price is 0. With `fill="pad"` both prices are first forward-filled with
  the last known price;
* `volatility`: sample standard deviation (divisor n-1) of `ret` over the row and the
  n-1 before it, when all n are known.

NaN and infinite prices count as missing. Rows with a NULL key or time are left out.

`add_indicators` runs one window per symbol; it suits small inputs such as the dashboard's newest rows.
`full_history_indicators` is the scalable form: a symbol holding a third of all rows would otherwise
sort in a single task. It cuts the rows, ordered by symbol and time, into parts of even size, computes
the windows inside each part, and repairs the first rows of every part from the last ones before it.
The result equals the single-window form row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.codec import finite_or_null
from ticklake.session import work_dir

DEFAULT_TIEBREAK = ("price", "volume", "event_time", "source")


def _with_base(df: DataFrame, w, src: str, fill: str | None) -> DataFrame:
    """`_base`: the series returns are computed on (forward-filled in pad mode)."""
    if fill == "pad":
        return df.withColumn("_base", F.last(src, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if fill is None:
        return df.withColumn("_base", F.col(src))
    raise ValueError("fill must be None or 'pad'")


def _with_indicators(df: DataFrame, w, n: int) -> DataFrame:
    """sma from `_p`, ret from `_base`, volatility from ret, all over window spec `w`."""
    frame = w.rowsBetween(-(n - 1), 0)
    df = df.withColumns(
        {
            "sma": F.when(F.count("_p").over(frame) == n, F.avg("_p").over(frame)),
            "_prev": F.lag("_base").over(w),
        }
    )
    df = df.withColumn("ret", F.when(F.col("_prev") != 0, F.try_divide(F.col("_base"), F.col("_prev")) - 1))
    return df.withColumn(
        "volatility", F.when(F.count("ret").over(frame) == n, F.stddev_samp("ret").over(frame))
    )


def _prepare(ticks: DataFrame, key: str, value: str, time: str) -> DataFrame:
    return ticks.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn(
        "_p", finite_or_null(F.col(value))
    )


def _order_cols(time: str, tiebreak: tuple[str, ...], columns: list[str]) -> list[Column]:
    return [F.col(time)] + [F.col(c) for c in tiebreak if c in columns]


def add_indicators(
    ticks: DataFrame,
    n: int = 5,
    fill: str | None = None,
    key: str = "symbol",
    value: str = "price",
    time: str = "timestamp",
    tiebreak: tuple[str, ...] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Input columns plus `sma`, `ret`, `volatility`, with one window per key."""
    out_cols = ticks.columns + ["sma", "ret", "volatility"]
    w = Window.partitionBy(key).orderBy(*_order_cols(time, tiebreak, ticks.columns))
    df = _with_base(_prepare(ticks, key, value, time), w, "_p", fill)
    return _with_indicators(df, w, n).select(*out_cols)


def sma(ticks: DataFrame, n: int = 5, **kw) -> DataFrame:
    """Input columns plus `sma`, the n-row moving average (see module doc)."""
    return add_indicators(ticks, n, **kw).drop("ret", "volatility")


def returns(ticks: DataFrame, fill: str | None = None, **kw) -> DataFrame:
    """Input columns plus `ret`, the simple return on the previous row."""
    return add_indicators(ticks, fill=fill, **kw).drop("sma", "volatility")


def volatility(ticks: DataFrame, n: int = 5, fill: str | None = None, **kw) -> DataFrame:
    """Input columns plus `volatility`, the sample deviation of the last n returns."""
    return add_indicators(ticks, n, fill, **kw).drop("sma", "ret")


def _in_parts(ticks: DataFrame, parts: int, order: list[Column], key: str) -> DataFrame:
    """Rows in about even parts of the order by key and `order`, with `_part` and `_place`.

    `_place` tells rows apart that are equal otherwise, so that no key, instant or group of copies is too
    large to be cut. The parts are written once, since all later steps have to see the same ones.
    """
    placed = ticks.withColumn("_place", F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(parts, F.col(key), *order, F.col("_place")).withColumn("_part", F.spark_partition_id())
    folder = f"{work_dir(ticks.sparkSession, 'indicators')}/parts"
    dealt.write.parquet(folder)
    return ticks.sparkSession.read.schema(dealt.schema).parquet(folder)


def _with_carried_base(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """`_base` forward-filled over the parts: each hands its last known price of a key to those after it."""
    last = F.max_by("_p", F.when(F.col("_p").isNotNull(), F.struct(*order)))
    ends = df.groupBy(key, "_part").agg(last.alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(carried, [key, "_part"]).withColumn("_base", F.coalesce(F.last("_p", ignorenulls=True).over(so_far), "_carried"))


def full_history_indicators(
    ticks: DataFrame,
    n: int = 5,
    fill: str | None = None,
    target_rows: int = 2_000_000,
    key: str = "symbol",
    value: str = "price",
    time: str = "timestamp",
    tiebreak: tuple[str, ...] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Input columns plus `sma`, `ret`, `volatility` over each key's whole history.

    A table of up to `target_rows` rows needs one window per key. A larger one is cut into parts of
    about that size, whatever key, instant or copies its rows belong to (see module doc).
    """
    parts = ticks.count() // target_rows + 1
    if parts == 1:
        return add_indicators(ticks, n, fill, key, value, time, tiebreak)
    out_cols = ticks.columns + ["sma", "ret", "volatility"]
    order = _order_cols(time, tiebreak, ticks.columns)
    df = _in_parts(_prepare(ticks, key, value, time), parts, order, key)
    order = order + [F.col("_place")]
    w = Window.partitionBy(key, "_part").orderBy(*order)
    df = _with_carried_base(df, key, order) if fill == "pad" else _with_base(df, w, "_p", fill)

    # Inside each part; the first n rows of a key lack those before them.
    rows = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    inside = _with_indicators(df.withColumns({"_rn": F.row_number().over(w), "_rows": rows}), w, n)
    head = F.col("_rn") <= n
    tail = F.col("_rows") - F.col("_rn") < n

    # The ends of all parts, at most 2 n rows of a key from each, put together in order.
    ends = inside.filter(head | tail).drop("sma", "_prev", "ret", "volatility")
    repaired = _with_indicators(ends, Window.partitionBy(key).orderBy("_part", "_rn"), n).filter(head)
    return inside.filter(~head).select(*out_cols).unionByName(repaired.select(*out_cols))
