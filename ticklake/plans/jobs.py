"""Runnable jobs over a folder of tables, each `(spark, folder) -> DataFrame`.

The folder holds the tables as `<name>.parquet`: `price_ticks` (stored ticks),
`tick_messages` (a captured topic), `quote_responses`, `coins` and `analyst_questions`.
Streaming jobs read the same files as a stream, run until caught up, write to their sink
under the session's checkpoint folder, and return what the sink holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import aggregates, cleaning, indicators, questions, quotes
from ticklake.operators.recent import chronological, newest_tick as newest_row, series
from ticklake.operators.analyst import ChatClient, OpenAIChatFactory, answer_once
from ticklake.plans import dashboard as dash
from ticklake.schema import (
    CAPTURED_QUOTE_SCHEMA,
    LATEST_SNAPSHOT_SCHEMA,
    QUOTE_TICK_COLUMNS,
    STORED_TICK_COLUMNS,
    STORED_TICK_SCHEMA,
    WINDOW_LOG_SCHEMA,
)
from ticklake.session import setting, table_name, work_dir
from ticklake.sources.compaction import compact_table
from ticklake.sources.sql import run_sql
from ticklake.sources.tables import ensure_table, read_named, read_output, read_raw_files, read_ticks, spread, table_path
from ticklake.sources.topic import read_capture_stream
from ticklake.streaming.ingest import republish
from ticklake.streaming import ingest, inspect, latest, storage, windowed

TICKS = "price_ticks"
MESSAGES = "tick_messages"
RESPONSES = "quote_responses"
COINS = "coins"
QUESTIONS = "analyst_questions"

TOPIC = "quote_ticks"
QUOTE_SOURCE = "quote_api"

# A per-symbol activity summary, the default statement of `sql_over_ticks`.
TICK_ACTIVITY_SQL = """
SELECT symbol,
       count(*)         AS n_ticks,
       count(price)     AS n_prices,
       min(timestamp)   AS first_seen,
       max(timestamp)   AS last_seen
FROM {ticks}
GROUP BY symbol
"""


def _state_partitions(spark: SparkSession) -> int:
    # One state partition per core: these runs replay a capture once, start to finish.
    return spark.sparkContext.defaultParallelism


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, TICKS)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    # Parsing bodies is the costly part; spread a few large row groups over all cores.
    return spread(read_named(spark, folder, RESPONSES))


def full_history_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored tick with its symbol's 5-row SMA, return and 5-return volatility."""
    return indicators.full_history_indicators(_ticks(spark, folder))


def full_history_indicators_pad(spark: SparkSession, folder: str) -> DataFrame:
    """As `full_history_indicators`, with returns on forward-filled prices."""
    return indicators.full_history_indicators(_ticks(spark, folder), fill="pad")


def windowed_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per symbol in 30-second tumbling windows over the whole table."""
    return aggregates.windowed_avg(_ticks(spark, folder), "30 seconds")


def hourly_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per symbol in one-hour tumbling windows over the whole table."""
    return aggregates.windowed_avg(_ticks(spark, folder), "1 hour")


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known price of every symbol."""
    return aggregates.latest_prices(_ticks(spark, folder))


def mean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known price and number of priced ticks of every symbol."""
    return aggregates.mean_prices(_ticks(spark, folder))


def watchlist_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price of each watchlist coin over all ticks, 0.0 when never priced."""
    coins = read_named(spark, folder, COINS)
    watched = aggregates.watched_ticks(_ticks(spark, folder), coins)
    return aggregates.watchlist(aggregates.latest_prices(watched), coins)


def market_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol mean prices over all ticks as one text block."""
    return aggregates.market_context(_ticks(spark, folder))


def market_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 200 ticks, re-timed, with per-symbol indicators."""
    return dash.dashboard_rows(_ticks(spark, folder))


def dashboard_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist tiles over the newest 200 ticks."""
    return dash.dashboard_tiles(_ticks(spark, folder), read_named(spark, folder, COINS))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's price chart: time, clock label, symbol, price and SMA."""
    return dash.dashboard(_ticks(spark, folder), read_named(spark, folder, COINS)).price_series


def demo_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every analyst question answered with the fixed demo summary."""
    return dash.demo_market_summary(
        _ticks(spark, folder), read_named(spark, folder, COINS), read_named(spark, folder, QUESTIONS)
    )


def analyst_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The prompt each analyst question would send to the model."""
    return dash.analyst_prompts(_ticks(spark, folder), read_named(spark, folder, QUESTIONS))


def market_analyst(
    spark: SparkSession,
    folder: str,
    factory: Callable[[], ChatClient] | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Answer every stored question with a model, prompting with the newest 200 ticks' mean
    prices; answers are written once to `out_path` and read back.

    Without a `factory` the OpenAI chat client is used, which refuses to start without
    credentials, before any Spark job runs.
    """
    factory = factory or OpenAIChatFactory()
    prompts = dash.analyst_prompts(_ticks(spark, folder), read_named(spark, folder, QUESTIONS))
    out_path = out_path or f"{work_dir(spark, 'market_analyst')}/answers"
    return answer_once(spark, prompts, factory, out_path)


def retime_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks with `timestamp` re-derived from event_time as UTC."""
    return dash.retimed(_ticks(spark, folder)).select(*STORED_TICK_COLUMNS)


def republish_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Replay stored ticks onto a topic, one unkeyed message per row; returns the values
    as published."""
    capture = f"{work_dir(spark, 'republish')}/topic"
    republish(_ticks(spark, folder), capture, TOPIC)
    return spark.read.parquet(capture).select("value")


def raw_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file of the tick table read directly, ignoring table metadata."""
    return read_raw_files(spark, table_path(folder, TICKS), schema=STORED_TICK_SCHEMA)


def sql_over_ticks(spark: SparkSession, folder: str, statement: str = TICK_ACTIVITY_SQL) -> DataFrame:
    """A SQL statement over the stored tick table (errors raised)."""
    return run_sql(spark, statement, ticks=read_ticks(spark, table_path(folder, TICKS)))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Captured messages that decode to an all-NULL tick."""
    return inspect.malformed_messages(read_named(spark, folder, MESSAGES))


def quotes_to_ticks_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Responses to ticks where the first bad quote also drops the rest of its response."""
    return quotes.quotes_to_ticks(_responses(spark, folder), QUOTE_SOURCE, on_error="truncate")


def rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest responses, writing the quarantine list of dropped responses and quotes next
    to the topic output; returns the quarantine table."""
    base = work_dir(spark, "rejected_quotes")
    ingest.publish_quotes(_responses(spark, folder), f"{base}/topic", TOPIC, QUOTE_SOURCE, quarantine=f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one tick message per valid quote; returns the published ticks read back."""
    capture = work_dir(spark, "quote_topic")
    ingest.publish_quotes(_responses(spark, folder), capture, TOPIC, QUOTE_SOURCE)
    return ingest.decode_quote_messages(spark.read.parquet(capture)).select(*QUOTE_TICK_COLUMNS)


def quote_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish quotes as responses land (run until caught up); returns the topic's ticks."""
    base = work_dir(spark, "quote_stream_ingest")
    responses = ingest.read_responses_stream(spark, f"{folder}/{RESPONSES}.parquet*")
    query = ingest.start_quote_ingest(
        responses, f"{base}/topic", TOPIC, QUOTE_SOURCE, f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    topic = read_output(spark, f"{base}/topic", CAPTURED_QUOTE_SCHEMA)
    return ingest.decode_quote_messages(topic).select(*QUOTE_TICK_COLUMNS)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The captured topic as a stream, be the table one file or a folder of many."""
    return read_capture_stream(spark, f"{folder}/{MESSAGES}.parquet*")


def _store_stream(spark: SparkSession, records: DataFrame, base: str, table: str | None = None) -> DataFrame:
    """Run the storage stream until caught up into a (created if absent) tick table."""
    table = table or table_name(base)
    storage.backfill_ticks(spark, records, f"{base}/checkpoint", table=table, path=f"{base}/table")
    return spark.table(table)


def tick_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the captured topic as a stream into the tick table; returns the table."""
    base = work_dir(spark, "tick_storage")
    return _store_stream(spark, _message_stream(spark, folder), base)


def tick_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole capture once, then confirm a second pass on the same progress adds
    nothing; returns the table."""
    base = work_dir(spark, "tick_backfill")
    table = _store_stream(spark, _message_stream(spark, folder), base)
    again = storage.backfill_ticks(
        spark,
        _message_stream(spark, folder),
        f"{base}/checkpoint",
        table=table_name(base),
        path=f"{base}/table",
    )
    added = sum(p.numInputRows for p in again.recentProgress)
    if added:
        raise RuntimeError(f"a repeated backfill read {added} rows again")
    return table


def quotes_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Responses -> published tick messages -> checkpointed storage stream -> tick table."""
    base = work_dir(spark, "quotes_to_table")
    ingest.publish_quotes(_responses(spark, folder), f"{base}/topic", TOPIC, QUOTE_SOURCE)
    records = read_capture_stream(spark, f"{base}/topic")
    return _store_stream(spark, records, base)


def windowed_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    """30-second windowed averages over the captured topic as a stream; each window's
    final value."""
    base = work_dir(spark, "windowed_price_stream")
    ticks = storage.stored_ticks(_message_stream(spark, folder))
    query = windowed.start_windowed_stream(
        windowed.windowed_price_stream(ticks),
        checkpoint=f"{base}/checkpoint",
        log_path=f"{base}/updates",
        console=False,
        available_now=True,
        state_partitions=_state_partitions(spark),
    )
    query.awaitTermination()
    return windowed.final_windows(windowed.update_log(read_output(spark, f"{base}/updates", WINDOW_LOG_SCHEMA)))


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price per symbol kept from the captured topic as a stream."""
    base = work_dir(spark, "stream_latest_prices")
    ticks = storage.stored_ticks(_message_stream(spark, folder))
    query = latest.start_latest_prices(
        latest.latest_prices_stream(ticks),
        f"{base}/checkpoint",
        f"{base}/latest",
        available_now=True,
        state_partitions=_state_partitions(spark),
    )
    query.awaitTermination()
    return latest.current_latest(read_output(spark, f"{base}/latest", LATEST_SNAPSHOT_SCHEMA))


def message_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured message as raw text and schemaless JSON, via a stream."""
    base = work_dir(spark, "message_inspect")
    view = inspect.inspect_messages(_message_stream(spark, folder))
    writer = view.writeStream.format("parquet").option("path", f"{base}/out").option("checkpointLocation", f"{base}/checkpoint")
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return read_output(spark, f"{base}/out", view.schema)


def newest_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The single newest stored tick."""
    return newest_row(_ticks(spark, folder))


def question_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Price when asked, price a day earlier and the change, for every coin a question names."""
    return questions.question_price_moves(
        read_named(spark, folder, QUESTIONS), read_named(spark, folder, COINS), _ticks(spark, folder)
    )


def clean_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned ticks to a table of their own and the unusable rows to quarantine;
    returns the cleaned table."""
    base = work_dir(spark, "clean_ticks")
    cleaning.unusable_ticks(_ticks(spark, folder)).write.parquet(f"{base}/quarantine")
    cleaning.clean_ticks(_ticks(spark, folder)).write.parquet(f"{base}/ticks")
    return spark.read.parquet(f"{base}/ticks")


def compact_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored ticks as a table, compact it, and return its rows in time order.

    The files under `folder` stay as they are; the table reads from the new ones.
    """
    base = work_dir(spark, "compact_ticks")
    table = table_name(base)
    ensure_table(spark, table, location=table_path(folder, TICKS))
    compact_table(spark, table, f"{base}/ticks")
    return chronological(spark.table(table))


def quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each requested coin was quoted, and how old its quotes were."""
    return quotes.quote_coverage(_responses(spark, folder))


def volume_volatility_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's volume and volatility charts over the newest 200 ticks, in time order."""
    rows = series(dash.dashboard_rows(_ticks(spark, folder)), "volume", "volatility")
    return chronological(rows).withColumnRenamed("clock", "label").select("timestamp", "label", "symbol", "volume", "volatility")


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close price of every symbol."""
    return aggregates.price_bars(_ticks(spark, folder))
