"""The command line drives the same jobs: storage from a capture, then batch ingest."""

from __future__ import annotations

import os
import tempfile

from ticklake.cli import main
from ticklake.schema import STORED_TICK_COLUMNS


def test_storage_command_loads_a_capture(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    spark.read.parquet(os.path.join(sf0001, "tick_messages.parquet")).write.parquet(f"{base}/topic")
    args = ["storage", "--capture", f"{base}/topic", "--table", "ticks_cli_test", "--path", f"{base}/table"]
    main(args + ["--checkpoint", f"{base}/cp", "--available-now"])
    table = spark.table("ticks_cli_test")
    assert tuple(table.columns) == STORED_TICK_COLUMNS
    assert table.count() == spark.read.parquet(f"{base}/topic").count()


def test_ingest_command_publishes_to_a_capture(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    main(["ingest", "--responses", os.path.join(sf0001, "quote_responses.parquet"), "--capture-out", f"{base}/out"])
    records = spark.read.parquet(f"{base}/out")
    assert records.filter("key is not null").count() == 0
    assert records.count() > 0


def test_republish_command_round_trips(spark, sf0001):
    from ticklake.functions.codec import decode_ticks

    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    ticks = os.path.join(sf0001, "price_ticks.parquet")
    main(["republish", "--ticks", ticks, "--capture-out", f"{base}/out"])
    back = decode_ticks(spark.read.parquet(f"{base}/out")).select("event_time", "symbol", "price", "volume", "source")
    original = spark.read.parquet(ticks).select("event_time", "symbol", "price", "volume", "source")
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0


def test_dashboard_command_writes_every_output(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    main(["dashboard", "--ticks", os.path.join(sf0001, "price_ticks.parquet"), "--coins", os.path.join(sf0001, "coins.parquet"), "--out", f"{base}/board"])
    assert spark.read.parquet(f"{base}/board/rows").count() > 0
    assert spark.read.parquet(f"{base}/board/tiles").count() == 3
    assert spark.read.parquet(f"{base}/board/volatility_series").columns == ["timestamp", "clock", "symbol", "volatility"]


def test_storage_command_into_a_partitioned_table(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    spark.read.parquet(os.path.join(sf0001, "tick_messages.parquet")).write.parquet(f"{base}/topic")
    main(["storage", "--capture", f"{base}/topic", "--table", "ticks_cli_parts", "--path", f"{base}/table",
          "--partitioned-by", "source", "--checkpoint", f"{base}/cp", "--available-now"])
    table = spark.table("ticks_cli_parts")
    assert sorted(table.columns) == sorted(STORED_TICK_COLUMNS)
    assert table.count() == spark.read.parquet(f"{base}/topic").count()


def test_windowed_and_latest_commands(spark, sf0001):
    from ticklake.streaming import latest, windowed

    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    spark.read.parquet(os.path.join(sf0001, "tick_messages.parquet")).write.parquet(f"{base}/topic")
    main(["windowed", "--capture", f"{base}/topic", "--checkpoint", f"{base}/cp-w", "--log", f"{base}/log", "--available-now"])
    log = windowed.update_log(spark.read.parquet(f"{base}/log"))
    assert log.count() > 0
    main(["latest", "--capture", f"{base}/topic", "--checkpoint", f"{base}/cp-l", "--out", f"{base}/latest", "--available-now"])
    assert latest.current_latest(spark.read.parquet(f"{base}/latest")).count() > 0


def test_clean_and_compact_commands(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ticklake-cli-")
    ticks = spark.read.parquet(os.path.join(sf0001, "price_ticks.parquet"))
    main(["clean", "--ticks", os.path.join(sf0001, "price_ticks.parquet"), "--out", base])
    assert 0 < spark.read.parquet(f"{base}/quarantine").count() < ticks.count() - spark.read.parquet(f"{base}/ticks").count() + 1
    ticks.repartition(9).write.option("path", f"{base}/old").saveAsTable("ticks_cli_compact")
    main(["compact", "--table", "ticks_cli_compact", "--path", f"{base}/new"])
    assert len(spark.table("ticks_cli_compact").inputFiles()) == 1 and spark.table("ticks_cli_compact").count() == ticks.count()
