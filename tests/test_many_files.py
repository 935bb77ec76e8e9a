"""Streaming jobs give the same rows from a table of one file and from a folder of several."""

from __future__ import annotations

import os

import pytest

from ticklake.plans import jobs
from ticklake.sources.tables import read_raw_files
from ticklake.schema import TICK_SCHEMA
from ticklake.streaming import windowed
from ticklake.operators.recent import chronological, newest_tick

JOBS = [
    "tick_storage", "tick_backfill", "message_inspect", "windowed_price_stream", "stream_latest_prices", "quote_stream_ingest",
]


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("many-files")
    for name in ("tick_messages", "quote_responses"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows(spark, sf0001, many_files, name):
    one, many = (getattr(jobs, name)(spark, folder) for folder in (sf0001, many_files))
    text = lambda rows: sorted(str(tuple(r)) for r in rows.collect())
    assert text(many) == text(one) != []


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_files(spark, str(tmp_path / "none"), schema=TICK_SCHEMA)


def test_console_prints_every_update(spark, capsys):
    rows = spark.range(50).selectExpr("id window_start", "'A' symbol")
    windowed._emit(None, True)(rows, 3)
    assert len(capsys.readouterr().out.splitlines()) == 51


def test_newest_and_chronological_rows(spark):
    rows = [(2, "b"), (None, "x"), (3, "c"), (1, "a")]
    ticks = spark.createDataFrame(rows, "timestamp int, symbol string").selectExpr("timestamp_seconds(timestamp) timestamp", "symbol")
    assert [r.symbol for r in newest_tick(ticks).collect()] == ["c"]
    assert [r.symbol for r in chronological(ticks.where("timestamp is not null")).collect()] == ["a", "b", "c"]
