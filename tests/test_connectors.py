"""Connector settings, table creation, SQL and the small helpers around them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from ticklake.functions.codec import coerce_ticks, with_event_time
from ticklake.operators.indicators import add_indicators, returns, sma, volatility
from ticklake.schema import STORED_TICK_COLUMNS, STORED_TICK_SCHEMA
from ticklake.sources.lakehouse import lakehouse_conf
from ticklake.sources.sql import run_sql
from ticklake.sources.tables import ensure_table


def test_lakehouse_settings(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    conf = lakehouse_conf("s3a://lake/", endpoint="http://store:9000", catalog="demo")
    assert conf["spark.sql.catalog.demo"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.demo.type"] == "hadoop"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "test-key"


def test_ensure_table_is_idempotent(spark):
    where = os.path.join(tempfile.mkdtemp(), "t")
    ensure_table(spark, "ticks_ddl_test", "parquet", where)
    ensure_table(spark, "ticks_ddl_test", "parquet", where)
    table = spark.table("ticks_ddl_test")
    assert tuple(table.columns) == STORED_TICK_COLUMNS
    assert table.count() == 0


def test_sql_errors_are_raised(spark):
    ticks = spark.createDataFrame([], STORED_TICK_SCHEMA)
    assert run_sql(spark, "SELECT count(*) AS n FROM {ticks}", ticks=ticks).first().n == 0
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT no_such_column FROM {ticks}", ticks=ticks)


def test_coerce_and_event_time(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:01", "A", "1.5", "x")], "event_time string, symbol string, price string, volume string")
    row = coerce_ticks(df).first()
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0, 1) and row.price == 1.5 and row.volume is None
    assert with_event_time(df).columns[-1] == "timestamp"


def test_single_indicator_helpers(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [((t0 + dt.timedelta(seconds=i)).isoformat(), "A", float(p), 1.0, "t", t0 + dt.timedelta(seconds=i)) for i, p in enumerate([1, 2, 3, 4, 5, 6, 7])]
    df = spark.createDataFrame(rows, STORED_TICK_SCHEMA)
    full = add_indicators(df).orderBy("timestamp").collect()
    assert [r.sma for r in sma(df).orderBy("timestamp").collect()] == [r.sma for r in full]
    assert [r.ret for r in returns(df).orderBy("timestamp").collect()] == [r.ret for r in full]
    assert [r.volatility for r in volatility(df).orderBy("timestamp").collect()] == [r.volatility for r in full]


def test_partitioned_table_prunes_on_its_column(spark):
    where = os.path.join(tempfile.mkdtemp(), "t")
    ensure_table(spark, "ticks_parts_test", "parquet", where, partitioned_by="source")
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0.isoformat(), "A", 1.0, 1.0, src, t0) for src in ("a", "b")]
    order = spark.table("ticks_parts_test").columns
    spark.createDataFrame(rows, STORED_TICK_SCHEMA).select(*order).write.insertInto("ticks_parts_test")
    filtered = spark.table("ticks_parts_test").filter("source = 'a'")
    assert filtered.count() == 1
    assert "PartitionFilters: [isnotnull(source" in filtered._jdf.queryExecution().executedPlan().toString()
