"""Cleaning and compacting the tick table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.operators.cleaning import clean_ticks, unusable_ticks
from ticklake.schema import STORED_TICK_SCHEMA
from ticklake.session import table_name, work_dir
from ticklake.sources import compaction
from ticklake.sources.tables import ensure_table, read_named

T0 = dt.datetime(2024, 1, 1)
NAN = float("nan")


def ticks(spark, rows):
    return spark.createDataFrame([(*row, T0) for row in rows], STORED_TICK_SCHEMA)


def test_copies_count_once_however_they_were_spelt(spark):
    same = [("2024-01-01T00:00:00", "zen", 1.0, NAN, None), ("2024-01-01 02:00:00+02:00", "\t ZEN\n", 1.0, NAN, None)]
    other = [("2024-01-01T00:00:00", "ZEN", 1.0, None, None), ("2024-01-01T00:00:00", "ZEN", 2.0, NAN, None)]
    got = clean_ticks(ticks(spark, same * 3 + other)).collect()
    assert len(got) == 3 and {r.symbol for r in got} == {"ZEN"} and {r.timestamp for r in got} == {T0}


def test_unusable_rows_are_quarantined_as_stored(spark):
    good = ("2024-01-01T00:00:00", "A", 1.0, 0.0, "x")
    bad = [
        ("n/a", "A", 1.0, 0.0, "x"), (None, "A", 1.0, 0.0, "x"), (good[0], " \r\n", 1.0, 0.0, "x"), (good[0], None, 1.0, 0.0, "x"),
        (good[0], " b", None, 0.0, "x"), (good[0], "b", NAN, 0.0, "x"), (good[0], "b", 0.0, 0.0, "x"), (good[0], "b", float("inf"), 0.0, "x"),
    ]
    rows = ticks(spark, [good, *bad])
    out = unusable_ticks(rows)
    assert out.columns == [*rows.columns, "reason"]
    assert sorted(r.reason for r in out.collect()) == ["no_price"] * 4 + ["no_symbol"] * 2 + ["no_time"] * 2
    assert out.drop("reason").exceptAll(ticks(spark, bad)).count() == 0 == ticks(spark, bad).exceptAll(out.drop("reason")).count()
    assert clean_ticks(rows).count() == 1


@pytest.fixture
def many_small_files(spark, odd):
    base = work_dir(spark, "compaction")
    table = table_name(base)
    ensure_table(spark, table, location=f"{base}/old")
    stored = read_named(spark, odd, "price_ticks").select(*STORED_TICK_SCHEMA.names)
    late = stored.limit(500).withColumn("timestamp", F.lit(None).cast("timestamp"))
    stored.unionAll(late).repartition(40).write.insertInto(table)
    return table, base


def test_compaction_keeps_every_row_in_time_order(spark, many_small_files):
    table, base = many_small_files
    before = spark.table(table)
    old, files = before.collect(), before.inputFiles()
    compaction.compact_table(spark, table, f"{base}/new", file_bytes=100_000)
    new = spark.table(table)
    assert 1 < len(new.inputFiles()) < len(files)
    assert sorted(map(repr, new.collect())) == sorted(map(repr, old))
    times = []
    for file in sorted(new.inputFiles()):
        rows = spark.read.parquet(file).select("timestamp").collect()
        assert rows
        times += [r.timestamp for r in rows]
    known = [t for t in times if t]
    assert known == sorted(known) and times[len(known):] == [None] * (len(times) - len(known))
    assert len(spark.read.schema(STORED_TICK_SCHEMA).parquet(f"{base}/old").collect()) == len(old)


def test_rows_of_one_instant_are_spread(spark):
    same = spark.range(10_000, numPartitions=4).select(F.lit(T0).alias("timestamp"), "id")
    sizes = compaction.in_time_order(same, 8).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 3_000


def test_rows_added_meanwhile_keep_the_old_files(spark, many_small_files, monkeypatch):
    table, base = many_small_files
    n, plain = spark.table(table).count(), compaction.in_time_order

    def append_first(rows, *args):
        ordered = plain(rows, *args)
        spark.table(table).limit(1).write.mode("append").parquet(f"{base}/old")
        return ordered

    monkeypatch.setattr(compaction, "in_time_order", append_first)
    with pytest.raises(RuntimeError, match="changed"):
        compaction.compact_table(spark, table, f"{base}/new")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == n + 1
