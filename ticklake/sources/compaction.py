"""Compaction: a tick table's many small files rewritten as few large ones, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20


def in_time_order(rows: DataFrame, files: int, time: str = "timestamp") -> DataFrame:
    """`rows` in `files` partitions, ascending by `time` within and across them, NULL times last.

    Rows of one instant are cut apart by where they were read, so that a time that very many rows
    share, or a lack of times, fills no partition of its own.
    """
    place = "_place"
    while place in rows.columns:
        place += "_"
    order = F.asc_nulls_last(time)
    placed = rows.withColumn(place, F.monotonically_increasing_id())
    return placed.repartitionByRange(files, order, F.col(place)).sortWithinPartitions(order).drop(place)


def _files(spark: SparkSession, table: str) -> list[str]:
    spark.catalog.refreshTable(table)
    return sorted(spark.table(table).inputFiles())


def compact_table(spark: SparkSession, table: str, location: str, time: str = "timestamp", file_bytes: int = FILE_BYTES) -> None:
    """Write the rows of `table` in time order to the new folder `location`, then switch to it.

    `table` is an unpartitioned catalog table of plain files. Until the new files are complete, it
    reads from its old ones, and so it stays when the run fails or when rows were added meanwhile
    (an error: run it again with another folder). The old files are left in place. Iceberg tables have
    a rewrite of their own, `rewrite_data_files`.
    """
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned; compact it by partition")
    old_files = _files(spark, table)
    old = spark.table(table)
    size = old._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    in_time_order(old, size // file_bytes + 1, time).write.parquet(location)
    written = spark.read.schema(old.schema).parquet(location).count()
    if _files(spark, table) != old_files or written != spark.table(table).count():
        raise RuntimeError(f"{table} changed while it was compacted; it keeps its old files")
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
    spark.catalog.refreshTable(table)
