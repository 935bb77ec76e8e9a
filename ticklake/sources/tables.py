"""Tick tables: reading through the table, reading raw files, and idempotent creation."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.schema import STORED_TICK_DDL


def table_path(folder: str, name: str) -> str:
    """Location of a Parquet table `name` kept as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def read_ticks(spark: SparkSession, table_or_path: str) -> DataFrame:
    """Stored ticks through the table: a catalog name, or a Parquet location.

    A folder written by a streaming file sink is read through its commit log, so files
    that were never committed (orphans of failed or replaced writes) are not seen.
    """
    if "/" in table_or_path or ":" in table_or_path:
        return spark.read.parquet(table_or_path)
    return spark.table(table_or_path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def has_commit_log(spark: SparkSession, table: str) -> bool:
    """Whether the folder of a catalog table holds the commit log of a streaming file sink."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return _is_dir(spark, f"{described.data_type}/_spark_metadata")


def read_raw_files(
    spark: SparkSession, location: str, file_glob: str = "*.parquet", schema: StructType | None = None
) -> DataFrame:
    """Every Parquet data file under a table folder (or the one file), recursively,
    ignoring any table metadata.

    Unlike `read_ticks` it also sees files that the table never committed (orphans of
    failed or replaced writes); use it to inspect a folder, not to analyse ticks. With
    `schema`, a folder without data files reads as empty instead of failing.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
    if schema is not None:
        reader = reader.schema(schema)
    # A glob below the folder keeps Spark from answering through a streaming commit log.
    folder = _is_dir(spark, location)
    target = location.rstrip("/") + "/*" if folder else location
    try:
        return reader.parquet(target)
    except AnalysisException:
        if schema is None or not folder:
            raise
        return spark.createDataFrame([], schema)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A job's Parquet output with its known schema; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def ensure_table(
    spark: SparkSession,
    name: str,
    fmt: str = "parquet",
    location: str | None = None,
    ddl: str = STORED_TICK_DDL,
    partitioned_by: str | None = None,
) -> None:
    """Create the six-column tick table when it does not exist; unpartitioned by default.

    `partitioned_by` is a partition spec such as `days(timestamp)` (Iceberg hidden
    partitioning) or `source` (a plain column), so reads filtered on it skip files.
    """
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{parts}{where}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over the cluster's cores before CPU-heavy per-row work.

    A table stored as one or two large row groups scans in as many tasks; this deals its
    rows round-robin over `min_partitions` (default: the default parallelism). Inputs that
    already have that many partitions, as any large table does, are returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
