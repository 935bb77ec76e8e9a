"""User SQL over stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL statement with DataFrames bound by name, as in `SELECT * FROM {ticks}`.

    Errors are raised, never turned into an empty result; an empty result is a DataFrame
    with no rows and its full schema.
    """
    return spark.sql(statement, **tables)
