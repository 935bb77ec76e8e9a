"""As-of lookup: the latest value a key had at a given time.

Pairing every question with every earlier row, or sorting a hot key's whole series in one task,
does not scale. The time line is cut into short buckets instead:

* inside a bucket, questions and rows are merged in time order; only buckets that hold a question
  take part;
* rows of earlier buckets count through one value each, the bucket's last, which Spark combines
  before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(
    questions: DataFrame,
    rows: DataFrame,
    at: str,
    key: str = "symbol",
    time: str = "timestamp",
    value: str = "price",
    bucket_seconds: int = 60,
) -> DataFrame:
    """`questions` with a column `value`: that of the key's latest row at or before `at`.

    Rows without key, time or value don't count; of rows at one instant the greatest value does. The
    result is NULL without such a row, and for questions without key or time. `bucket_seconds` bounds
    what one task sorts: one key's rows in that time, rows at one instant counting once.
    """
    bucket = F.floor(F.unix_micros("_at") / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    known = rows.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.col(value).alias("_value")).dropna()
    known = known.select("*", bucket)
    points = questions.select(F.col(key).alias("_key"), F.col(at).alias("_at")).dropna().distinct().select("*", bucket)
    asked = points.select("_key", "_bucket").distinct()
    nothing = F.lit(None).cast(rows.schema[value].dataType).alias("_value")

    near = known.join(asked, ["_key", "_bucket"], "left_semi").groupBy("_key", "_bucket", "_at").agg(F.max("_value").alias("_value"))
    merged = near.select("*", F.lit(False).alias("_asked")).unionByName(points.select("*", nothing, F.lit(True).alias("_asked")))
    in_time = Window.partitionBy("_key", "_bucket").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    inside = merged.withColumn("_value", F.last("_value", ignorenulls=True).over(in_time)).where("_asked")

    ends = known.groupBy("_key", "_bucket").agg(F.max(F.struct("_at", "_value")).alias("_last"))
    ends = ends.select("_key", "_bucket", "_last._value", F.lit(False).alias("_asked"))
    steps = ends.unionByName(asked.select("*", nothing, F.lit(True).alias("_asked")))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    before = steps.withColumn("_before", F.last("_value", ignorenulls=True).over(earlier)).where("_asked")

    found = inside.join(before.select("_key", "_bucket", "_before"), ["_key", "_bucket"])
    found = found.select("_key", "_at", F.coalesce("_value", "_before").alias("_value"))
    match = (questions[key] == found["_key"]) & (questions[at] == found["_at"])
    kept = [questions[name] for name in questions.columns if name != value]
    return questions.join(found, match, "left").select(*kept, found["_value"].alias(value))
