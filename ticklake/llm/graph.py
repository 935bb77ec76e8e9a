"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest neighbour, or to the node itself."""
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of each node, and the node itself, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    near = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return near.unionAll(least.toDF("high", "low"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the two columns of `links`; component is the smallest id.

    Links may repeat and may join an id to itself; links with a null are ignored. No link gives no
    row. The links, and the edges of each round, are written to the shared folder and read again, so what
    `links` was made from may be gone afterwards. A node with very many links is no single task's load: sums
    run before the shuffle, and the joins can be split.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull())
    folder, spark, written = work_dir(links.sparkSession, "links"), links.sparkSession, 0

    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        """Write a round's edges once; their number and the sum of their hashes tell rounds apart."""
        nonlocal written
        written += 1
        edges.distinct().write.parquet(f"{folder}/{written}")
        edges = spark.read.parquet(f"{folder}/{written}")
        sums = edges.where("high > low").agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
        return edges, sums.first()

    links, after = settled(links)
    alone, edges, before = links.where("high = low").select("high"), links.where("high > low"), None
    while before != after and after[0]:
        before = after
        edges, after = settled(_small_star(_large_star(edges)))
    found = edges.unionAll(edges.select("low", "low")).unionAll(alone.select("high", "high")).toDF("id", "component")
    return found.groupBy("id").agg(F.min("component").alias("component"))
