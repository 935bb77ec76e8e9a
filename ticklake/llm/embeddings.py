"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected to eight dimensions and rounded to the nearest point of the E8 lattice,
in several tables with their own projections. A vector also visits the lattice points next nearest
to it. Vectors of one label that meet at a point are compared by cosine. Equal vectors are one
class. Only points that several classes visit are compared: one task takes many small ones, and a
point with many vectors is split into pairs of blocks. A task returns counts and components, never
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ticklake.llm.graph import components
from ticklake.llm.words import mix
from ticklake.session import work_dir

COSINE = 0.98
TABLES = 8
PROBES = 5
SCALE = 0.7
BLOCK_ROWS = 1000
TASK_ROWS = 4096
"""Visits to small cells that one task compares, about."""
NO_CELL = np.iinfo(np.int64).max
PAIRS = 1 << 14
_ROOTS = np.array(
    [
        [s if k == i else t if k == j else 0.0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for s, t in product((1.0, -1.0), repeat=2)
    ]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
)
"""The 240 lattice points nearest to the origin."""


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    rest = x[odd] - point[odd]
    worst = np.abs(rest).argmax(axis=1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8: even whole coordinates, or the same moved by one half in each."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
    """TABLES * PROBES cell numbers of each unit vector: its nearest points, under its label."""
    size, cells = vectors.shape[1], []
    for table in range(TABLES):
        projection = np.random.default_rng([table, size]).normal(size=(size, 8)) / SCALE
        x = vectors @ projection
        home = nearest_point(x)
        towards = np.argsort(-((x - home) @ _ROOTS.T), axis=1, kind="stable")[:, : PROBES - 1]
        for point in [home, *(home + _ROOTS[towards[:, k]] for k in range(PROBES - 1))]:
            key = mix(label.astype(np.int64).view(np.uint64), table + size * TABLES)
            for axis in (2 * point).astype(np.int64).view(np.uint64).T:
                key = mix(key ^ axis)
            cells.append(key.view(np.int64))
    return np.stack(cells, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.diff(batch["embedding"].offsets.to_numpy())
        for length in np.unique(size):
            rows = pa.array(np.flatnonzero(size == length))
            part = batch.take(rows)
            cells = lattice_cells(_unit(_matrix(part["embedding"])), part["label"].to_numpy())
            offsets = np.arange(len(part) + 1, dtype=np.int32) * cells.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part["first"], part["copies"], part["embedding"], pa.ListArray.from_arrays(offsets, pa.array(cells.ravel()))],
                names=["first", "copies", "embedding", "cells"],
            )


def _padded(lists: pa.ChunkedArray, fill: float) -> np.ndarray:
    """Lists of any lengths as a matrix, filled up at the end of its rows."""
    lists = lists.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    table = np.full((len(lists), size.max(initial=0)), fill)
    table[np.arange(table.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return table


def _links(vectors: np.ndarray, cells: np.ndarray, cell: int, within: bool, left: np.ndarray, right: np.ndarray):
    """Linked rows of one cell, between its two blocks or within one."""
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= COSINE - 1e-9)
    a, b = left[a], right[b]
    if within:
        a, b = a[a < b], b[a < b]
    kept = [np.zeros(0, bool)]
    for at in range(0, len(a), PAIRS):  # a pair counts only in the smallest cell that both visit
        i, j = a[at : at + PAIRS], b[at : at + PAIRS]
        exact = (vectors[i] * vectors[j]).sum(axis=1) >= COSINE
        earlier = np.zeros(len(i), bool)
        for k in range(cells.shape[1]):
            own = cells[i, k]
            earlier |= (own < cell) & (cells[j] == own[:, None]).any(axis=1)
        kept.append(exact & ~earlier)
    kept = np.concatenate(kept)
    return a[kept], b[kept]


def _compare(task: pa.Table) -> pa.Table:
    """Links of many small cells, or of two blocks of a large one.

    Returns for each visit of a linked class the number of its partners, and one linked class.
    """
    first, copies, part, other, cell = (task[k].to_numpy() for k in ("first", "copies", "part", "other", "cell"))
    vectors, cells = _unit(_padded(task["embedding"], 0.0)), _padded(task["cells"], NO_CELL)
    links, root = np.zeros(len(task), np.int64), np.arange(len(task))
    order = np.lexsort((part, cell))
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        within = part[rows[0]] == other[rows[0]]
        low = part[rows] < other[rows]
        left, right = (rows, rows) if within else (rows[low], rows[~low])
        a, b = _links(vectors, cells, cell[rows[0]], within, left, right)
        if not len(a):
            continue
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
    rows = np.flatnonzero(links)
    return pa.table({"first": first[rows], "links": links[rows], "other": first[root[rows]]})


def group_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector: direct links, the smallest vec_id it reaches, and whether that is its own.

    Reads `vec_id`, `embedding` and `label` and ignores other columns. Vectors that are null, empty
    or zero, hold null or non-finite numbers, or have no label or id, link with nothing. Vectors of
    different lengths do not link. Rows that share a vec_id have their links added up. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), "label")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = ~odd & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.select("vec_id", "label", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")).alias("embedding"))
    folder = work_dir(spark, "vectors")
    digest = F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256)
    rows.withColumn("same", F.when(F.col("embedding").isNotNull(), digest)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    valid = rows.where("same is not null")
    groups = valid.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = valid.join(groups, "same").where("vec_id = first").dropDuplicates(["same"])
    classes = classes.select("first", "copies", "label", "embedding")
    classes.mapInArrow(_cells_of, f"first long, copies long, embedding {kind}, cells array<long>").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    visits = classes.select("first", F.explode("cells").alias("cell"))
    shared = visits.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    met = visits.join(shared, "cell").groupBy("first").agg(F.collect_list(F.struct("cell", "n")).alias("met"))
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    groups_of_cells = 1 + (met.agg(F.sum(F.size("met"))).first()[0] or 0) // TASK_ROWS
    dealt = classes.drop("cells").join(met, "first").select(
        "first", "copies", "embedding", F.col("met.cell").alias("cells"), F.explode("met").alias("at")
    )
    dealt = dealt.withColumn("cell", F.col("at.cell")).withColumn("parts", F.ceil(F.col("at.n") / BLOCK_ROWS)).drop("at")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    small = F.col("parts") == 1
    task = F.when(small, F.pmod(F.xxhash64("cell"), F.lit(groups_of_cells))).otherwise(F.col("cell"))
    tasks = dealt.groupBy(task, small, F.least("part", "other"), F.greatest("part", "other"))
    found = tasks.applyInArrow(_compare, "first long, links long, other long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    shared_id = valid.groupBy("vec_id").agg(F.count("*").alias("n")).where("n > 1").select("vec_id")
    same_id = valid.join(shared_id, "vec_id", "left_semi").join(groups, "same").select("vec_id", "first")
    reached = components(found.select("first", "other").unionAll(same_id)).withColumnRenamed("id", "first")
    totals = groups.join(links, "first", "left").join(reached, "first", "left").select(
        "same",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    result = rows.join(totals, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near-duplicate links and group."""
    return group_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
