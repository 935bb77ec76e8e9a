"""Turn raw documents into token ids for training, in five stages.

Each stage takes what the one before it kept. All but the last return documents with the columns
they came with. Run it with `run(spark, folder)`, where `folder` holds the tables `documents`,
`labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import contamination, jaccard, personal, pieces, quality
from ticklake.session import dropping_shuffles, work_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality rules do not reject. Empty texts are judged like any other."""
    rules = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.with_quality(docs, rules, "__score")
    return scored.where(F.col("__score") >= quality.THRESHOLD).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Documents without words or without an id stay; of rows that share an id one stays.
    """
    groups = jaccard.group_near_duplicates(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    path = f"{work_dir(spark, 'contaminated')}/ids"
    with dropping_shuffles(spark):
        found.select(F.col("doc_id").alias("__found")).distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), F.col("doc_id").eqNullSafe(F.col("__found")), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in the place of the data, and count characters anew."""
    clean = personal.without_personal_data(docs, personal.learn_factors(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return pieces.with_pieces(docs, pieces.default_pieces()).drop("text")


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the table `documents`, each written to the shared folder and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        with dropping_shuffles(spark):
            kept.write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
