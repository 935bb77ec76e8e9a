"""Bounded samples of labelled documents to learn from, apart from rows held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for testing; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, limit: int) -> DataFrame:
    """(text, label) of at most `limit` labelled documents outside the held-out fold.

    The sample is the same in every run: the labelled ids with the smallest hashes. Its bound also
    bounds what the join sends to every executor.
    """
    doc_id = F.col("doc_id").cast("long")
    chosen = (
        labels.select(doc_id.alias("doc_id"), F.col(label).cast("double").alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
