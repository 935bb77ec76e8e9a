"""Toxic documents by a factorization machine over hashed terms.

Terms are runs of letters in lower case, hashed into buckets. Besides a weight, each bucket has a
short vector; the product of two vectors weighs the two terms' joint presence, so that words that
are harmless alone can count together. Buckets take part that set the two classes apart in the
sample, and the most frequent ones, which may do so in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.labelled import held_out, labelled_texts
from ticklake.llm.words import NOT_LETTERS, read_words

SAMPLE_ROWS = 20_000
FOLDS, FOLD = 4, 2
THRESHOLD = 0.3
BUCKET_BITS = 22
TERMS = 2000
FREQUENT_TERMS = 100
FACTORS = 4


def _buckets(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a column: its number of texts, then the text and the bucket of every term."""
    for words in read_words(text, lower=True, separator=NOT_LETTERS):
        yield len(words.counts), words.text_of(np.arange(len(words.hash))), words.hash >> np.uint64(64 - BUCKET_BITS)


class FactorizationMachine(NamedTuple):
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def logits(self, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, given distinct (row, term) pairs; and the rows' summed factors."""
        sums = np.stack([np.bincount(row, f[term], minlength=rows) for f in self.factors])
        own = np.bincount(row, (self.factors[:, term] ** 2).sum(axis=0), minlength=rows)
        return self.bias + np.bincount(row, self.weight[term], minlength=rows) + ((sums**2).sum(axis=0) - own) / 2, sums


def fit_factorization_machine(
    row: np.ndarray, term: np.ndarray, label: np.ndarray, terms: int, steps: int = 300, decay: float = 1e-4
) -> FactorizationMachine:
    """Minimise logistic loss by Adam over all rows; `row` and `term` are distinct pairs."""
    rng = np.random.default_rng(1)
    share = (label.sum() + 1) / (len(label) + 2)
    values = np.concatenate([[np.log(share / (1 - share))], np.zeros(terms), rng.normal(0, 0.05, FACTORS * terms)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    machine = lambda v: FactorizationMachine(float(v[0]), v[1 : terms + 1], v[terms + 1 :].reshape(FACTORS, terms))
    for step in range(1, steps + 1):
        model = machine(values)
        logits, sums = model.logits(row, term, len(label))
        error = (1 / (1 + np.exp(-logits)) - label) / len(label)
        pulled = error[row]
        slopes = [np.bincount(term, pulled * (s[row] - f[term]), minlength=terms) for s, f in zip(sums, model.factors)]
        slope = np.concatenate([[error.sum()], np.bincount(term, pulled, minlength=terms), *slopes])
        slope[1:] += decay * values[1:]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return machine(values)


class ToxicityModel(NamedTuple):
    term_of: np.ndarray
    """For each bucket its term's number, or -1."""
    machine: FactorizationMachine

    def score(self, text: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for rows, row, bucket in _buckets(text):
            term = self.term_of[bucket]
            known = term >= 0
            pair = np.unique(row[known] * len(self.machine.weight) + term[known])
            logits, _ = self.machine.logits(*np.divmod(pair, max(1, len(self.machine.weight))), rows)
            out.append(1 / (1 + np.exp(-logits)))
        return np.concatenate(out)


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from (text, label) rows; the sample is bounded, so it is gathered as term buckets."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for rows, row, bucket in _buckets(batch["text"]):
                pair = np.unique(row.astype(np.uint64) << np.uint64(BUCKET_BITS) | bucket)
                cuts = np.searchsorted(pair >> np.uint64(BUCKET_BITS), np.arange(rows + 1))
                low = (pair & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.uint32)
                packed += [low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch["label"]], names=["terms", "label"])

    found = sample.mapInArrow(terms, "terms binary, label double").toArrow()
    sets = [np.frombuffer(x, np.uint32) for x in found["terms"].to_pylist()]
    label = found["label"].to_numpy()
    bucket = np.concatenate([np.zeros(0, np.uint32), *sets])
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    seen = np.bincount(bucket, minlength=1 << BUCKET_BITS)
    toxic = np.bincount(bucket, label[row], minlength=1 << BUCKET_BITS)
    share = label.mean() if len(label) else 0.0
    apart = np.abs(toxic - share * seen) / np.sqrt(seen * share * (1 - share) + 1)
    apart[seen < 3] = 0
    chosen = np.argsort(-apart, kind="stable")[:TERMS]
    frequent = np.argsort(-seen, kind="stable")[:FREQUENT_TERMS]
    chosen = np.union1d(chosen[apart[chosen] > 3], frequent[seen[frequent] > 2])
    term_of = np.full(1 << BUCKET_BITS, -1, np.int16)
    term_of[chosen] = np.arange(len(chosen))
    known = term_of[bucket] >= 0
    machine = fit_factorization_machine(row[known], term_of[bucket[known]].astype(np.int64), label, len(chosen))
    return ToxicityModel(term_of, machine)


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add each text's probability of being toxic. Null and empty texts get the base rate's odds."""
    sent = docs.sparkSession.sparkContext.broadcast((model.term_of, *model.machine))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        term_of, *machine = sent.value
        return pa.array(ToxicityModel(term_of, FactorizationMachine(*machine)).score(text), pa.float64())

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score, whether it was held out, and the decision."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", FOLDS, FOLD, SAMPLE_ROWS))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
