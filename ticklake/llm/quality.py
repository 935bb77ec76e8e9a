"""Text quality by a sparse ensemble of rules over text statistics.

Trees of a random forest give conjunctive rules, one for each path from a root. A logistic model
with a lasso penalty weighs the rules and drops most. What remains is a sum of plain Spark
conditions on the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ticklake.llm.labelled import held_out, labelled_texts
from ticklake.llm.words import Words, read_words

SAMPLE_ROWS = 20_000
FOLDS, FOLD = 5, 0
THRESHOLD = 0.3

# Kinds of bytes: 0 other, 1 upper case, 2 lower case, 3 digit, 4 punctuation, 5 symbol, 6 line end.
_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[10] = 1, 2, 3, 6
_KIND[list(b".,;:'\"!?()-")] = 4
_KIND[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 5
STATISTICS = [
    "words",
    "word_bytes",
    "upper",
    "digits",
    "punctuation",
    "symbols",
    "lines",
    "distinct",
    "repeated_next",
    "no_letter",
    "exclaimed",
]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _statistics(words: Words) -> np.ndarray:
    """One row of STATISTICS for each text; every share of an empty text is 0."""
    n, counts = len(words.counts), words.counts
    edges = np.r_[words.start[0] if len(words.start) else 0, words.end]
    text = words.text_of(np.arange(len(words.hash)))
    of = lambda chosen: np.bincount(text[chosen], minlength=n)
    kinds = np.zeros((len(words.data) + 1, 7), np.int32)
    kinds[np.arange(1, len(kinds)), _KIND[words.data]] = 1
    np.cumsum(kinds, axis=0, out=kinds)
    in_word = kinds[words.end] - kinds[words.start]
    totals = np.stack([np.bincount(text, in_word[:, k], minlength=n) for k in range(7)], axis=1)
    size = np.bincount(text, words.end - words.start, minlength=n)
    line_ends = np.bincount(text, (kinds[words.end] - kinds[edges[:-1]])[:, 6], minlength=n)
    key = np.unique(text.astype(np.uint64) << np.uint64(48) | words.hash >> np.uint64(16))
    distinct = np.bincount((key >> np.uint64(48)).astype(np.int64), minlength=n)
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1]))
    letters = size[:0] if not n else in_word[:, 0] + in_word[:, 1] + in_word[:, 2]
    exclaimed = words.data[np.maximum(words.end - 1, 0)] == ord("!") if len(words.end) else np.zeros(0, bool)
    return np.stack(
        [
            counts,
            _share(size, counts),
            _share(totals[:, 1], totals[:, 1] + totals[:, 2]),
            _share(totals[:, 3], size),
            _share(totals[:, 4], size),
            _share(totals[:, 5], size),
            _share(line_ends, counts),
            _share(distinct, counts),
            _share(of(same), counts),
            _share(of(letters == 0), counts),
            _share(of(exclaimed), counts),
        ],
        axis=1,
    )


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    """STATISTICS of each whole text, null counted as empty."""
    rows = [_statistics(words) for words in read_words(text)]
    values = np.concatenate([np.zeros((0, len(STATISTICS))), *rows]).astype(np.float64)
    return pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())


class Condition(NamedTuple):
    statistic: int
    above: bool
    bound: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.bound if self.above else value <= self.bound


Rule = frozenset[Condition]


def _paths(node, path: Rule = frozenset()) -> Iterator[Rule]:
    """Every path from a tree's root to another node, as the conditions along it."""
    if path:
        yield path
    if node.subtreeDepth() > 0:
        split = node.split()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            yield from _paths(child, path | {Condition(split.featureIndex(), above, split.threshold())})


def _holds(rule: Rule, statistics: Column) -> Column:
    held = F.lit(True)
    for condition in sorted(rule):
        held = held & condition.column(statistics)
    return held.cast("double")


class QualityRules(NamedTuple):
    """Weighted rules; `score` compiles them into one column expression."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability that a text is good."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + _holds(rule, statistics) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def fit_quality_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> QualityRules:
    """Learn rules from (text, label) rows; with one label only, every text gets its share."""
    sample = sample.select(text_statistics("text").alias("statistics"), "label").checkpoint()
    good, rows = sample.agg(F.sum("label"), F.count("*")).first()
    if not good or good == rows:
        return QualityRules([], float(np.log(((good or 0) + 1) / (rows - (good or 0) + 1))))
    vectors = sample.select(array_to_vector("statistics").alias("features"), "label", "statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode())}, key=sorted)
    held = sample.select(
        array_to_vector(F.array(*[_holds(rule, F.col("statistics")) for rule in rules])).alias("features"), "label"
    ).checkpoint()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    weights = lasso.coefficients.toArray()
    return QualityRules([(r, float(w)) for r, w in zip(rules, weights) if w], float(lasso.intercept))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Rules from at most SAMPLE_ROWS labelled documents outside the held-out fold."""
    return fit_quality_rules(labelled_texts(docs, labels, "quality", FOLDS, FOLD, SAMPLE_ROWS))


def with_quality(docs: DataFrame, rules: QualityRules, column: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1. Null and empty texts have statistics of 0 and a score."""
    return docs.withColumn(column, rules.score(text_statistics("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, whether it was held out, and the decision."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, rules).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
