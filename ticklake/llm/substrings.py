"""Remove word windows that an earlier document already has.

A window is 13 consecutive words. Equal windows hold equal runs of six words, and so the same
smallest hash among those runs; a count-min sketch counts these smallest hashes. Only windows whose
smallest hash it estimates to be repeated are compared exactly, so no repeated window is lost.

Documents are dealt into blocks of bounded size. A block sends each distinct candidate window once,
with its smallest document, to a bin of windows; the bin answers where an earlier document outside
the block has it. However many documents share a passage, a bin gets it once from each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.sketch import CountMin, count_keys
from ticklake.llm.words import Words, read_words, window_hashes

WINDOW = 13
RUN = 6
BLOCK_BYTES = 24 << 20
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
_NONE = np.iinfo(np.int64).max


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of each window, and the smallest hash of its shorter runs."""
    at, hashes = window_hashes(words, window)
    run = min(RUN, window)
    run_at, run_hash = window_hashes(words, run)
    smallest = np.full(len(words.hash) + 1, np.iinfo(np.uint64).max, np.uint64)
    smallest[run_at] = run_hash
    low = smallest[at]
    for step in range(1, window - run + 1):
        np.minimum(low, smallest[at + step], out=low)
    return at, hashes, low


def _first_docs(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, and the smallest document of each."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    return hashes[first], np.minimum.reduceat(docs, first) if len(first) else docs


def _candidates(block: pa.Table, seen: CountMin, window: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a block: its words, document ids, and windows estimated repeated."""
    ids = block["doc_id"].to_numpy()
    for words in read_words(block["text"].combine_chunks(), lower=False):
        at, hashes, low = _windows(words, window)
        keep = seen.reached(low)
        yield words, ids[words.first_text : words.first_text + len(words.counts)], at[keep], hashes[keep]


def _kept_texts(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not removed, joined by one space."""
    kept = np.flatnonzero(~removed)
    text = words.text_of(kept)
    last = np.r_[text[1:] != text[:-1], True][: len(kept)]
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[words.start[kept]] += 1
    np.subtract.at(edge, words.end[kept] + ~last, 1)  # with the separator behind it, but for the last
    inside = np.cumsum(edge[: len(words.data)], dtype=np.int8) > 0
    data = words.data.copy()
    separator = words.end[kept[~last]]
    data[separator] = 32
    joined = data[inside].tobytes()
    size = words.end[kept] - words.start[kept] + ~last
    ends = np.r_[0, np.cumsum(size)]
    bounds = ends[np.searchsorted(text, np.arange(len(words.counts) + 1))]
    return [joined[a:b] for a, b in zip(bounds, bounds[1:])]


def remove_repeats(docs: DataFrame, window: int = WINDOW, sketch_bits: int = 27) -> DataFrame:
    """Per document: words, removed words, and the kept words with their SHA-256.

    Reads `doc_id` and `text` and ignores other columns. A null text has no words; a null doc_id
    counts as the smallest id. Rows that share a doc_id are one document to each other: windows
    they share are not removed. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    spark = docs.sparkSession

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in read_words(batch["text"]):
            at, _, low = _windows(words, window)
            text = words.text_of(at)
            fresh = np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])][: len(low)]
            yield low[fresh]

    seen = spark.sparkContext.broadcast(tuple(count_keys(docs.select("text"), keys_of, sketch_bits)))
    smallest = np.iinfo(np.int64).min
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce("doc_id", F.lit(int(smallest))).alias("doc_id"),
        F.col("doc_id").isNull().alias("no_id"),
        "text",
    )

    def offer(block: pa.Table) -> pa.Table:
        parts = []
        for words, ids, at, hashes in _candidates(block, CountMin(*seen.value), window):
            parts.append(_first_docs(hashes, ids[words.text_of(at)]))
        hashes, first = _first_docs(*(np.concatenate(x) for x in zip(*parts)))
        bins = (hashes % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(bins, kind="stable")
        hashes, first, bins = hashes[order], first[order], bins[order]
        names, starts = np.unique(bins, return_index=True)
        spans = list(zip(starts, [*starts[1:], len(bins)]))
        return pa.table(
            {
                "bin": pa.array(names, pa.int32()),
                "block": pa.array(np.full(len(names), block["block"][0].as_py()), pa.int32()),
                "hashes": pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                "first": pa.array([first[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def answer(offers: pa.Table) -> pa.Table:
        """Send back, to each block, windows that an earlier document of another block has."""
        hashes = [np.frombuffer(x, np.uint64) for x in offers["hashes"].to_pylist()]
        first = [np.frombuffer(x, np.int64) for x in offers["first"].to_pylist()]
        known, smallest = _first_docs(np.concatenate(hashes), np.concatenate(first))
        sent = []
        for own, docs_of in zip(hashes, first):
            best = smallest[np.searchsorted(known, own)]
            late = best < docs_of
            sent.append((own[late].tobytes(), best[late].tobytes()))
        return pa.table(
            {
                "block": offers["block"],
                "hashes": pa.array([x for x, _ in sent], pa.binary()),
                "first": pa.array([x for _, x in sent], pa.binary()),
            }
        )

    def clean(block: pa.Table, answers: pa.Table) -> pa.Table:
        outer = [np.frombuffer(b"".join(answers[k].to_pylist()), t) for k, t in (("hashes", np.uint64), ("first", np.int64))]
        parts = [_first_docs(h, ids[w.text_of(at)]) for w, ids, at, h in _candidates(block, CountMin(*seen.value), window)]
        parts.append((outer[0], outer[1]))
        known, smallest = _first_docs(*(np.concatenate(x) for x in zip(*parts)))
        out = []
        for words, ids, at, hashes in _candidates(block, CountMin(*seen.value), window):
            late = at[smallest[np.searchsorted(known, hashes)] < ids[words.text_of(at)]] if len(at) else at
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, late, 1)
            np.subtract.at(edge, late + window, 1)
            removed = np.cumsum(edge)[:-1] > 0
            sums = np.r_[0, np.cumsum(removed)]
            texts = _kept_texts(words, removed)
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(ids, pa.int64()),
                        "n_words": pa.array(words.counts, pa.int64()),
                        "n_removed": pa.array(np.diff(sums[words.text_word]), pa.int64()),
                        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                        "kept_text": pa.array([x.decode("utf-8", "replace") for x in texts], pa.string()),
                    }
                )
            )
        done = pa.concat_tables(out)
        ids = pa.array(block["doc_id"].to_numpy(), pa.int64(), mask=block["no_id"].to_numpy())
        return done.set_column(0, "doc_id", ids)

    offers = dealt.groupBy("block").applyInArrow(offer, "bin int, block int, hashes binary, first binary")
    answers = offers.groupBy("bin").applyInArrow(answer, "block int, hashes binary, first binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(clean, RESULT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words after removing passages that an earlier document has."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text")
