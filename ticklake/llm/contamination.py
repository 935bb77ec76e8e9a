"""Documents that hold a benchmark item, with up to a quarter of its words edited.

Words are runs of letters in lower case. A random walk over words, whose next step depends on the
word it stands on, turns edit distance into Hamming distance: after an edit, two walks soon fall in
step again. So texts within few edits agree at most steps of a walk, and a few sampled steps make a
key that they are likely to share. Walks start at every word of items and documents, and sample steps
from a window sized by the item. Several walks, each with its own coins and samples, reach the target
recall. Then the item's whole width is compared by exact edit distance around each match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.sketch import CountMin, count_keys
from ticklake.llm.words import NOT_LETTERS, Words, mix, read_words

SHORTEST = 4
EXACT_BELOW = 8
WALKS = 10
SAMPLES = 4
LONGEST_WINDOW = 16
PERIOD = 8
BAND = 8
SIMILARITY = 0.75
FILTER_BITS = range(20, 28)
CHUNK = 1 << 15
_STEP = np.uint64(0x9E3779B97F4A7C15)
RESULT = "doc_id long, item_id long, first_word long, edits long, similarity double"


def window_sizes(counts: np.ndarray) -> np.ndarray:
    """Words in the windows of items with these numbers of words: a power of two, at most LONGEST_WINDOW.

    An item that may be edited has windows of at most two thirds of its words, so that it has several.
    """
    room = np.where(counts < EXACT_BELOW, counts, counts * 2 // 3)
    return np.minimum(2 ** np.floor(np.log2(np.maximum(room, 1))).astype(np.int64), LONGEST_WINDOW)


def _sampled_steps(size: int, walk: int) -> list[int]:
    """Steps whose words make the key of a window, one from each of SAMPLES stretches of the walk.

    A walk moves on at every second step on average, so samples close together would often be one word.
    """
    steps = size if size < EXACT_BELOW else size * 3 // 2  # short windows must not look past an item's end
    samples = min(SAMPLES, steps)
    place = np.arange(samples) + np.random.default_rng([size, walk]).random(samples)
    return (place * steps / samples).astype(int).tolist()


def walk_keys(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each walk and window size: the size, and the key of the window that starts at each word.

    The coins of a word repeat every PERIOD steps, so that the walks from all words share their way.
    A walk stays on the place behind the last word.
    """
    n = len(hashes)
    word = np.r_[hashes, np.uint64(0)]
    sampled = [(size, [_sampled_steps(size, walk) for walk in range(WALKS)]) for size in sizes]
    for walk in range(WALKS):
        coins = (mix(word, 100 + walk) >> np.uint64(64 - PERIOD)).astype(np.uint8)
        coins[coins == 0] = 1  # or a walk would never leave the word
        coins[n] = 0
        after = [np.arange(n + 1)]
        for step in range(PERIOD):
            after.append(after[-1] + (coins >> np.uint8(step) & np.uint8(1)).take(after[-1]))
        periods = [after[0]]
        for size, steps in sampled:
            key = np.full(n + 1, size * WALKS + walk, np.uint64)
            for step in steps[walk]:
                while len(periods) <= step // PERIOD:
                    periods.append(after[PERIOD].take(periods[-1]))
                key += word.take(after[step % PERIOD].take(periods[step // PERIOD]))
                key *= _STEP
            yield size, key[:n]


def known_windows(hashes: np.ndarray, sizes: list[int], known: CountMin) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of each window that an item may have, taken in chunks that fit a processor's cache."""
    starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first in range(0, len(hashes), CHUNK):
        for _, key in walk_keys(hashes[first : first + CHUNK + 2 * LONGEST_WINDOW], sizes):
            at = np.flatnonzero(CountMin(known.table, 1, known.bits).reached(key[:CHUNK]))
            at = at[known.reached(key[at])]
            starts.append(at + first)
            keys.append(key[at])
    return np.concatenate(starts), np.concatenate(keys)


def item_keys(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of each window of each item, for all walks."""
    size = window_sizes(words.counts)
    size[words.counts < shortest] = 0
    starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for text in np.flatnonzero(size):
        first, last = words.text_word[text : text + 2]
        for n, key in walk_keys(words.hash[first:last], [int(size[text])]):
            starts.append(np.arange(first, last - n + 1))
            keys.append(key[: last - first - n + 1])
    return np.concatenate(starts), np.concatenate(keys)


def closest_part(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn some part of `text` into `item`, and where that part ends."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        following = row + 1
        np.minimum(following[1:], row[:-1] + (text != word), out=following[1:])
        row = np.minimum.accumulate(following - column) + column
    end = int(row.argmin())
    return int(row[end]), end


def _rows(found: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*found) if found else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names=names)


def find_items(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, shortest: int = SHORTEST
) -> DataFrame:
    """(doc_id, item_id, first_word, edits, similarity) of every item found in a document.

    Similarity is 1 - edits / words of the item. Items of fewer than EXACT_BELOW words must stand unedited,
    and those of fewer than `shortest` words are not looked for, as such phrases occur by chance. Reads
    `doc_id` and `text`, `item_id` and `text`. Null and empty texts hold nothing. Rows that share a
    doc_id count as one document, null ids too. Each item_id is reported once for each document, at its
    closest place.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.distinct().withColumn("item", F.xxhash64("item_id", "text"))

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
            yield item_keys(words, shortest)[1]

    def sizes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
                counts = words.counts[words.counts >= shortest]
                yield pa.RecordBatch.from_arrays([pa.array(window_sizes(counts)), pa.array(counts)], names=["size", "words"])

    found = items.mapInArrow(sizes_of, "size long, words long").groupBy("size").agg(F.sum("words")).collect()  # a few powers of two
    sizes = sorted(size for size, _ in found)
    bits = int(np.clip(np.log2(32 * WALKS * sum(n for _, n in found) + 1), FILTER_BITS[0], FILTER_BITS[-1]))
    known = sc.broadcast(tuple(count_keys(items, keys_of, bits, at_least=1)))

    def windows_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
                at, key = item_keys(words, shortest)
                text = words.text_of(at)
                offset = pa.array(at - words.text_word[text], pa.int64())
                item = batch["item"].take(pa.array(text + words.first_text))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), item, offset], names=["key", "item", "offset"])

    def words_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
                packed = [words.hash[a:b].tobytes() for a, b in zip(words.text_word, words.text_word[1:])]
                ids = [batch[k].slice(words.first_text, len(packed)) for k in ("item", "item_id")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(packed, pa.binary())], names=["item", "item_id", "words"])

    def windows_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
                at, key = known_windows(words.hash, sizes, CountMin(*known.value))
                text = words.text_of(at)
                ids = batch["doc_id"].take(pa.array(text + words.first_text))
                place = pa.array(at - words.text_word[text], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids, place], names=["key", "doc_id", "place"])

    windows = items.mapInArrow(windows_of_items, "key long, item long, offset long")
    hits = docs.mapInArrow(windows_of_documents, "key long, doc_id long, place long")
    band = F.floor((F.col("place") - F.col("offset")) / BAND).alias("band")
    matches = hits.join(windows, "key").groupBy("doc_id", "item").agg(F.collect_set(band).alias("bands"))
    places = (
        matches.join(items.mapInArrow(words_of_items, "item long, item_id long, words binary"), "item")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "bands", "words")).alias("places"))
        .withColumnRenamed("doc_id", "found_in")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, found = batch["doc_id"].to_pylist(), batch["places"].to_pylist(), []
            for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
                for i, (a, b) in enumerate(zip(words.text_word, words.text_word[1:]), words.first_text):
                    own = words.hash[a:b]
                    for place in places[i]:
                        item = np.frombuffer(place["words"], np.uint64)
                        most = int(len(item) * (1 - similarity)) if len(item) >= EXACT_BELOW else 0
                        best = (most + 1, 0)
                        for band in place["bands"]:
                            lo = max(0, band * BAND - most - 1)
                            near = own[lo : (band + 1) * BAND + len(item) + most + 1]
                            if np.isin(item, near, invert=True).sum() <= most:  # each word that is missing costs an edit
                                edits, end = closest_part(item, near)
                                best = min(best, (edits, max(0, lo + end - len(item))))
                        if best[0] <= most:
                            found.append((ids[i], place["item_id"], best[1], best[0], 1 - best[0] / len(item)))
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield _rows(found, kinds, ["doc_id", "item_id", "first_word", "edits", "similarity"])

    candidates = docs.join(places, F.col("doc_id").eqNullSafe(F.col("found_in"))).select("doc_id", "text", "places")
    found = candidates.mapInArrow(verify, RESULT)
    best = F.min(F.struct("edits", "first_word", "similarity")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.first_word", "best.edits", "best.similarity"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items)
