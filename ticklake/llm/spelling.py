"""Spelling variants: words one edit apart, each led to the common form that it stands for.

One edit changes the counts of a word's letters by two at most: one letter more, one less, or both.
Words are therefore points in the space of letter counts, one k-d tree for each word length. A word
searches the trees of its own length and of one letter less or more, and enters only boxes within that
reach; what it meets there is compared letter by letter. The upper levels of the trees are built from
a bounded sample and deal words out to tasks; the lower levels are built in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.distinct import ranges
from ticklake.llm.words import latin_letters, read_words
from ticklake.session import work_dir

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5
SAMPLE = 20_000
CELL_WORDS = 10_000
LEAF_WORDS = 32
COMPARED = 1 << 22
# Letters as numbers: a to z, then U+00C0 to U+00FF.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = np.arange(26)
_LETTER[192:] = np.arange(26, 90)
LETTERS = 90


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch["text"], lower=True, letters=latin_letters):
            lead = np.r_[0, np.cumsum(words.data == 0xC3)]
            letters = words.end - words.start - (lead[words.end] - lead[words.start])
            long = np.flatnonzero(letters >= MIN_LETTERS)
            _, first, n = np.unique(words.hash[long], return_index=True, return_counts=True)
            start, end = words.start[long[first]], words.end[long[first]]
            offsets = pa.py_buffer(np.r_[0, np.cumsum(end - start)].astype(np.int64))
            spelt = pa.LargeStringArray.from_buffers(len(n), offsets, pa.py_buffer(words.data[ranges(start, end - start)]))
            yield pa.RecordBatch.from_arrays([spelt.cast(pa.string()), pa.array(n)], names=["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for words of MIN_LETTERS letters or more that occur MIN_COUNT times or more.

    Words are runs of Latin letters in whole texts, with only A-Z put in lower case.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word; words of one length, as rows of Latin-1 codes."""
    cells = _LETTER[words] + np.arange(len(words))[:, None] * LETTERS
    return np.bincount(cells.ravel(), minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def build_tree(points: np.ndarray, size: float, leaves: list) -> tuple | int:
    """A k-d tree as nested (letter, cut, tree up to the cut, tree above), leaves by number.

    Splits as evenly as a letter allows until a leaf has `size` points or they are all the same.
    `leaves` receives the rows of each leaf.
    """

    def split(rows: np.ndarray) -> tuple | int:
        if len(rows) > size:
            here = points[rows]
            cuts = here.mean(axis=0).astype(np.int32)
            above = (here > cuts).sum(axis=0)
            letter = int(np.argmax(np.minimum(above, len(rows) - above)))
            high = here[:, letter] > cuts[letter]
            if high.any():
                return letter, int(cuts[letter]), split(rows[~high]), split(rows[high])
        leaves.append(rows)
        return len(leaves) - 1

    return split(np.arange(len(points)))


def search_tree(tree: tuple | int, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of `points` that may have near words there.

    A near word has at most `more` letters that the point lacks, and lacks at most `less` of its own.
    Each row carries how much of both its way into the current box has used up.
    """
    nothing = np.zeros(len(points), np.int32)
    waiting = [(tree, np.arange(len(points)), nothing, nothing, {}, {})]
    while waiting:
        node, rows, gained, lost, least, most = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, cut, low, high = node
        own = points[rows, letter]
        fewer = lost + np.maximum(own - cut, 0) - (np.maximum(own - most[letter], 0) if letter in most else 0)
        further = gained + np.maximum(cut + 1 - own, 0) - (np.maximum(least[letter] - own, 0) if letter in least else 0)
        stay, go = fewer <= less, further <= more
        waiting.append((low, rows[stay], gained[stay], fewer[stay], least, most | {letter: cut}))
        waiting.append((high, rows[go], further[go], lost[go], least | {letter: cut + 1}, most))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word in `a` and each in `b`, whether exactly one letter is replaced, added or gone."""
    if a.shape[1] > b.shape[1]:
        return one_edit_apart(b, a).T
    a, b = a[:, None, :], b[None, :, :]
    if a.shape[2] == b.shape[2]:
        return (a != b).sum(axis=2) == 1
    front = np.logical_and.accumulate(a == b[:, :, :-1], axis=2).sum(axis=2)
    back = np.logical_and.accumulate((a == b[:, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return front + back >= a.shape[2]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of each length, and these words as rows of Latin-1 codes."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data, length = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), np.diff(at)
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        yield rows, data[at[rows][:, None] + np.arange(size)]


def _near_words(cell: pa.Table) -> pa.Table:
    """For each searching word of a cell: how many words there are near, and the most common one."""
    cell = cell.combine_chunks()
    here = cell.filter(cell["stored"]).sort_by([("n", "descending"), ("word", "ascending")])
    asking = cell.filter(pa.compute.invert(cell["stored"]))
    found = []
    for _, stored in _by_length(here["word"].combine_chunks()) if len(here) else ():
        leaves: list[np.ndarray] = []
        tree = build_tree(letter_counts(stored), LEAF_WORDS, leaves)
        for rows, words in _by_length(asking["word"].combine_chunks()) if len(asking) else ():
            longer = stored.shape[1] - words.shape[1]
            near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(stored))
            for leaf, reached in search_tree(tree, letter_counts(words), int(longer >= 0), int(longer <= 0)):
                points = leaves[leaf]
                step = max(1, COMPARED // (len(points) * stored.shape[1]))
                for at in range(0, len(reached), step):
                    some = reached[at : at + step]
                    hit = one_edit_apart(words[some], stored[points])
                    near[some] += hit.sum(axis=1)
                    best[some] = np.minimum(best[some], np.where(hit, points, len(stored)).min(axis=1))
            met = np.flatnonzero(near)
            form = here.take(pa.array(best[met]))
            found.append(pa.table({"word": asking["word"].take(pa.array(rows[met])), "n_near": near[met], "form_n": form["n"], "form": form["word"]}))
    schema = pa.schema([("word", pa.binary()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.binary())])
    return pa.concat_tables([schema.empty_table(), *(table.cast(schema) for table in found)])


def _upper_trees(words: DataFrame) -> dict[int, tuple[int, tuple | int]]:
    """For each length its first cell and the upper levels of its tree, from at most SAMPLE words."""
    total = words.count()
    sample = pa.array([row.word for row in words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()], pa.binary())
    trees, cells = {}, 0
    for _, some in _by_length(sample) if len(sample) else ():
        leaves: list[np.ndarray] = []
        tree = build_tree(letter_counts(some), max(1, CELL_WORDS * len(sample) / total), leaves)
        trees[some.shape[1]] = cells, tree
        cells += len(leaves)
    return trees


def _deal_out(words: DataFrame) -> DataFrame:
    """Each word once in the cell where it is stored, and in all cells that it has to search."""
    trees = words.sparkSession.sparkContext.broadcast(_upper_trees(words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, some in _by_length(batch["word"]):
                points = letter_counts(some)
                for longer, more, less in ((0, 0, 0), (-1, 0, 1), (0, 1, 1), (1, 1, 0)):
                    length = some.shape[1] + longer
                    first, tree = trees.value.get(length, (-length, 0))  # a length that the sample lacks is one cell
                    for leaf, reached in search_tree(tree, points, more, less):
                        taken = batch.take(pa.array(rows[reached]))
                        stored = pa.array(np.full(len(reached), not more and not less))
                        cell = pa.array(np.full(len(reached), first + leaf, np.int64))
                        yield pa.RecordBatch.from_arrays([cell, stored, taken["word"], taken["n"]], names=["cell", "stored", "word", "n"])

    return words.mapInArrow(deal, "cell long, stored boolean, word binary, n long")


def _follow(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): the last form that each word leads to. Each round doubles the steps taken.

    A form is TIMES as common as its word, so a way has few steps and never comes back.
    """
    spark, number = forms.sparkSession, 0
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots.write.parquet(f"{folder}/{number}")
        roots = spark.read.parquet(f"{folder}/{number}")
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots, number = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), number + 1


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of `docs`.

    `form` is the most common word one edit away, the first in code-point order of several, if it is at
    least TIMES as common; else it is null, as is `form_n`. `root` follows forms to the last. Null and
    empty texts hold no words, texts of any length are read whole, repeated rows count each, columns
    other than `text` are ignored, and an empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "spelling")
    counts = count_words(docs).select(F.encode("word", "ISO-8859-1").alias("word"), "n")
    counts.write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    near = _deal_out(words).groupBy("cell").applyInArrow(_near_words, "word binary, n_near long, form_n long, form binary")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    common = F.col("form_n") >= TIMES * F.col("n")
    found = found.select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form_n")).alias("form_n")
    )
    found.write.parquet(f"{folder}/forms")
    found = docs.sparkSession.read.parquet(f"{folder}/forms")
    roots = _follow(found.where("form is not null"), f"{folder}/roots")
    text = {name: F.decode(name, "ISO-8859-1") for name in ("word", "form", "root")}
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).withColumns(text).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
