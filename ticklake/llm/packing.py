"""Pack token sequences into as few rows of a fixed length as possible.

How pieces are packed depends on their lengths only, so the plan is made from a count for each length,
however many documents there are. It has two steps:

* Reduction: take the longest pieces left. If one way to fill up their row is at least as good as any
  other, because whatever else could stand there fits into the room of what does, fix it. This loses
  nothing: some best packing has these rows.
* The rest goes, longest first, to the fullest row that has room.

Pieces of one length are interchangeable. Each has a number among them, and the plan gives runs of
numbers their rows and places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ticklake.llm.distinct import DistinctCoder, ranges
from ticklake.llm.tokens import PartEncoder, encode_texts
from ticklake.session import work_dir

LENGTH = 4096
KEY = 1 << 40  # more than there are pieces of one length
PIECES = "doc_id long, piece int, start long, length long, ids array<int>, part int, nth long"


class Run(NamedTuple):
    """Pieces `first` to `first + count - 1` of one length, `per_row` to a row from `row` on."""

    length: int
    first: int
    count: int
    row: int
    per_row: int
    offset: int


class Plan:
    """Runs of pieces for each length, and the number of rows they fill."""

    def __init__(self, counts: np.ndarray):
        """`counts[n]` is the number of pieces of length n; those of the greatest n fill a row alone."""
        self.left, self.used = np.array(counts, np.int64), np.zeros(len(counts), np.int64)
        self.room, self.rows, self.runs = len(counts) - 1, 0, []
        fixed = -1
        while fixed != self.rows:
            fixed = self.rows
            for length in np.flatnonzero(self.left)[::-1].tolist():
                self._reduce(length)
        self._best_fit()

    def _take(self, length: int, count: int, row: int, offset: int, per_row: int = 1) -> None:
        self.runs.append(Run(length, int(self.used[length]), count, row, per_row, offset))
        self.used[length] += count
        self.left[length] -= count

    def _reduce(self, length: int) -> None:
        """Fix rows for pieces of `length` as long as the best company for them is certain."""
        while self.left[length]:
            others = self.left.copy()
            others[length] -= 1
            company = best_company(others, self.room - length)
            if company is None:
                return
            together = [length, *company]
            count = int(min(self.left[n] // together.count(n) for n in together))
            for place, n in enumerate(together):
                self._take(n, count, self.rows, sum(together[:place]))
            self.rows += count

    def _best_fit(self) -> None:
        """Longest first, each piece to the fullest row that has room for it, many rows at a time."""
        open_rows: list[list[tuple[int, int]]] = [[] for _ in range(self.room + 1)]  # (row, count) by room left
        has_rows = np.zeros(self.room + 1, bool)

        def put_back(room: int, row: int, count: int) -> None:
            if count:
                open_rows[room].append((row, count))
                has_rows[room] = True

        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                left, fitting = int(self.left[length]), has_rows[length:]
                room = length + int(fitting.argmax()) if fitting.any() else self.room
                per_row = room // length
                if fitting.any():
                    row, count = open_rows[room].pop()
                    has_rows[room] = bool(open_rows[room])
                else:
                    row, count = self.rows, -(-left // per_row)
                    self.rows += count
                full = min(count, left // per_row)
                if full:
                    self._take(length, full * per_row, row, self.room - room, per_row)
                    put_back(room - per_row * length, row, full)
                else:
                    self._take(length, left, row, self.room - room, per_row)
                    put_back(room - left * length, row, 1)
                put_back(room, row + max(full, 1), count - max(full, 1))


def best_company(others: np.ndarray, room: int) -> list[int] | None:
    """The pieces to put into `room` beside another one so that no other choice can be better.

    `others[n]` is the number of pieces of length n. One choice is at least as good as another if the
    pieces of the other fit, in groups, into the places of its own. None if none is known to be best:
    rows of four pieces or more are not judged.
    """
    sizes = np.flatnonzero(others[: room + 1])
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return []
    longest = int(sizes[-1])
    if longest == room:
        return [longest]
    smallest = np.repeat(sizes[:3], np.minimum(others[sizes[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    second = sizes[sizes <= room - longest]
    if len(second) and second[-1] == longest and others[longest] == 1:
        second = second[:-1]
    # Pairs that don't fit into the place of the longest: what is the longest shorter piece of one?
    partner = sizes[np.maximum(np.searchsorted(sizes, room - sizes, side="right") - 1, 0)]
    pair = (partner + sizes <= room) & ((partner > sizes) | (partner == sizes) & (others[sizes] > 1))
    shorter = sizes[pair & (partner + sizes > longest)]
    if len(shorter) and (not len(second) or shorter[-1] > second[-1]):
        return None
    return [longest, int(second[-1])] if len(second) else [longest]


def _cut(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of the given sizes in pieces: document, number and length of each."""
    pieces = -(-sizes // length)
    doc, piece = np.repeat(np.arange(len(sizes)), pieces), ranges(np.zeros(len(sizes), np.int64), pieces)
    return doc, piece, np.minimum(sizes[doc] - piece * length, length)


def write_pieces(docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = LENGTH) -> None:
    """Write each document's token ids and `end_id`, cut into pieces of at most `length`.

    `tokenizer` is the JSON text of a lower-casing word tokenizer. `nth` numbers the pieces of one
    length within a task's `part`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        coder, encoder, part = DistinctCoder(), PartEncoder(Tokenizer.from_str(sent.value)), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            first = 0
            for ids, sizes in encode_texts(batch["text"], encoder, coder):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                doc, piece, long = _cut(sizes + 1, length)
                order = np.argsort(long, kind="stable")
                counts = np.bincount(long, minlength=length + 1)
                nth = np.empty(len(long), np.int64)
                nth[order] = ranges(seen, counts)
                seen += counts
                offsets = np.r_[0, np.cumsum(long)].astype(np.int32)
                columns = [
                    batch["doc_id"].take(pa.array(doc + first)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * length),
                    pa.array(long),
                    pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                    pa.array(np.full(len(long), part, np.int32)),
                    pa.array(nth),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
                first += len(sizes)

    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs.mapInArrow(encode, PIECES).write.parquet(folder)


def place_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """`pieces`, as written by `write_pieces`, with `sequence_id` and `offset` for `part` and `nth`.

    The driver gets one count for each length and makes the plan from them.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    totals = np.zeros(length + 1, np.int64)
    for size, n in counts.groupBy("length").agg(F.sum("n")).collect():
        totals[size] = n
    runs = np.array(sorted(Plan(totals).runs), np.int64).reshape(-1, len(Run._fields)).T
    sent = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("long")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        lengths, first, _, row, per_row, offset = sent.value
        size, number = size.to_numpy(), number.to_numpy()
        key = lengths * KEY + first
        run = np.searchsorted(key, size * KEY + number, side="right") - 1
        number = number - first[run]
        return pa.array((row[run] + number // per_row[run]) * length + offset[run] + number % per_row[run] * size)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("nth")))
    sequence, offset = F.expr(f"place div {length}"), F.col("place") % length
    kept = [name for name in pieces.columns if name not in ("part", "nth")]
    return placed.select(*kept, sequence.alias("sequence_id"), offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) for every piece of every document.

    Null and empty texts have the end id alone, texts of any length are packed whole, rows without or
    with equal doc_id each count, other columns are ignored, and an empty table gives no rows.
    """
    folder = f"{work_dir(docs.sparkSession, 'packing')}/pieces"
    write_pieces(docs, tokenizer, folder, end_id, length)
    return place_pieces(docs.sparkSession.read.parquet(folder), length)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed rows themselves, ready to train on."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda piece: piece["ids"])).alias("ids"))


@F.arrow_udf(LongType())
def checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian 32-bit integers."""
    ids = ids.cast(pa.large_list(pa.int32()))
    values, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())


def document_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents and describe each piece by its place and the checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    written = f"{work_dir(spark, 'packing')}/pieces"
    write_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, written, end_id=1)
    pieces = spark.read.parquet(written)
    described = pieces.withColumn("ids_crc32", checksum("ids")).drop("ids")  # before the join, which then moves no ids
    return place_pieces(described).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
