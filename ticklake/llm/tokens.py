"""Token ids of whole documents in ORC files, ordered by document id.

ORC stores the ids run-length encoded, in stripes that readers take in parallel. Row indexes and
Bloom filters on doc_id let a reader skip stripes without the document it looks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.distinct import DistinctCoder
from ticklake.llm.words import LOWER, span_hashes, text_slices
from ticklake.session import work_dir

FILE_BYTES = 64 << 20
JOINED = 500
SCHEMA = "part int, doc_id long, ids array<int>"
ORC = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}
# Kinds of bytes: 0 white space, 1 ASCII letter, 2 other ASCII, 3 apostrophe, 4 not ASCII.
_KIND = np.full(256, 4, np.uint8)
_KIND[:128] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[39] = 3
_CUT = np.zeros((5, 5), bool)
_CUT[0, 1:] = True
_CUT[1, [2, 3]] = _CUT[2, 1] = True


def _parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts start and end that a lower-casing word tokenizer never joins.

    These are the runs between white space, cut again between an ASCII letter and a sign.
    """
    kind = np.r_[np.uint8(0), _KIND[data], np.uint8(0)]
    begins = _CUT[kind[:-1], kind[1:]]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = kind[firsts + 1] > 0
    start = np.flatnonzero(begins)
    space = np.flatnonzero((kind[1:] == 0) & (kind[:-1] > 0))
    end = np.minimum(np.r_[start[1:], len(data)], space[np.searchsorted(space, start, side="right")] if len(start) else 0)
    return start, end


class PartEncoder:
    """Encodes parts of texts. Plain words go to the tokenizer many at a time, joined by spaces.

    Their ids are told apart by the tokens that end a word, so the tokenizer must mark these with
    `</w>`. A plain word has Latin letters only and so is one word to the tokenizer.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts of any kind, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.int32), np.array([len(x) for x in found], np.int64)

    def __call__(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in order, and how many each has."""
        plain = np.array([max(part) < "\u0250" and part.lower().isalpha() for part in parts], bool)
        words = [part for part, ok in zip(parts, plain) if ok]
        ids, _ = self.whole([" ".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)])
        word_size = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(word_size) != len(words):
            return self.whole(parts)
        other_ids, other_size = self.whole([part for part, ok in zip(parts, plain) if not ok])
        size = np.empty(len(parts), np.int64)
        size[plain], size[~plain] = word_size, other_size
        out, of_word = np.empty(size.sum(), np.int32), np.repeat(plain, size)
        out[of_word], out[~of_word] = ids, other_ids
        return out, size


def encode_texts(column: pa.Array, encoder: PartEncoder, coder: DistinctCoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of whole texts, slice by slice, and how many each text has.

    Equal to the tokenizer's own encoding of each text: a text that may hold a special token's
    string goes to it whole, any other in distinct parts.
    """
    for _, data, bounds in text_slices(column):
        raw = data.tobytes()
        if b"<|" in raw:
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            yield encoder.whole(texts)
            continue
        start, end = _parts(data, bounds)

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return encoder([raw[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), end[new].tolist())])

        ids, size = coder.codes(span_hashes(LOWER[data], start, end), encode)
        sums = np.r_[0, np.cumsum(size)]
        yield ids, np.diff(sums[np.searchsorted(start, bounds)])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Write each document's ids and `end_id` to ORC files in ascending order of doc_id.

    `tokenizer` is the JSON text of a lower-casing word tokenizer. Reads `doc_id` and `text` and
    ignores other columns. Null and empty texts have the end id alone. Rows without doc_id come
    first; rows that share one stand together, ordered by text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        coder, encoder, part = DistinctCoder(), PartEncoder(Tokenizer.from_str(sent.value)), TaskContext.get().partitionId()
        for batch in batches:
            first = 0
            for ids, size in encode_texts(batch["text"], encoder, coder):
                ends = np.cumsum(size)
                ids = np.insert(ids, ends, end_id)
                offsets = np.r_[0, ends + np.arange(1, len(size) + 1)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(size), part, np.int32)),
                        batch["doc_id"].slice(first, len(size)),
                        pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                    ],
                    names=["part", "doc_id", "ids"],
                )
                first += len(size)

    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.repartitionByRange(int(size // FILE_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**ORC).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(part, doc_id, ids) as written; filters on doc_id skip stripes by index and Bloom filter."""
    return spark.read.schema(SCHEMA).orc(folder)


def describe_token_files(tokens: DataFrame) -> DataFrame:
    """Per document: ids before it in the whole data set, its number of ids, and their CRC-32."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        ids = ids.cast(pa.large_list(pa.int32()))
        values, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    rows = tokens.select(
        "part", "doc_id", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )
    parts = tokens.groupBy("part").agg(F.sum(F.size("ids")).alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")  # one row for each file
    place = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(parts.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(place) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files and describe what the files hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    out = f"{work_dir(spark, 'tokens')}/ids"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, out, end_id=1)
    return describe_token_files(read_token_files(spark, out))
