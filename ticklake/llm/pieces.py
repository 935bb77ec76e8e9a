"""SentencePiece encoding by the most likely pieces, and decoding, over whole texts.

Pieces lie in a double-array trie: from state s, byte b leads to base[s] + b if check there is s.
A Viterbi search over the trie picks the pieces with the largest sum of log scores. Characters
without a piece become one piece for each byte. A space marks the start of a word; a text gets one
more in front, which decoding takes off again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from ticklake.llm.distinct import DistinctCoder, ranges
from ticklake.llm.words import span_hashes, text_slices

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
DECODED_IDS = 1 << 18


class Pieces(NamedTuple):
    """A vocabulary: the trie with each state's piece or -1, log scores, byte pieces, and bytes."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_piece: np.ndarray
    text: np.ndarray
    text_start: np.ndarray


def build_pieces(pieces: list[tuple[bytes, float]], byte_piece: list[int]) -> Pieces:
    """Lay out the trie. `pieces` has each id's bytes, with spaces for markers, and its log score.

    Ids with empty bytes and the 256 ids of `byte_piece` are left out of the trie.
    """
    left_out = set(byte_piece)
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for i, (text, _) in enumerate(pieces):
        if text and i not in left_out:
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.setdefault(node, i)
    size = 2 * len(children) + 1024
    base, check, piece = (np.full(size, -1, np.int32) for _ in range(3))
    free = np.ones(size, bool)
    free[0], check[0], state, lowest = False, 0, {0: 0}, 256
    for node, own in enumerate(children):  # parents come before their children
        at = state.pop(node)
        piece[at] = ends.get(node, -1)
        if not own:
            continue
        keys = np.fromiter(own, np.int64)
        while not free[lowest]:
            lowest += 1
        reach = 64
        while True:  # the first place, from the lowest free state on, where all children fit
            places = lowest + np.flatnonzero(free[lowest : lowest + reach]) - keys.min()
            fits = free[places[:, None] + keys].all(axis=1)
            if fits.any():
                place = int(places[fits.argmax()])
                break
            reach *= 4
        base[at], check[place + keys], free[place + keys] = place, at, False
        state.update((child, place + byte) for byte, child in own.items())
    text_start = np.r_[0, np.cumsum([len(text) for text, _ in pieces])]
    return Pieces(
        base,
        check,
        piece,
        np.array([score for _, score in pieces]),
        np.array(byte_piece, np.int32),
        np.frombuffer(b"".join(text for text, _ in pieces), np.uint8),
        text_start,
    )


def read_pieces(path: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A unigram model holds log scores. A merge model holds ranks instead; its pieces get the log
    probability that Zipf's law gives their rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        total = np.log(np.log(len(scores)) + np.euler_gamma)
        scores = [-np.log1p(-score) - total for score in scores]
    byte_piece = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    value = {i: bytes([byte]) for byte, i in enumerate(byte_piece)}
    for i in ids:
        if not (i in value or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            value[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    return build_pieces([(value.get(i, b""), score) for i, score in zip(ids, scores)], byte_piece)


def best_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Most likely ids of each span of UTF-8 bytes, and how many each has.

    All spans advance together, one byte at a time, longest first so that the open ones lie in front.
    """
    order = np.argsort(start - end, kind="stable")
    start, size = start[order], (end - start)[order]
    cell = np.cumsum(size + 1) - size - 1
    text = data[ranges(start, size + 1).clip(max=max(0, len(data) - 1))]
    back_id = np.r_[np.int32(0), pieces.byte_piece[text[:-1]]][: len(text)]  # a byte alone, unless bettered
    back_size = np.ones(len(text), np.int32)
    best = np.full(len(text), -np.inf)
    best[cell] = 0
    unknown = pieces.score[pieces.piece[pieces.piece >= 0]].min(initial=0) - UNKNOWN_PENALTY
    char_size = np.ones(256, np.int64)
    char_size[0xC0:], char_size[0xE0:], char_size[0xF0:] = 2, 3, 4
    for at in range(int(size.max(initial=0))):
        open_ = np.searchsorted(-size, -at)
        here = cell[:open_] + at
        reached = best[here] > -np.inf
        here, left = here[reached], size[:open_][reached] - at
        after = here + np.minimum(char_size[text[here]], left)
        worse = best[after] < best[here] + unknown
        best[after[worse]] = best[here[worse]] + unknown
        back_id[after[worse]], back_size[after[worse]] = pieces.byte_piece[text[after[worse] - 1]], 1
        state, depth, score = np.zeros(len(here), np.int64), 0, best[here]
        while len(here):
            following = pieces.base[state] + text[here + depth]
            found = (pieces.base[state] >= 0) & (pieces.check[following] == state)
            depth += 1
            here, left, score, state = here[found], left[found], score[found], following[found]
            piece = pieces.piece[state]
            total = score + pieces.score[piece]
            better = (piece >= 0) & (total > best[here + depth])
            to = here[better] + depth
            best[to], back_id[to], back_size[to] = total[better], piece[better], depth
            more = left > depth
            here, left, score, state = here[more], left[more], score[more], state[more]
    span, at, steps = np.arange(len(size)), cell + size, []
    while len(span):
        going = at > cell[span]
        span, at = span[going], at[going]
        steps.append((span, back_id[at]))
        at = at - back_size[at]
    count = np.zeros(len(size), np.int64)
    for span, _ in steps:
        count[span] += 1
    final = np.empty(len(size), np.int64)
    final[order] = count
    ends = np.cumsum(final)[order]
    ids = np.empty(count.sum(), np.int32)
    for step, (span, own) in enumerate(steps):
        ids[ends[span] - 1 - step] = own
    return ids, final


def encode_texts(column: pa.Array, pieces: Pieces, coder: DistinctCoder) -> pa.ListArray:
    """Ids of whole texts. No piece goes on from another character to a space, so texts are cut there."""
    all_ids, all_sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, data, bounds in text_slices(column):
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 32)
        bounds = bounds + np.r_[0, np.cumsum(filled)]
        space = data == 32
        begins = space & ~np.r_[False, space[:-1]]
        begins[bounds[:-1][filled]] = True
        start = np.flatnonzero(begins)
        end = np.r_[start[1:], len(data)][: len(start)]
        encode = lambda new: best_pieces(data, start[new], end[new], pieces)
        ids, size = coder.codes(span_hashes(data, start, end), encode)
        all_ids.append(ids)
        all_sizes.append(np.diff(np.r_[0, np.cumsum(size)][np.searchsorted(start, bounds)]))
    offsets = np.r_[0, np.cumsum(np.concatenate(all_sizes))]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(np.concatenate(all_ids), pa.int32()))


def decode_ids(column: pa.ListArray, pieces: Pieces) -> pa.Array:
    """Texts of id lists, without the first space; bytes that make no character become U+FFFD."""
    ids, offsets, texts, row = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy(), [], 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + DECODED_IDS, side="right")) - 1)
        own = ids[offsets[row] : offsets[last]]
        size = np.diff(pieces.text_start)[own]
        raw = pieces.text[ranges(pieces.text_start[own], size)].tobytes()
        bounds = np.r_[0, np.cumsum(size)][offsets[row : last + 1] - offsets[row]].tolist()
        spans = ((a + (raw[a : a + 1] == b" " and b > a), b) for a, b in zip(bounds, bounds[1:]))
        texts += [raw[a:b].decode("utf-8", "replace") for a, b in spans]
        row = last
    return pa.array(texts, pa.string())


def with_pieces(docs: DataFrame, pieces: Pieces, column: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text; null and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = DistinctCoder()
        for text in texts:
            yield encode_texts(text, Pieces(*sent.value), coder)

    return docs.withColumn(column, encode("text"))


def with_decoded(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for."""
    sent = encoded.sparkSession.sparkContext.broadcast(tuple(pieces))

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, Pieces(*sent.value))

    return encoded.withColumn(column, decode(ids))


def default_pieces(tokenizer_dir: str | None = None) -> Pieces:
    return read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again."""
    pieces = default_pieces()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = with_decoded(with_pieces(docs, pieces), pieces)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
        "piece_ids",
    )
