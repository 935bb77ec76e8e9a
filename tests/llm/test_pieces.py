"""Piece search against brute force, and exact round trips."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ticklake.llm import pieces as p
from ticklake.llm.distinct import DistinctCoder

WORDS = {"a": -1.0, "ab": -1.5, "b": -2.0, "abc": -4.0, " a": -1.2, "bc": -1.1, " ": -0.5, "é": -3.0, "  ": -0.7, "éa": -3.1}
SMALL = p.build_pieces([(bytes([i]), 0.0) for i in range(256)] + [(w.encode(), s) for w, s in WORDS.items()], list(range(256)))
FULL = p.default_pieces()


def best_score(text: str) -> float:
    """Largest sum of log scores over all ways to cut a text into pieces or unknown characters."""

    @cache
    def rest(at: int) -> float:
        if at == len(text):
            return 0.0
        unknown = min(WORDS.values()) - p.UNKNOWN_PENALTY + rest(at + 1)
        return max([unknown, *(s + rest(at + len(w)) for w, s in WORDS.items() if text.startswith(w, at))])

    return rest(0)


def own_score(ids: list[int], text: str) -> float:
    data = b"".join(SMALL.text[SMALL.text_start[i] : SMALL.text_start[i + 1]].tobytes() for i in ids)
    assert data.decode() == text
    single = b"".join(bytes([i]) for i in ids if i < 256).decode()
    return sum(SMALL.score[i] for i in ids if i >= 256) + len(single) * (min(WORDS.values()) - p.UNKNOWN_PENALTY)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcé 日x", max_size=14), max_size=6))
def test_finds_the_best_pieces(texts):
    found = p.encode_texts(pa.array(texts, pa.string()), SMALL, DistinctCoder()).to_pylist()
    for text, ids in zip(texts, found):
        expected = best_score(" " + text) if text else 0.0
        assert np.isclose(own_score(ids, " " + text if text else ""), expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=30) | st.text(f"ab \n{p.MARKER}", max_size=9), max_size=5))
def test_round_trip(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    assert p.decode_ids(p.encode_texts(pa.array(texts, pa.string()), FULL, DistinctCoder()), FULL).to_pylist() == texts


def test_columns(spark):
    rows = [(1, "two  words\n", 5), (None, None, 6), (2, "", 7), (2, "é" * 3000 + " x" * 50_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    got = p.with_decoded(p.with_pieces(docs, FULL), FULL).collect()
    assert [r.decoded for r in got] == [text or "" for _, text, _ in rows]
    assert [len(r.piece_ids) == 0 for r in got] == [False, True, True, False]
    assert p.with_pieces(docs.limit(0), FULL).collect() == []
