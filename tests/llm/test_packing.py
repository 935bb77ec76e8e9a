"""Packing plans against an exhaustive search, and packed documents against the tokenizer."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm.packing import Plan, pack_documents, sequences


def fewest_rows(lengths, room):
    """The least number of rows, by trying every way."""

    @cache
    def search(rest):
        if not rest:
            return 0
        best, first, others = len(rest), rest[0], rest[1:]

        def fill(at, space, kept):
            nonlocal best
            if at == len(others):
                best = min(best, 1 + search(kept))
                return
            fill(at + 1, space, kept + (others[at],))
            if others[at] <= space:
                fill(at + 1, space - others[at], kept)

        fill(0, room - first, ())
        return best

    return search(tuple(sorted(lengths, reverse=True)))


def rows_of(plan, lengths):
    """Pieces by row, as (offset, length); each number of a length occurs once."""
    rows, seen = {}, {}
    for run in plan.runs:
        for k in range(run.count):
            seen.setdefault(run.length, []).append(run.first + k)
            rows.setdefault(run.row + k // run.per_row, []).append((run.offset + k % run.per_row * run.length, run.length))
    assert {n: sorted(x) for n, x in seen.items()} == {n: list(range(lengths.count(n))) for n in set(lengths)}
    assert set(rows) == set(range(plan.rows))
    for pieces in rows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= plan.room
    return rows


@pytest.mark.parametrize("seed", range(150))
def test_long_pieces_are_packed_as_well_as_can_be(seed):
    draw = random.Random(seed)
    room = draw.choice([10, 20, 37])
    lengths = [draw.randrange(room // 4 + 1, room + 1) for _ in range(draw.randrange(1, 10))]
    plan = Plan(np.bincount(lengths, minlength=room + 1))
    rows_of(plan, lengths)
    assert plan.rows == fewest_rows(lengths, room)


def test_many_pieces_fill_their_rows():
    draw = random.Random(5)
    lengths = [min(4096, max(1, int(draw.lognormvariate(6, 1)))) for _ in range(20_000)] + [700] * 9_000 + [4096] * 50
    plan = Plan(np.bincount(lengths, minlength=4097))
    rows_of(plan, lengths)
    assert plan.rows <= -(-sum(lengths) // 4096) + 1


def test_packed_documents_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["Some", "words", "größer", "x1", "!?", "日本"], k=draw.randrange(60))) for _ in range(200)]
    texts += [None, "", "long text " * 400, "same words here"] + ["same words here"] * 30
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)], "doc_id long, text string, length int")
    with open(path, encoding="utf-8") as file:
        packed = pack_documents(docs.repartition(5), file.read(), end_id=1, length=64)
    rows = packed.collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) <= 64 and r.piece * 64 == r.start
        ids += r.ids
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in [*enumerate(texts), (None, "no id")]}
    total = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(total[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, total.values())) == sum(r.length for r in rows) and max(map(len, total.values())) <= 64


def test_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), file.read(), end_id=1).count() == 0
