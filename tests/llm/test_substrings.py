"""Repeated-window removal against a brute-force version on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from ticklake.llm.substrings import remove_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    words = [WORD.findall(text or "") for _, text in rows]
    first: dict = {}
    for (doc, _), own in zip(rows, words):
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), own in zip(rows, words):
        gone = {
            i + k
            for i in range(len(own) - window + 1)
            if first[tuple(own[i : i + window])] < doc
            for k in range(window)
        }
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out.append((doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    """Random words with shared passages, exact copies, odd white space, empty and null texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 3)))
    passages = [[word() for _ in range(20)] for _ in range(4)]
    rows = []
    for doc in range(120):
        own = [word() for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(passages)[rng.randint(0, 5) :]
        rows.append((doc * 7 % 120, rng.choice([" ", "  ", "\n", "\t "]).join(own)))
    return rows + [(200, rows[3][1]), (201, rows[3][1]), (202, ""), (203, None), (204, " \n "), (-5, rows[9][1])]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (13, 3):
        got = sorted(map(tuple, remove_repeats(docs, window, sketch_bits=18).collect()))
        assert got == brute_force(rows, window)


def test_full_sketch_loses_nothing(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, remove_repeats(docs, 4, sketch_bits=16).collect()))
    assert got == brute_force(rows, 4)


def test_null_ids_extra_columns_and_empty_tables(spark):
    text = " ".join(map(str, range(15)))
    docs = spark.createDataFrame([(None, text, 1, "x"), (4, text, 1, "x")], "doc_id long, text string, block int, bin string")
    got = {r.doc_id: r.n_removed for r in remove_repeats(docs, sketch_bits=16).collect()}
    assert got == {None: 0, 4: 15}
    assert remove_repeats(docs.limit(0), sketch_bits=16).collect() == []
