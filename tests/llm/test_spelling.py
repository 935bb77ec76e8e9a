"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ticklake.llm import spelling
from ticklake.llm.spelling import spelling_variants

LOWER = {c: c + 32 for c in range(65, 91)}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    n = Counter(w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    found = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 5 * n[w] else None for w, v in found.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(found[w]), n[form[w]] if form[w] else -1) for w in n)


def made_up_texts(seed):
    draw = random.Random(seed)
    bases = ["summer", "sommer", "größte", "Élèves", "letter", "lettre", "abcdefg", "anagram", "marganaa", "nagaram"]
    words = []
    for base in bases + ["".join(draw.choices("abcdeé", k=6)) for _ in range(60)]:
        words += [base] * draw.choice([5, 30, 200, 1000])
        for _ in range(6):
            at = draw.randrange(len(base))
            words += [base[:at] + draw.choice(["", "x", "ÿ", base[at] * 2]) + base[at + 1 :]] * draw.choice([4, 5, 7, 40])
    draw.shuffle(words)
    return [" ".join(words[at : at + 50]) for at in range(0, len(words), 50)] + [None, "", "1 2", "ab-" * 9, "q" * 70_000 + " "] * 5


@pytest.mark.parametrize("cell", [10_000, 8])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE", 150)
    texts = made_up_texts(cell)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    got = [(r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or -1) for r in spelling_variants(docs).collect()]
    assert sorted(got) == plain(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
