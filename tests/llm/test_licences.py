"""Licence scan against a brute-force comparison of every passage with every template."""

from __future__ import annotations

import random
import re

from ticklake.llm.licences import TEMPLATES, THRESHOLD, find_licences


def words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def bigrams(text: str) -> set:
    words = words_of(text)
    return set(zip(words, words[1:]))


def openings(text: str) -> list[list[str]]:
    """Words from each place where a template's first two stand; such stretches of one kind don't overlap."""
    words, found = words_of(text), []
    for start in {tuple(words_of(t)[:2]) for _, t in TEMPLATES}:
        longest, i = max(len(words_of(t)) for _, t in TEMPLATES if tuple(words_of(t)[:2]) == start), 0
        while i < len(words):
            if tuple(words[i : i + 2]) == start:
                found.append(words[i : i + longest])
                i += longest
            else:
                i += 1
    return found


def brute_force(rows: list[tuple]) -> dict:
    best: dict = {}
    for doc, text in rows:
        for passage in [*(text or "").split("\n"), *re.split(r"\n[ \t\r]*\n", text or ""), *openings(text or "")]:
            scores = []
            for licence, template in TEMPLATES:
                part = passage if isinstance(passage, str) else " ".join(passage[: len(words_of(template))])
                a, b = bigrams(part), bigrams(template)
                scores.append((2 * len(a & b) / (len(a) + len(b)), licence))
            for dice, licence in scores:
                if dice >= THRESHOLD and dice == max(scores)[0]:
                    best[doc, licence] = max(dice, best.get((doc, licence), 0))
    return best


def test_matches_brute_force(spark):
    rng = random.Random(6)
    rows = [(None, TEMPLATES[0][1]), (900, None), (901, ""), (902, "license"), (903, "x " * 9000), (904, "no\n\nlicence here")]
    for doc in range(300):
        words = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 5)):
            words[rng.randrange(len(words))] = rng.choice(["", "license", "other words", "the"])
        if rng.random() < 0.4:
            words.insert(rng.randrange(len(words)), "\n")
        rows.append((doc % 290, "Some text.\n\n" + " ".join(words) + rng.choice(["", "\n", " More.", "\n\nEnd"])))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = {(r.doc_id, r.licence): r.similarity for r in find_licences(docs).collect()}
    assert got == brute_force(rows)
    assert find_licences(docs.limit(0)).collect() == []


def test_related_licences_are_told_apart(spark):
    lines = {name: text for name, text in TEMPLATES if text.startswith("This work is licensed under the GNU")}
    docs = spark.createDataFrame([(i, f"Some text.\n{text}\nMore.") for i, text in enumerate(lines.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in find_licences(docs).collect()) == list(enumerate(lines))


def test_licences_inside_longer_text(spark):
    texts = {
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
        "that the following conditions\nare met:\n1. Redistributions must keep this list.\nint main() {}",
        "MIT": "This project is licensed under the MIT License - see the LICENSE file for details.",
        "Apache-2.0": "The code in this folder is licensed under the Apache License, Version 2.0, unless a file says otherwise.",
        "Proprietary": "Copyright (c) 2020 Example Ltd. All rights reserved.",
        "GPL-3.0": "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os",
        "ISC": "/* SPDX-License-Identifier: ISC */ int x;",
    }
    clean = ["The rights of way are reserved for permission holders.", "She licensed under her own name the work of others."]
    docs = spark.createDataFrame(list(enumerate([*texts.values(), *clean])), "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in find_licences(docs).collect()) == list(enumerate(texts))
