"""Distances between sources against a plain sum over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ticklake.llm import divergence
from ticklake.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, top=200):
    """The audit as stated, over dictionaries."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        found = Counter(t.translate(LOWER) for t in TERM.findall(text))
        counts[lang, source].update(found)
        docs[lang].update(found.keys())
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {source: shares(counts[lang, source]) for source in sources}
        q = shares(sum((counts[lang, source] for source in sources), Counter()))
        for a in sources:
            parts = {
                "pair": [(sum((p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept), b) for b in sources - {a}],
                "term": [((p[a][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, a][t] and p[a][t] > q[t]],
            }
            for part, found in parts.items():
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, a, part, item, value, i + 1) for i, (value, item) in enumerate(ranked) if part == "pair" or i < top]
    return sorted(out)


def made_up_rows(seed):
    draw = random.Random(seed)
    words = ["Der", "der", "Ähre", "ähre", "x1y", "naïve", "日本", "the", "a", "it's", "café"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["hot", "hot", "b", "c", None]), " ".join(draw.choices(words, k=draw.randrange(30))))
        for _ in range(120)
    ]
    return rows + [("en", "silent", None), ("xx", "only", "one two"), ("yy", "p", ""), ("yy", "q", "1 2"), rows[0], rows[0], ("en", "b", "long " * 300_000)]


def test_audit_matches_a_plain_sum(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 20)
    rows = made_up_rows(1)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, number int").repartition(5)
    got = audit_sources(docs)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_only_the_top_terms_are_listed(spark):
    rows = [("en", source, " ".join(f"t{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300) if i % 3 or source == "b")) for source in "aabbb"]
    got = audit_sources(spark.createDataFrame(rows, "lang string, source string, text string"))
    assert sorted(map(tuple, got.collect())) == plain(rows)
    assert got.where("part = 'term' and source = 'a'").count() == 200


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
