"""Licence texts in documents, by the Dice coefficient of word bigrams with licence templates.

A passage is a line of a document, a paragraph of several lines, or, inside longer text, what follows
the two words that a template begins with, as far as that template is long. Both sides are normalised to
lower-case words of letters and digits. Dice is 2 * shared / (own + template's), so at a threshold
t a passage can only match a template if its number of bigrams lies between the template's times
t / (2 - t) and times (2 - t) / t. It also has to share so many bigrams that it must hold one of a
few words chosen for each template. Both tests leave out most passages and lose no match.

Notices of related licences differ in a word or two, so a passage counts only for the licence whose
template is closest.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.75

# Frequent in any English text, so they tell little.
COMMON = set("a all an and any as at be by can either for from has in is it may not of on or that the this to under use with you".split())

# Notices and short licences as their authors word them. Version numbers tell some of them apart.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Proprietary", "All rights reserved."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
]
# Licences that source files name by identifier.
IDENTIFIERS = "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-3.0 AGPL-3.0 MPL-2.0 MIT ISC CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0".split()
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS]
TEMPLATES += [("BSD", f"SPDX-License-Identifier: BSD-{n}-Clause") for n in (2, 3)]


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _signs(templates: list[tuple[str, str]], threshold: float) -> list[list[str]]:
    """For each template, words of which every passage that matches it holds at least one.

    Words that many templates have come first, so that all templates together need few.
    """
    use = Counter(word for _, text in templates for word in set(_words(text)))
    signs = []
    for _, text in templates:
        bigrams = _bigrams(_words(text))
        may_miss = len(bigrams) * (1 - threshold / (2 - threshold))
        chosen: set[str] = set()
        for word in sorted(set(_words(text)), key=lambda w: (w in COMMON or w.isdigit(), -use[w], w)):
            if sum(bool(set(pair.split()) & chosen) for pair in bigrams) > may_miss:
                break
            chosen.add(word)
        signs.append(sorted(chosen))
    return signs


def _passages(text: Column) -> Column:
    """Lines, and paragraphs of more than one line."""
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    return F.array_distinct(F.concat(F.split(text, "\n"), paragraphs))


def _openings(text: Column, templates: list[tuple[str, str]]) -> Column:
    """Text from each place where a template's first two words stand, up to the longest such template's length."""
    longest: dict[tuple[str, ...], int] = {}
    for words in (_words(text) for _, text in templates):
        if len(words) > 1:
            longest[tuple(words[:2])] = max(len(words), longest.get(tuple(words[:2]), 0))
    found = [
        F.regexp_extract_all(
            text, F.lit(f"(?i)(?<![a-z0-9]){a}[^a-z0-9]++{b}(?![a-z0-9])(?:[^a-z0-9]++[a-z0-9]++){{0,{size - 2}}}+"), F.lit(0)
        )
        for (a, b), size in longest.items()
    ]
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *found))


def find_licences(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """(doc_id, licence, similarity, passage): the best passage for each licence in a document.

    A passage found inside longer text is given as its normalised words.
    A passage stands for its most similar licence alone, or for several that are equally similar.
    Reads `doc_id` and `text` and ignores other columns. Null and empty texts hold no licence.
    Rows that share a doc_id, null included, count as one document. Of passages with equal
    similarity the shortest is given. Templates of fewer than two words match nothing.
    """
    spark = docs.sparkSession
    of_template = _signs(templates, threshold)
    signs = sorted({sign for own in of_template for sign in own})
    known = [
        (name, _bigrams(_words(text)), len(_words(text)), sign)
        for (name, text), own in zip(templates, of_template)
        for sign in own
    ]
    known = spark.createDataFrame(known, "licence string, template array<string>, length int, sign string")
    sizes = [len(_bigrams(_words(text))) for _, text in templates] or [0]
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    text = F.col("text")
    signed_text = f"(?i)(?<![a-z0-9])(?:{'|'.join(signs) or '$^'})(?![a-z0-9])"
    whole = F.transform(_passages(text), lambda p: F.struct(F.lit(False).alias("inside"), p.alias("passage")))
    inner = F.transform(_openings(text, templates), lambda p: F.struct(F.lit(True).alias("inside"), p.alias("passage")))
    passages = (
        docs.where(text.rlike(signed_text))
        .select("doc_id", F.explode(F.concat(whole, inner)).alias("found"))
        .select("doc_id", "found.*")
        .where(F.col("passage").rlike(signed_text))
        .withColumn("words", F.filter(F.split(F.lower("passage"), "[^a-z0-9]+"), lambda w: w != ""))
        .where(F.size("words") > 1)
    )
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b)
    )
    sized = passages.withColumn("pairs", pairs).withColumn("own", F.array_distinct("pairs"))
    sized = sized.where((F.size("own") >= low * min(sizes)) & (F.col("inside") | (F.size("own") <= high * max(sizes))))
    signed = sized.withColumn("sign", F.explode(F.array_intersect("words", F.array(*[F.lit(s) for s in signs]))))
    cut = F.when(F.col("inside"), F.array_distinct(F.slice("pairs", F.lit(1), F.greatest(F.col("length") - 1, F.lit(0)))))
    size, template = F.size("own"), F.size("template")
    fitting = signed.join(F.broadcast(known), "sign").withColumn("own", F.coalesce(cut, "own"))
    fitting = fitting.where((size >= low * template) & (size <= high * template))
    scored = fitting.withColumn("similarity", 2 * F.size(F.array_intersect("own", "template")) / (size + template))
    matches = scored.where(F.col("similarity") >= threshold).groupBy("doc_id", "inside", "passage")
    match = F.struct("similarity", "licence", F.when(F.col("inside"), F.array_join(F.slice("words", F.lit(1), F.col("length")), " ")).alias("part"))
    closest = matches.agg(F.max("similarity").alias("similarity"), F.collect_set(match).alias("all"))
    named = closest.select("doc_id", "passage", "similarity", F.explode("all").alias("match")).where("match.similarity = similarity")
    named = named.withColumn("passage", F.coalesce("match.part", "passage"))
    best = F.max_by(F.struct("similarity", "passage"), F.struct("similarity", -F.length("passage"), "passage")).alias("best")
    return (
        named.groupBy("doc_id", F.col("match.licence").alias("licence"))
        .agg(best)
        .select("doc_id", "licence", "best.similarity", "best.passage")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document's text names or holds."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
