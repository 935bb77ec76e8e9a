"""Personal-data patterns against plain regular expressions, and spans that repeats add.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from ticklake.llm.personal import learn_factors, pattern_spans, redacted, with_personal_data, without_personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
PARTS = ["a@b.c", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.256", "1.2.3.4", "007.1.1.1", "é", "@", ".", " ", "-", "+", "12", "x"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_patterns(text):
    found = pattern_spans(text)
    assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)]
    valid = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert [s[1:] for s in found if s[0] == 1] == valid


def test_repeats_are_added_and_redacted(spark):
    filler = [(i, f"call +1 (555) 010-{i} or version 2.{i % 7} of line {i}") for i in range(2000, 2200)]
    text = "Call +1 (555) 010-7788 today. Later: 010-7788, please. Build 2026 is out."
    rows = [*filler, (1, text), (2, None), (3, ""), (3, "no data"), (None, "mail é x.y@mail.example now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = with_personal_data(docs, learn_factors(docs))
    got = {r.text: r for r in found.where("doc_id is null or doc_id < 10").collect()}
    assert [tuple(s) for s in got[text].pattern_spans] == [("phone", 5, 22)]
    assert [text[s.start : s.end] for s in got[text].added_spans] == ["010-7788"]
    assert [len(got[t].pattern_spans) + len(got[t].added_spans) for t in (None, "", "no data")] == [0, 0, 0]
    clean = found.withColumn("text", redacted("text", "pattern_spans", "added_spans"))
    texts = {r.text for r in clean.where(F.expr("doc_id is null or doc_id < 10")).collect()}
    assert texts == {"Call [PHONE] today. Later: [PHONE], please. Build 2026 is out.", None, "", "no data", "mail é [EMAIL] now"}
    assert with_personal_data(docs.limit(0), learn_factors(docs.limit(0))).collect() == []


def test_every_repeat_gets_the_label(spark):
    """A number given in full once, before or after its many repeats, is found in all of them."""
    orders = lambda i: " ".join(f"See order {n}-{i} too." for n in range(300, 320))
    filler = [(i, f"call +1 (555) 010-{i} now. {orders(i)}") for i in range(2000, 2200)]
    full, part = "Call +1 (555) 010-7788 today.", " Then ask for 010-7788 again."
    docs = spark.createDataFrame([*filler, (1, full + part * 60), (2, part * 60 + full)], "doc_id long, text string")
    found = with_personal_data(docs, learn_factors(docs)).where("doc_id < 10").collect()
    assert [len(r.added_spans) for r in found] == [60, 60]


def test_redaction_takes_one_pass_over_the_texts(spark):
    """Addresses and numbers are made up for the test."""
    texts = ["mail a.b@mail.example.com or +1 202 555 0143, again 2025550143", "ip 10.0.0.1", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    factors = learn_factors(docs)
    clean = without_personal_data(docs, factors)
    apart = with_personal_data(docs, factors).withColumn("text", redacted("text", "pattern_spans", "added_spans"))
    assert clean.collect() == apart.select("doc_id", "text").collect()
    assert clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_the_pipeline_redacts_in_one_pass(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clean = corpus_pipeline.redact_personal_data(spark, docs, sf0001)
    assert clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
