"""Analyst: prompts, per-row model errors, refusing to start without credentials, and
answers written once."""

from __future__ import annotations

import os
import tempfile

import pytest

from ticklake.operators.aggregates import context_text
from ticklake.operators.analyst import OpenAIChatFactory, answer_once, build_prompts, complete, demo_answers

# Questions made up for the test.
QUESTIONS = [(1, "How is A doing?"), (2, "fail this one"), (3, "Up 5% {today}?"), (4, None)]


class ScriptedModel:
    """Test double: replies with the prompt length, fails on a marker, logs each call."""

    def __init__(self, log: str):
        self.log = log

    def complete(self, prompt: str) -> str:
        with open(self.log, "a") as fh:
            fh.write("call\n")
        if "fail this one" in prompt:
            raise RuntimeError("model unavailable")
        return f"len={len(prompt)}"


class ScriptedFactory:
    def __init__(self, log: str):
        self.log = log

    def __call__(self) -> ScriptedModel:
        return ScriptedModel(self.log)


def context(spark):
    means = spark.createDataFrame([("B", 6.0), ("A", 15.0)], "symbol string, avg_price double")
    return context_text(means)


def questions(spark):
    return spark.createDataFrame(QUESTIONS, "question_id long, question string")


def test_context_and_prompts(spark):
    assert context(spark).first().context == "A 15.00\nB 6.00"
    prompts = {r.question_id: r.prompt for r in build_prompts(questions(spark), context(spark)).collect()}
    assert prompts[1] == "Analyze these prices: A 15.00\nB 6.00. User Question: How is A doing?"
    assert prompts[3].endswith("User Question: Up 5% {today}?")
    assert prompts[4] is None


def test_errors_are_caught_per_row(spark):
    log = os.path.join(tempfile.mkdtemp(), "calls")
    rows = {r.question_id: r for r in complete(build_prompts(questions(spark), context(spark)), ScriptedFactory(log)).collect()}
    assert rows[1].answer.startswith("len=") and rows[1].error is None
    assert rows[2].answer is None and "model unavailable" in rows[2].error
    assert rows[3].answer is not None and rows[3].error is None
    assert rows[4].answer is None and rows[4].error
    assert all((r.answer is None) != (r.error is None) for r in rows.values())


def test_answers_are_written_once(spark):
    scratch = tempfile.mkdtemp()
    log, out = os.path.join(scratch, "calls"), os.path.join(scratch, "answers")
    prompts = build_prompts(questions(spark), context(spark))
    first = answer_once(spark, prompts, ScriptedFactory(log), out)
    assert first.count() == 4 and first.count() == 4
    calls = open(log).read().count("call")
    again = answer_once(spark, prompts, ScriptedFactory(log), out)
    assert again.count() == 4
    assert calls == 3 and open(log).read().count("call") == 4  # only the failed question is asked again


def test_failed_calls_are_asked_again(spark):
    scratch = tempfile.mkdtemp()
    log, out = os.path.join(scratch, "calls"), os.path.join(scratch, "answers")
    first = answer_once(spark, build_prompts(questions(spark), context(spark)), ScriptedFactory(log), out)
    failed = {r.question_id for r in first.filter("error like '%unavailable%'").collect()}
    assert len(failed) == 1
    mended = questions(spark).selectExpr("question_id", "replace(question, 'fail', 'answer') as question")
    second = answer_once(spark, build_prompts(mended, context(spark)), ScriptedFactory(log), out).collect()
    assert len(second) == 4 and all(r.answer for r in second if r.question_id in failed)


def test_no_credentials_fails_before_any_job(monkeypatch):
    monkeypatch.delenv("OPENAI_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="credentials"):
        OpenAIChatFactory()


def test_demo_answers_ignore_question_text(spark):
    summary = spark.createDataFrame([("fixed text",)], "summary string")
    got = {r.question_id: r.summary for r in demo_answers(questions(spark), summary).collect()}
    assert got == {1: "fixed text", 2: "fixed text", 3: "fixed text", 4: "fixed text"}


def test_saved_replies_are_reused(spark):
    scratch = tempfile.mkdtemp()
    log = os.path.join(scratch, "calls")
    record = "file://" + os.path.join(scratch, "record")
    prompts = build_prompts(questions(spark), context(spark))
    first = {r.question_id: (r.answer, r.error) for r in complete(prompts, ScriptedFactory(log), record=record).collect()}
    calls = open(log).read().count("call")
    again = {r.question_id: (r.answer, r.error) for r in complete(prompts, ScriptedFactory(log), 2, record=record).collect()}
    assert again == first
    assert calls == 3 and open(log).read().count("call") == 4  # the failed call was not saved


def test_analyst_job_refuses_without_credentials(spark, sf0001, monkeypatch):
    from ticklake.plans import jobs

    monkeypatch.delenv("OPENAI_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="credentials"):
        jobs.market_analyst(spark, sf0001)


def test_analyst_job_with_a_model(spark, sf0001):
    from ticklake.plans import jobs

    log = os.path.join(tempfile.mkdtemp(), "calls")
    answers = jobs.market_analyst(spark, sf0001, ScriptedFactory(log))
    questions = spark.read.parquet(os.path.join(sf0001, "analyst_questions.parquet"))
    assert answers.count() == questions.count()
    assert answers.columns == ["question_id", "question", "prompt", "answer", "error"]
