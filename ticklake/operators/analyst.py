"""Market analyst: prompts from a context block, model answers, and the demo summary.

The context is a one-row DataFrame; it reaches every question as a scalar subquery, so the
questions are never joined with anything and keep their own partitioning.

Model calls run in `mapInPandas`: one client per task, one call per question, and any
failure caught per row as `error`, so one bad call never fails the job. A job that calls a
model must write its answers once (see `answer_once`), because Spark may recompute a
DataFrame and a recomputation would call the model again.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ticklake.functions.text import money

PROMPT_PREFIX = "Analyze these prices: "
PROMPT_QUESTION = ". User Question: "

# The fixed demo reply: it quotes the first watchlist coin's price, rounded to dollars.
DEMO_OPENING = "The market is showing volatility. "
DEMO_MIDDLE = " is trading around "
DEMO_CLOSING = ". Other coins are stable."

ANSWER_SCHEMA = "question_id long, question string, prompt string, answer string, error string"


class ChatClient(Protocol):
    def complete(self, prompt: str) -> str: ...


def build_prompts(questions: DataFrame, context: DataFrame) -> DataFrame:
    """Add `prompt`: instruction, context, question; NULL when the question is NULL.

    The question text is inserted as is (`%` and braces stay literal).
    """
    ctx = context.select("context").scalar()
    prompt = F.when(
        F.col("question").isNotNull(),
        F.concat(F.lit(PROMPT_PREFIX), ctx, F.lit(PROMPT_QUESTION), F.col("question")),
    )
    return questions.select("question_id", "question", prompt.alias("prompt"))


def demo_summary_text(tiles: DataFrame, coins: DataFrame, slot: int = 1) -> DataFrame:
    """One row, `summary`: the demo reply for the coin in watch slot `slot`."""
    first = (
        coins.filter(F.col("watch_slot") == slot)
        .select("symbol", "display_name")
        .join(tiles.filter(F.col("watch_slot") == slot).select("symbol", "price"), "symbol", "left")
    )
    one = first.agg(F.first("display_name").alias("name"), F.coalesce(F.first("price"), F.lit(0.0)).alias("p"))
    return one.select(
        F.concat(
            F.lit(DEMO_OPENING),
            F.coalesce(F.col("name"), F.lit("")),
            F.lit(DEMO_MIDDLE),
            money(F.col("p"), 0),
            F.lit(DEMO_CLOSING),
        ).alias("summary")
    )


def demo_answers(questions: DataFrame, summary: DataFrame) -> DataFrame:
    """Every question answered with the same demo summary, whatever its text."""
    return questions.select("question_id", summary.select("summary").scalar().alias("summary"))


class CallRecord:
    """Saved replies, one small JSON file per question id, on any Arrow file system.

    A task looks a question up before calling the model and saves the reply right after,
    written to a temporary name and renamed into place, so a retried task
    or a later run finds it and does not call again.
    """

    def __init__(self, uri: str):
        from pyarrow import fs

        self.fs, self.base = fs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.base, recursive=True)

    def get(self, question_id) -> tuple[str | None, str | None] | None:
        try:
            with self.fs.open_input_stream(f"{self.base}/{question_id}.json") as fh:
                saved = json.loads(fh.read().decode("utf-8"))
            return saved["answer"], saved["error"]
        except (FileNotFoundError, OSError):
            return None

    def put(self, question_id, answer: str | None, error: str | None) -> None:
        tmp = f"{self.base}/.{question_id}.{uuid.uuid4().hex}.tmp"
        with self.fs.open_output_stream(tmp) as fh:
            fh.write(json.dumps({"answer": answer, "error": error}).encode("utf-8"))
        self.fs.move(tmp, f"{self.base}/{question_id}.json")


def _answer_partition(
    factory: Callable[[], ChatClient], record_uri: str | None
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def ask(client_box: list, prompt: str) -> tuple[str | None, str | None]:
        try:
            if not client_box:
                client_box.append(factory())
            reply = client_box[0].complete(prompt)
            if reply is None:
                raise ValueError("the model returned no text")
            return str(reply), None
        except Exception as exc:  # each failed call becomes that row's error
            return None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client_box: list = []
        record = CallRecord(record_uri) if record_uri else None
        for pdf in batches:
            answers, errors = [], []
            for qid, prompt in zip(pdf["question_id"], pdf["prompt"]):
                if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)):
                    answer, error = None, "no question to answer"
                else:
                    saved = record.get(qid) if record else None
                    if saved is None:
                        answer, error = ask(client_box, prompt)
                        if record and error is None:
                            record.put(qid, answer, error)
                    else:
                        answer, error = saved
                answers.append(answer)
                errors.append(error)
            yield pdf.assign(answer=answers, error=errors)[["question_id", "question", "prompt", "answer", "error"]]

    return run


def complete(
    prompts: DataFrame,
    factory: Callable[[], ChatClient],
    concurrency: int | None = None,
    record: str | None = None,
) -> DataFrame:
    """Add `answer` and `error` (exactly one is set) by calling the model once per row.

    `concurrency` caps the number of tasks calling the model at once. With `record` (a
    folder URI on storage all executors share), replies are saved per question id and
    reused, so retried tasks and reruns do not call the model again.
    """
    if concurrency:
        prompts = prompts.repartition(concurrency, "question_id")
    return prompts.mapInPandas(_answer_partition(factory, record), ANSWER_SCHEMA)


def answer_once(
    spark: SparkSession,
    prompts: DataFrame,
    factory: Callable[[], ChatClient],
    out_path: str,
    concurrency: int | None = 8,
) -> DataFrame:
    """Answer questions not yet answered at `out_path`, append them, and read all back.

    A question whose call failed is asked again on the next run; its newest row counts.

    Reading back from storage means a later action never calls the model again, and a
    rerun resumes: questions already answered are skipped. Replies are also saved per
    question as they arrive, so a retried task reuses them instead of calling again, and
    a retried task's output files replace the failed attempt's, so rows are not duplicated.
    """
    try:
        done = _newest_answers(spark, out_path).filter(F.col("error").isNull()).select("question_id")
        todo = prompts.join(done, "question_id", "left_anti")
    except AnalysisException:
        todo = prompts
    answers = complete(todo, factory, concurrency, record=_record_uri(out_path))
    answers.withColumn("run", F.lit(time.time_ns())).write.mode("append").parquet(out_path)
    return _newest_answers(spark, out_path)


def _newest_answers(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows that the last run to ask each question saved for it."""
    saved = spark.read.parquet(out_path)
    newest = saved.groupBy(F.col("question_id").alias("asked")).agg(F.max("run").alias("newest"))
    same = F.col("question_id").eqNullSafe(F.col("asked")) & (F.col("run") == F.col("newest"))
    return saved.join(newest, same, "left_semi").drop("run")


def _record_uri(out_path: str) -> str:
    """The call record beside the answers; a leading underscore keeps Spark from reading it."""
    if "://" in out_path:
        return out_path.rstrip("/") + "/_calls"
    return "file://" + os.path.abspath(out_path.removeprefix("file:")) + "/_calls"


class OpenAIChat:
    """Chat-completions client: one user message in, the first choice's text out."""

    def __init__(self, api_key: str, model: str = "gpt-3.5-turbo", base_url: str | None = None):
        self.api_key, self.model, self.base_url = api_key, model, base_url
        self._client = None

    def complete(self, prompt: str) -> str:
        if self._client is None:
            import openai

            self._client = openai.OpenAI(api_key=self.api_key, base_url=self.base_url)
        response = self._client.chat.completions.create(
            model=self.model, messages=[{"role": "user", "content": prompt}]
        )
        return response.choices[0].message.content


class OpenAIChatFactory:
    """Picklable factory for `OpenAIChat`; refuses to exist without credentials."""

    def __init__(self, api_key: str | None = None, model: str = "gpt-3.5-turbo", base_url: str | None = None):
        api_key = api_key or os.environ.get("OPENAI_API_KEY")
        if not api_key:
            raise RuntimeError("no model credentials: pass api_key or set OPENAI_API_KEY")
        self.api_key, self.model, self.base_url = api_key, model, base_url

    def __call__(self) -> OpenAIChat:
        return OpenAIChat(self.api_key, self.model, self.base_url)
