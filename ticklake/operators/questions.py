"""What analyst questions are about: the coins they name, and how these moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import finite_or_null
from ticklake.operators.asof import latest_at

WORD = r"[\p{L}\p{Nd}-]"
HOURS_BEFORE = 24


def _rarest_word(name: Column) -> Column:
    """The longest word of a name; empty when it has none."""
    words = F.transform(F.regexp_extract_all(name, F.lit(f"{WORD}+"), F.lit(0)), lambda w: F.struct(F.length(w).alias("n"), w.alias("word")))
    return F.coalesce(F.array_max(words).getField("word"), F.lit(""))


def named_coins(questions: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per question and coin that it names: `questions` plus `coin_id` and `symbol`.

    A question names a coin by display name or symbol, in any case, standing free: no letter, digit
    or hyphen touches it. Such a name's words are whole words of the text, so questions meet coins
    by one word of the name, not each with each; a regular expression then checks the whole name.
    """
    names = coins.select("coin_id", "symbol", F.explode(F.array("display_name", "symbol")).alias("_name"))
    names = names.select("coin_id", "symbol", F.lower("_name").alias("_name")).where("_name != ''").distinct()
    quoted = F.regexp_replace("_name", r"([^\p{L}\p{Nd}\s])", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{WORD})"), quoted, F.lit(f"(?!{WORD})"))
    names = names.select("coin_id", "symbol", pattern.alias("_pattern"), _rarest_word(F.col("_name")).alias("_word"))

    text = F.lower("question")
    words = F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0)), F.array(F.lit(""))))
    asked = questions.where(F.col("question").isNotNull()).select("*", F.explode(words).alias("_word"))
    named = asked.join(names, "_word").where(F.regexp_like(text, F.col("_pattern")))
    return named.select(*questions.columns, "coin_id", "symbol").dropDuplicates(["question_id", "coin_id"])


def question_price_moves(questions: DataFrame, coins: DataFrame, ticks: DataFrame) -> DataFrame:
    """For every coin a question names: its price when asked, that a day earlier, and the change.

    Prices are those of the coin's latest tick with a finite price at or before each time, whatever
    came later. The change is a fraction, NULL when a price is missing or the earlier one is 0.
    """
    day = F.lit(HOURS_BEFORE * 3_600_000_000)
    times = F.array(
        F.struct(F.lit(False).alias("before"), F.col("asked_at").alias("at")),
        F.struct(F.lit(True).alias("before"), F.timestamp_micros(F.unix_micros("asked_at") - day).alias("at")),
    )
    probes = named_coins(questions, coins).select("question_id", "coin_id", "symbol", F.inline(times))
    prices = latest_at(probes, ticks.withColumn("price", finite_or_null(F.col("price"))), "at")
    moves = prices.groupBy("question_id", "coin_id").agg(
        F.max(F.when(~F.col("before"), F.col("price"))).alias("price_asked"),
        F.max(F.when(F.col("before"), F.col("price"))).alias("price_before"),
    )
    return moves.withColumn("change", F.try_divide("price_asked", "price_before") - 1)
