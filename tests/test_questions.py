"""Which coins questions name, and as-of prices against a plain loop over all ticks."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from ticklake.operators.asof import latest_at
from ticklake.operators.questions import named_coins, question_price_moves
from ticklake.schema import COIN_SCHEMA, QUESTION_SCHEMA

T0 = dt.datetime(2024, 1, 1)
COINS = [
    ("zen", "ZEN", "Zen", 1), ("zen-dao", "ZEN-DAO", "Zen Dao", 2), ("cafe", "CAFÉ", "Café (old)", None),
    ("cash", "$$$", "$ Cash+", None), ("none", "NONE", "", None),
]
# Questions made up for this test.
TEXTS = [
    "How is zen doing?", "zens or Zen-dao?", "What of ZEN DAO, zen?", "cafe? CAFÉ!", "the café (OLD) coin", "café (old)s",
    "buy $$$ now", "a$ cash+b", "a $ Cash+ b", "éZen zené 1zen zen2", "Zen\nDao", "", None, "none", "-zen zen- (zen)",
]


def questions(spark, texts=TEXTS, at=T0):
    return spark.createDataFrame([(i, at, None, text) for i, text in enumerate(texts)], QUESTION_SCHEMA)


def free(char: str) -> bool:
    return not (char.isalpha() or char.isdecimal() or char == "-")


def names(text: str, name: str) -> bool:
    text, name = f" {text.lower()} ", name.lower()
    places = (m.start() for m in re.finditer(f"(?={re.escape(name)})", text))
    return bool(name) and any(free(text[at - 1]) and free(text[at + len(name)]) for at in places if at)


def test_named_coins_match_a_plain_search(spark):
    coins = spark.createDataFrame(COINS, COIN_SCHEMA)
    want = {
        (i, coin_id) for i, text in enumerate(TEXTS) for coin_id, symbol, name, _ in COINS
        if text and (names(text, symbol) or names(text, name))
    }
    got = [(r.question_id, r.coin_id) for r in named_coins(questions(spark), coins).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 8


@pytest.mark.parametrize("bucket", [1, 7, 60, 100_000])
def test_latest_value_matches_a_plain_loop(spark, bucket):
    draw = random.Random(bucket)
    rows = [(draw.choice(["A", "A", "A", "B", None]), T0 + dt.timedelta(seconds=draw.randrange(900)), float(i)) for i in range(300)]
    rows += [("A", T0 + dt.timedelta(seconds=5), None), ("A", None, 1.0)] + [("A", T0 + dt.timedelta(seconds=400), 7.0)] * 50
    asked = [(i, draw.choice(["A", "B", "C", None]), T0 + dt.timedelta(seconds=draw.randrange(-20, 950))) for i in range(150)]
    asked += [(150, "A", None), (151, *asked[0][1:])]
    found = latest_at(
        spark.createDataFrame(asked, "id long, symbol string, at timestamp"),
        spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double"),
        "at",
        bucket_seconds=bucket,
    )

    def want(key, at):
        if key is None or at is None:
            return None
        before = [(t, v) for k, t, v in rows if k == key and t is not None and v is not None and t <= at]
        return max(before)[1] if before else None

    assert sorted((r.id, r.price) for r in found.collect()) == [(i, want(key, at)) for i, key, at in asked]


def test_moves_ignore_later_ticks_and_zero_prices(spark):
    day = dt.timedelta(days=1)
    ticks = [
        ("ZEN", T0 - day, 8.0), ("ZEN", T0 - day + dt.timedelta(seconds=1), 9.0), ("ZEN", T0, 10.0),
        ("ZEN", T0, float("inf")), ("ZEN", T0 + dt.timedelta(microseconds=1), 99.0), ("zen", T0, 1.0),
        ("ZEN-DAO", T0 - day, 0.0), ("ZEN-DAO", T0 - dt.timedelta(hours=1), 2.0),
    ]
    moves = question_price_moves(
        questions(spark, ["zen?", "zen dao", "cafe"]),
        spark.createDataFrame(COINS, COIN_SCHEMA),
        spark.createDataFrame(ticks, "symbol string, timestamp timestamp, price double"),
    )
    got = {(r.question_id, r.coin_id): (r.price_asked, r.price_before, r.change) for r in moves.collect()}
    assert got == {(0, "zen"): (10.0, 8.0, 0.25), (1, "zen"): (10.0, 8.0, 0.25), (1, "zen-dao"): (2.0, 0.0, None)}
