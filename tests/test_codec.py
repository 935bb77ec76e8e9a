"""Tick message decoding rules, encoding, and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.functions.codec import decode_ticks, encode_ticks, parse_any_json, utf8_text
from ticklake.functions.timeparse import format_event_time, parse_event_time
from ticklake.schema import TICK_SCHEMA
from ticklake.session import setting


def decode_one(spark, value):
    df = spark.createDataFrame([(value,)], "value binary")
    return decode_ticks(df).drop("_raw").first()


def test_bad_messages_give_all_null_ticks(spark):
    # Deliberately corrupted messages, made up for the test.
    for value in [b"{oops", b"", None, b"null", b"[1,2]", b'"text"', b"123", b"{'symbol':'A'}", b'{"type":"heartbeat"}']:
        row = decode_one(spark, value)
        assert all(row[f] is None for f in TICK_SCHEMA.fieldNames()), value


def test_field_rules(spark):
    quoted = decode_one(spark, b'{"symbol":"A","price":"12.5"}')
    assert quoted.symbol == "A" and quoted.price is None
    extra = decode_one(spark, b'{"symbol":" a ","price":3,"extra":1}')
    assert extra.symbol == " a " and extra.price == 3.0
    nan = decode_one(spark, b'{"symbol":"A","price":NaN,"volume":Infinity}')
    assert math.isnan(nan.price) and nan.volume == math.inf
    quoted_nan = decode_one(spark, b'{"symbol":"A","price":"NaN"}')
    assert quoted_nan.price is None


def test_invalid_utf8_is_replaced(spark):
    # Invalid UTF-8 bytes made up for the test.
    df = spark.createDataFrame([(bytearray(b'{"symbol":"A\xffB","price":1}'),)], "value binary")
    assert df.select(utf8_text(F.col("value")).alias("t")).first().t == '{"symbol":"A�B","price":1}'
    assert decode_ticks(df).first().symbol == "A�B"


def test_filtered_ticks_parse_each_message_once(spark):
    df = spark.createDataFrame([(bytearray(b'{"symbol":"A","price":1}'),)], "value binary")
    ticks = decode_ticks(df).filter(F.col("timestamp").isNotNull() & (F.col("symbol") == "A")).select("symbol", "price")
    assert ticks._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_event_time_grammar(spark):
    cases = {
        "2024-01-01T00:00:05": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T00:00:05.123456": dt.datetime(2024, 1, 1, 0, 0, 5, 123456),
        "2024-01-01 00:00:05.5": dt.datetime(2024, 1, 1, 0, 0, 5, 500000),
        "2024-01-01T02:00:05+02:00": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T02:00:05+02": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T00:00:05-05:00": dt.datetime(2024, 1, 1, 5, 0, 5),
        "2024-01-01T00:00:05Z": dt.datetime(2024, 1, 1, 0, 0, 5),
        "nope": None,
        "": None,
        "2024-02-30T00:00:00": None,
        "2024-01-01T00:00:05.1234567": None,
        "2024-01-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_event_time(F.col("s")).alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got == cases


def test_event_time_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([("2024-01-01T00:00:05",)], "s string")
        micros = df.select(F.unix_micros(parse_event_time(F.col("s"))).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == int(dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_format_event_time(spark):
    df = spark.sql("SELECT timestamp_micros(1706745605000001) AS t")
    assert df.select(format_event_time(F.col("t")).alias("s")).first().s == "2024-02-01T00:00:05.000001"


def test_schemaless_payload(spark):
    rows = ['{"a":NaN}', "null", '"s"', "1.5", "[1,{\"x\":2}]", "{oops", "", None, '{"type":"heartbeat"}']
    df = spark.createDataFrame([(r,) for r in rows], "s string").select("s", parse_any_json(F.col("s")).alias("v"))
    got = {r.s: r.v for r in df.collect()}
    assert got["{oops"] is None and got[""] is None and got[None] is None
    assert got["null"] is not None and got['{"a":NaN}'] is not None
    assert str(got['"s"']) == '"s"'


finite = st.floats(allow_nan=True, allow_infinity=True)
text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), finite), st.one_of(st.none(), finite), text), min_size=1, max_size=8))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    back = decode_ticks(encode_ticks(df)).select(*TICK_SCHEMA.fieldNames()).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, rows), key=repr)


def test_types_are_judged_by_the_json_value(spark):
    got = decode_one(spark, b'{"event_time":7,"symbol":5,"price":NaN,"volume":true,"source":{"a":"b"},"x":{"price":"x"}}')
    assert (got.event_time, got.symbol, got.volume, got.source) == (None, None, None, None) and math.isnan(got.price)


def test_text_after_the_message_makes_it_invalid(spark):
    for rest in (b" x", b"] x", b"}", b",{}", b'{"symbol":"B"}'):
        assert decode_one(spark, b'{"symbol":"A"}' + rest).symbol is None
    assert decode_one(spark, b' {"symbol":"A"} \n').symbol == "A"


def test_the_last_value_of_a_repeated_key_counts(spark):
    rows = spark.createDataFrame([('{"a":1,"a":[2]}',), ('{"a":1} x',), ("[1] 2",)], "raw string")
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = rows.select(F.to_json(parse_any_json(F.col("raw")))).collect()
    assert [r[0] for r in parsed] == ['{"a":[2]}', None, None]
