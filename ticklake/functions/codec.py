"""Tick message codec: bytes on the topic to typed ticks, and ticks back to bytes.

Decoding rules (what the storage job expects from producers):

* the value is read as UTF-8, invalid bytes becoming U+FFFD;
* it must be one JSON object; anything else (null, empty, invalid, an array, a scalar)
  gives a tick whose five fields are all NULL, and the row is kept;
* `event_time`, `symbol`, `source` take string fields as written, with no trimming;
* `price` and `volume` take JSON numbers, the literals NaN, Infinity and -Infinity
  included; a quoted value, absent field or JSON null gives NULL;
* unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timeparse import parse_event_time
from ticklake.schema import TICK_FIELDS

END = "end-of-message-5f1c"  # marks where a message must end
# Strict JSON apart from the non-finite number literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def utf8_text(value: Column) -> Column:
    """Binary as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _closed(raw: Column, end: str) -> Column:
    """A JSON array of the value in `raw` and `end`, so that text after the value shows."""
    return F.concat(F.lit("["), raw, F.lit(f",{end}]"))


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number(value: Column) -> Column:
    number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(number, F.try_variant_get(value, "$", "double"))


def _parsed(raw: Column) -> Column:
    fields = ", ".join(f"{name} variant" for name in TICK_FIELDS)
    return F.from_json(_closed(raw, f'{{"source":"{END}"}}'), f"array<struct<{fields}>>", JSON_OPTIONS)


def _message(parsed: Column) -> Column:
    whole = (F.size(parsed) == 2) & (_text(F.get(parsed, 1).getField("source")) == END)
    return F.when(whole, F.get(parsed, 0))


def _tick_fields(message: Column) -> list[Column]:
    return [(_number if name in ("price", "volume") else _text)(message.getField(name)).alias(name) for name in TICK_FIELDS]


def decode_json_ticks(raw: Column) -> list[Column]:
    """The five tick fields parsed from JSON text, as named columns."""
    return _tick_fields(_message(_parsed(raw)))


def _once(c: Column) -> Column:
    """`c` as a generated column, one row for each row.

    Spark moves a later filter below plain columns by copying their expressions into it, and would
    parse a message again for every copy; it doesn't do so with generated columns.
    """
    return F.explode_outer(F.array(c))


def decode_ticks(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records to stored ticks: the five fields plus `timestamp` read from event_time.

    One row per record; `keep` names record columns carried along (such as partition and
    offset), and `_raw` holds the value's text. Each message is parsed once, also when the
    ticks are filtered.
    """
    raw = records.select(*keep, utf8_text(F.col(value)).alias("_raw"))
    parsed = raw.select(*keep, "_raw", _parsed(F.col("_raw")).alias("_parsed"))
    messages = parsed.select(*keep, "_raw", _once(_message(F.col("_parsed"))).alias("_message"))
    ticks = messages.select(*keep, "_raw", *_tick_fields(F.col("_message")))
    return ticks.select("*", _once(parse_event_time(F.col("event_time"))).alias("timestamp"))


def all_fields_null(prefix: str = "") -> Column:
    """True when every tick field is NULL."""
    cond = F.lit(True)
    for name in TICK_FIELDS:
        cond = cond & F.col(prefix + name).isNull()
    return cond


def _json_string(c: Column) -> Column:
    # to_json escapes a one-element array; the brackets are cut off again.
    wrapped = F.to_json(F.array(c))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def _json_number(c: Column) -> Column:
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(float("inf")), F.lit("Infinity"))
        .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(c.cast("string"))
    )


def tick_json(prefix: str = "") -> Column:
    """JSON text of the five tick fields; NULL as `null`, non-finite doubles as bare literals.

    `to_json` would quote NaN and Infinity, which decodes to NULL under the rules above,
    so numbers are spelt here and strings are escaped by `to_json`.
    """
    parts = []
    for name in TICK_FIELDS:
        c = F.col(prefix + name)
        text = _json_number(c) if name in ("price", "volume") else _json_string(c)
        parts.append(F.concat(F.lit(f'"{name}":'), text))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks to topic values: one UTF-8 JSON object per row, `timestamp` not sent."""
    return ticks.select(tick_json().cast("binary").alias("value"))


def parse_any_json(raw: Column) -> Column:
    """JSON text of any shape as a VARIANT, accepting NaN and Infinity; NULL when invalid.

    Text after the value makes it invalid. An object with a repeated key is invalid too, unless the
    session sets `spark.sql.variant.allowDuplicateKeys`; then the last value counts.
    """
    parsed = F.from_json(_closed(raw, f'"{END}"'), "array<variant>", JSON_OPTIONS)
    return F.when((F.size(parsed) == 2) & (_text(F.get(parsed, 1)) == END), F.get(parsed, 0))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL, for series arithmetic that treats them as missing."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def known_price(c: Column) -> Column:
    """A price that is neither NULL nor NaN (infinite prices count as known)."""
    return c.isNotNull() & ~F.isnan(c)


def with_event_time(ticks: DataFrame, src: str = "event_time", dest: str = "timestamp") -> DataFrame:
    """Add (or replace) `timestamp` parsed from the event-time text as UTC; keeps the text."""
    return ticks.withColumn(dest, parse_event_time(F.col(src)))


def coerce_ticks(ticks: DataFrame) -> DataFrame:
    """Retype ticks read from loosely typed storage: `timestamp` from event_time, `price`
    and `volume` as doubles (text that is not a number becomes NULL, never an error)."""
    return with_event_time(ticks).withColumns(
        {"price": F.col("price").try_cast("double"), "volume": F.col("volume").try_cast("double")}
    )
