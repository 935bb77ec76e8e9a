"""Column functions: time parsing, the tick codec and number-to-text rules."""

from ticklake.functions.codec import (
    all_fields_null,
    coerce_ticks,
    decode_json_ticks,
    decode_ticks,
    encode_ticks,
    finite_or_null,
    known_price,
    parse_any_json,
    tick_json,
    utf8_text,
    with_event_time,
)
from ticklake.functions.text import fixed, money
from ticklake.functions.timeparse import clock_label, format_event_time, parse_event_time

__all__ = [
    "all_fields_null",
    "clock_label",
    "coerce_ticks",
    "decode_json_ticks",
    "decode_ticks",
    "encode_ticks",
    "finite_or_null",
    "fixed",
    "format_event_time",
    "known_price",
    "money",
    "parse_any_json",
    "parse_event_time",
    "tick_json",
    "utf8_text",
    "with_event_time",
]
