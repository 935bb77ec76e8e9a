"""Event-time text to instant and back, independent of the session time zone.

Producers write ISO-8601 text without a zone, meaning UTC. Reading it must not depend on
the reading session's zone, or rows written by sessions in other zones shift by hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time grammar: date, `T` or a space, time with an optional fraction of up
# to six digits, then an optional zone offset (`Z`, `+hh:mm`, `+hhmm`, `+hh`).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?$"
ZONE_SUFFIX_PATTERN = r":\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"

MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text read as UTC: the instant, or NULL for anything outside the grammar.

    Text without an offset gets `Z` appended, so the cast never consults the session zone;
    impossible dates give NULL through `try_cast`.
    """
    with_zone = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def format_event_time(ts: Column) -> Column:
    """An instant as UTC text `yyyy-MM-ddTHH:mm:ss.ffffff`, built from epoch microseconds."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    seconds = F.floor(of_day / F.lit(1_000_000))
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d",
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.floor(seconds / 3600),
            F.floor(seconds / 60) % 60,
            seconds % 60,
            of_day % 1_000_000,
        ),
    )


def clock_label(ts: Column) -> Column:
    """`HH:mm:ss` label of an instant in UTC, for chart axes."""
    return F.substring(format_event_time(ts), 12, 8)
