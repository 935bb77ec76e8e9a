"""Number-to-text rules used in labels and prompt context.

All rounding is on the exact binary value, ties to even, which is what `format_number`
does; `format_string("%.2f")` rounds the decimal spelling instead and differs on values
such as 2.675.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(value: Column, decimals: int = 2) -> Column:
    """`$` and the value with comma thousands separators and a fixed number of decimals."""
    return F.concat(F.lit("$"), F.format_number(value, decimals))


def fixed(value: Column, decimals: int = 2) -> Column:
    """The value with a fixed number of decimals and no separators.

    Infinite values read `Infinity` / `-Infinity`; only negative values carry a minus sign,
    so -0.0 reads as zero.
    """
    plain = F.regexp_replace(F.format_number(value + F.lit(0.0), decimals), ",", "")
    return (
        F.when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(value.isNotNull() & (value >= 0), F.regexp_replace(plain, "^-", ""))
        .otherwise(plain)
    )
