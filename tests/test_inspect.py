"""The schemaless view agrees with Python's JSON parser on every captured message."""

from __future__ import annotations

import decimal
import json
import math

import pytest

from ticklake.plans import jobs


def plain(v):
    """JSON values with every number as a float, NaN as a marker, for comparison."""
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [plain(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    return v


def python_parse(raw):
    if raw is None or raw == "":
        return "sql-null"
    try:
        pairs_seen = []

        def no_duplicates(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                pairs_seen.append(keys)
            return dict(pairs)

        value = json.loads(raw, object_pairs_hook=no_duplicates)
        return "sql-null" if pairs_seen else plain(value)
    except ValueError:
        return "sql-null"


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_message_inspect_matches_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = jobs.message_inspect(spark, folder).collect()
    raw_count = spark.read.parquet(f"{folder}/tick_messages.parquet").count()
    assert len(rows) == raw_count
    mismatches = []
    for r in rows:
        want = python_parse(r.raw)
        got = "sql-null" if r.payload is None else plain(r.payload.toPython())
        if got != want:
            mismatches.append((r.raw, got, want))
    assert not mismatches, mismatches[:3]
