"""Money labels and fixed-decimal text round the exact binary value, ties to even."""

from __future__ import annotations

from pyspark.sql import functions as F

from ticklake.functions.text import fixed, money

VALUES = [0.125, 1.005, 2.675, 2.5, 43250.5, 1234567.891]


def test_money_two_and_zero_decimals(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double")
    got = {r.v: (r.two, r.zero) for r in df.select("v", money(F.col("v"), 2).alias("two"), money(F.col("v"), 0).alias("zero")).collect()}
    assert [got[v] for v in VALUES] == [
        ("$0.12", "$0"),
        ("$1.00", "$1"),
        ("$2.67", "$3"),
        ("$2.50", "$2"),
        ("$43,250.50", "$43,250"),
        ("$1,234,567.89", "$1,234,568"),
    ]


def test_fixed_text(spark):
    rows = [(1234567.891,), (-0.0,), (float("inf"),), (float("-inf"),), (-2.5,)]
    df = spark.createDataFrame(rows, "v double").select(fixed(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == ["1234567.89", "0.00", "Infinity", "-Infinity", "-2.50"]
