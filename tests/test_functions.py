"""Column functions: exact rounding, tiers, category matching and calendar months."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnscope.functions.columns import (
    canonical_category,
    half_away_ratio,
    months_between_calendar,
    risk_tier,
    round_half_even,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_half_away_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(half_away_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    for (n, d), v in zip(pairs, got):
        exact = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert v == float(exact), (n, d, v, exact)


def test_half_away_ties_and_zero_denominator(spark):
    rows = [(1, 8, 0.13), (-1, 8, -0.13), (5, 1000, 0.01), (0, 0, None), (3, 0, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in rows], "n long, d long")
    got = [r.v for r in df.select(half_away_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [e for *_, e in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60))
def test_round_half_even_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.select(round_half_even(F.col("x"), 4).alias("v")).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


def test_risk_tier_edges(spark):
    probs = [0.0, 0.3, 0.30001, 0.6, 1.0, 1.0002, -0.1, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r.t for r in df.select(risk_tier(F.col("p")).alias("t")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", None, None, None]


def test_category_matching(spark):
    values = [" Monthly", "TWO-YEAR", "annual  ", "weekly", None, "two_year", "\tannual"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.v for r in df.select(canonical_category(F.col("c"), ["monthly", "annual", "two_year"]).alias("v")).collect()]
    assert got == ["monthly", "two_year", "annual", None, None, "two_year", "annual"]
    dsl = spark.createDataFrame([("dsl",), (" Dsl ",), ("none",)], "c string")
    got = [r.v for r in dsl.select(canonical_category(F.col("c"), ["fiber", "DSL", "none"]).alias("v")).collect()]
    assert got == ["DSL", "DSL", "none"]


def test_calendar_months(spark):
    rows = [(dt.datetime(2025, 1, 31, 23, 0),), (dt.datetime(2024, 2, 1),), (dt.datetime(2024, 12, 31),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    as_of = dt.datetime(2025, 2, 1)
    got = [r.m for r in df.select(months_between_calendar(F.col("t"), as_of).alias("m")).collect()]
    assert got == [1, 12, 2]


def test_ratio_of_counts_beyond_64_bit_products(spark):
    df = spark.createDataFrame([(15_000_000_000_000_000, 40_000_000_000_000_000)], "a long, b long")
    assert df.select(half_away_ratio(F.col("a"), F.col("b"), 2).alias("r")).first().r == 0.38
