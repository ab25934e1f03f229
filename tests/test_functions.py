"""Column expression tests, checked against exact arithmetic in Python."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.samples import make_date_row, date_range
from tillwise.functions.columns import null_safe_isin, alias_columns
from tillwise.functions.money import compare_ratio, rounded_ratio
from tillwise.functions.statistics import Moments, to_scaled_rate
from tillwise.functions.stock import order_quantity
from tillwise.ingest.merges import build_date_rows


def round_half_away_from_zero(value: Fraction, places: int = 0) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return -magnitude if value < 0 else magnitude


@pytest.mark.parametrize("places", [2, 3])
def test_ratios_are_rounded_once_from_exact_value(spark, places):
    numerators = [
        "0",
        "0.01",
        "-0.01",
        "1.00",
        "2.01",
        "-2.85",
        "499.96",
        "49999999999.99",
        "99999999999999999999.99",
    ]
    denominators = [
        "0",
        "0.01",
        "2.00",
        "-2.00",
        "3.00",
        "8.00",
        "10.00",
        "16.00",
        "100000.00",
        "10000000000000.00",
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator))
        for numerator, denominator in product(numerators, denominators)
    ]
    df = spark.createDataFrame(pairs, "top decimal(38,2), bottom decimal(38,2)")
    results = df.select(
        "*",
        rounded_ratio("top", "bottom", places),
        compare_ratio("top", "bottom", 0.125),
    )
    for numerator, denominator, rounded, comparison in results.collect():
        if denominator == 0:
            assert rounded is None and comparison is None
        else:
            exact = Fraction(numerator) / Fraction(denominator)
            assert Fraction(rounded) == round_half_away_from_zero(exact, places)
            assert comparison == (exact > 0.125) - (exact < 0.125)


@pytest.mark.parametrize("safety_rate", [0.0, 0.2, 0.25, 1 / 3, 1.5])
def test_order_quantity_rounds_half_up_and_is_never_negative(spark, safety_rate):
    levels = [None, -3, 0, 2, 7, 14, 2**31 - 1]
    lead_times = [None, 0, 3, 7, 21, 2**31 - 1]
    cases = list(product(levels, lead_times, [None, -(2**31), 0, 2, 500]))
    df = spark.createDataFrame(
        cases, "reorder_level int, lead_time_days int, stock_on_hand int"
    )
    for level, lead_time, stock, quantity in df.select(
        "*", order_quantity(safety_rate)
    ).collect():
        if None in (level, lead_time, stock):
            assert quantity is None
        else:
            exact_quantity = (
                Fraction(level, 7) * lead_time
                + Fraction(str(safety_rate)) * level
                - stock
            )
            assert quantity == max(0, round_half_away_from_zero(exact_quantity))


def test_calendar_covers_every_day_of_given_years(spark):
    rows = (
        build_date_rows(spark.createDataFrame([(2023,), (2024,)], "year int"))
        .orderBy("date_id")
        .collect()
    )
    assert [row.asDict() for row in rows] == [
        make_date_row(day) for day in date_range(date(2023, 1, 1), 731)
    ]


def test_correlation_skips_incomplete_pairs(spark):
    rng = random.Random(5)
    pairs = [(x, x + rng.randrange(400)) for x in range(200)]
    moments = Moments("pair")
    sums = spark.createDataFrame([*pairs, (None, 9), (9, None)], "x int, y int").agg(
        *alias_columns(**moments.sums("x", "y"))
    )
    count, correlation = sums.select(moments["n"], moments.correlation()).first()
    assert (count, correlation) == pytest.approx((200, np.corrcoef(*zip(*pairs))[0, 1]))


@pytest.mark.parametrize("level", [10_000_000, 2**31 - 2, -(2**31)])
def test_correlation_is_numerically_stable_for_large_values(spark, level):
    moments, parity = Moments("pair"), col("id") % 2
    sums = spark.range(100_001).agg(
        *alias_columns(**moments.sums(parity * 100, parity + level))
    )
    assert sums.select(moments.correlation()).first()[0] == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("constant", ["0.100", "0.737", "99.999"])
def test_correlation_with_constant_is_null(spark, constant):
    moments = Moments("pair")
    sums = spark.range(3_000_001).agg(
        *alias_columns(**moments.sums(to_scaled_rate(lit(Decimal(constant))), "id"))
    )
    assert sums.select(moments.correlation()).first()[0] is None


@pytest.mark.parametrize("values", [[], [1], [None], [None, 2]])
def test_null_safe_isin_never_returns_null(spark, values):
    df = spark.sql("VALUES (1), (2), (NULL) AS numbers (number)").select(
        "number", null_safe_isin("number", values)
    )
    assert all(found is (number in values) for number, found in df.collect())
