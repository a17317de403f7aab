"""Test the arithmetic helpers against exact fractions, with a focus on rounding ties."""

import math
import random
from fractions import Fraction

import pytest

from tests.support import collect_rows
from touchline.functions.exact import exact_sum, per_30, rounded_mean, rounded_sum
from touchline.functions.text import literal, surrogate_key
from touchline.operators.relational import aggregate, create_literal_df


def written(value):
    return Fraction(repr(value))


def round_half_away_from_zero(value, digits):
    return (
        math.copysign(math.floor(abs(value) * 10**digits + Fraction(1, 2)), value)
        / 10**digits
    )


def test_sum_and_mean_round_exact_decimal_value(spark):
    rng = random.Random(1)
    groups = [
        [rng.randrange(-4000, 9000) / 200 for _ in range(rng.randint(1, 6))]
        for _ in range(3000)
    ]
    for _ in range(500):
        high_precision_value = Fraction(rng.randrange(10**11), 10**11)
        groups.append(
            [
                float(high_precision_value),
                float(Fraction(rng.randrange(-99, 99, 2), 20) - high_precision_value),
            ]
        )
    groups += [
        [0.049999999999999996],
        [1000.0, 0.049999999999999996],
        [-0.25],
        [0.1] * 5 + [0.05],
        [1e15, 1e15],
    ]

    values_df = create_literal_df(
        spark,
        [(i, x) for i, group in enumerate(groups) for x in group],
        "i int, x double",
    )
    result_df = aggregate(
        values_df.repartition(5),
        ["i"],
        rounded_sum("x", 1),
        rounded_mean("x", 2),
        exact_sum("x"),
    )

    for i, total, mean, unrounded in collect_rows(result_df):
        exact_total = sum(map(written, groups[i]))
        assert (total, mean) == (
            round_half_away_from_zero(exact_total, 1),
            round_half_away_from_zero(exact_total / len(groups[i]), 2),
        ), groups[i]
        assert unrounded == pytest.approx(float(exact_total), rel=1e-15)


def test_aggregates_return_null_for_all_null_input(spark):
    nulls_df = create_literal_df(spark, [(None,)], "x double")
    assert collect_rows(
        nulls_df.selectExpr(exact_sum("x"), rounded_sum("x", 1), rounded_mean("x", 1))
    ) == [(None,) * 3]


def test_per_30_is_exact_for_small_counts_and_minutes(spark):
    input_df = spark.range(200_000).selectExpr(
        "id % 40 AS n", "(id div 40 + 1) / 100 AS minutes"
    )
    for n, minutes, rate in collect_rows(
        input_df.selectExpr("*", per_30("n", "minutes"))
    ):
        hundredths = round(minutes * 100)
        assert rate == (600_000 * n + hundredths) // (2 * hundredths) / 100


def test_per_30_rounds_correctly_when_minutes_are_one_ulp_from_tie(spark):
    ties = [
        (n, tenths / 10)
        for n in range(1, 30)
        for tenths in range(1, 999)
        if 60_000 * n % (2 * tenths) == tenths
    ]
    near_ties = [
        (n, math.nextafter(minutes, direction))
        for n, minutes in ties
        for direction in (0, 999)
    ]
    input_df = create_literal_df(spark, near_ties, "n bigint, minutes double")
    for n, minutes, rate in collect_rows(
        input_df.selectExpr("*", per_30("n", "minutes"))
    ):
        assert rate == round_half_away_from_zero(30 * n / written(minutes), 2)


def test_per_30_is_null_unless_minutes_are_positive(spark):
    minutes_df = create_literal_df(
        spark, [(0.0,), (-5.0,), (None,), (1e-9,)], "minutes double"
    )
    assert collect_rows(minutes_df.selectExpr(per_30("0", "minutes"))) == [
        (None,),
        (None,),
        (None,),
        (0.0,),
    ]


def test_surrogate_key_is_null_if_any_part_is_null(spark):
    keys_df = spark.range(1).selectExpr(
        surrogate_key("7L", "'a'", "id"), surrogate_key("7L", "NULL")
    )
    assert collect_rows(keys_df) == [("7-a-0", None)]


def test_string_literals_round_trip_through_sql(spark):
    texts = ("it's", "back\\slash\\", "${spark.master}", "50%_\t", "\\u0041", "")
    assert collect_rows(spark.range(1).selectExpr(*map(literal, texts))) == [texts]
