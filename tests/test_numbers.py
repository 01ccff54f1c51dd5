from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sectorwatch import NumberFormat
from sectorwatch.functions.numbers import (
    null_if_not_finite,
    format_number,
    parse_number,
    percent_to_fraction,
    relative_change,
    round2,
    strip_percent,
    volume_in_gb,
)
from tests.support import evaluate_expression


def test_parse_number_handles_decimal_comma_and_thousands_separator(spark):
    cases = {
        "1.000,5": 1000.5,
        "1.048.576": 1048576.0,
        " -7,25 ": -7.25,
        "+3": 3.0,
        ",5": 0.5,
        "5,": 5.0,
        "1,2000E+05": 120000.0,
        "2e-2": 0.02,
        "1.5": 15.0,
    }
    assert evaluate_expression(spark, parse_number(col("x")), list(cases)) == list(
        cases.values()
    )


def test_parse_number_returns_null_for_malformed_or_non_finite_input(spark):
    malformed = [
        None,
        "",
        " ",
        "-",
        ",",
        "e5",
        "1e",
        "1,2,3",
        "1 204,5",
        "--1",
        "12 GB",
        "#DIV/0!",
        "∞",
        "٣",
    ]
    accepted_by_cast = [
        "Infinity",
        "inf",
        "NaN",
        "1e999",
        "12d",
        "3f",
        "0x1p3",
        "5\n",
        "\t5",
    ]
    assert set(
        evaluate_expression(spark, parse_number(col("x")), malformed + accepted_by_cast)
    ) == {None}


@pytest.mark.parametrize(
    ("number_format", "text"),
    [
        (NumberFormat(".", ","), "1,000.5"),
        (NumberFormat(",", " "), "1 000,5"),
        (NumberFormat(".", ""), "1000.5"),
    ],
)
def test_separators_are_configurable(spark, number_format, text):
    assert evaluate_expression(
        spark, parse_number(col("x"), number_format), [text]
    ) == [1000.5]


def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark):
    strict_expr = parse_number(col("x"), strict=True)
    assert evaluate_expression(spark, strict_expr, ["1,5", None]) == [1.5, None]
    with pytest.raises(Exception, match="not a number: 12 GB"):
        evaluate_expression(spark, strict_expr, ["12 GB"])


def test_null_if_not_finite_preserves_finite_doubles(spark):
    finite_values = [1.5, -1e308, 5e-324, 0.0]
    assert (
        evaluate_expression(
            spark,
            null_if_not_finite(col("x")),
            [*finite_values, math.inf, -math.inf, math.nan],
        )
        == finite_values + [None] * 3
    )


def test_rounding_is_half_to_even_on_scaled_double(spark):
    values = (np.arange(-3000, 3001) / 1000).tolist()
    assert (
        evaluate_expression(spark, round2(col("x")), values)
        == np.round(values, 2).tolist()
    )


def test_rounding_normalizes_negative_zero(spark):
    assert str(evaluate_expression(spark, round2(col("x")), [-0.001])) == "[0.0]"


def test_availability_is_stripped_of_symbols_and_rounded_to_whole_percent(spark):
    fraction = percent_to_fraction(parse_number(strip_percent(col("x"))))
    raw_values = ["100%", "(99,6%)", "97,6", "97,4%", "%", "9%9"]
    assert evaluate_expression(spark, fraction, raw_values) == [
        1.0,
        1.0,
        0.98,
        0.97,
        None,
        None,
    ]


def test_volume_is_converted_to_gb_from_feed_unit(spark):
    volume_gb = volume_in_gb(lit(1_572_864.0), col("x"))
    assert evaluate_expression(spark, volume_gb, ["2G", "3G", "4G", "5G"]) == [
        1.5,
        1536.0,
        1_572_864.0,
        1_572_864.0,
    ]


def test_relative_change_is_null_for_zero_or_null_baseline(spark):
    assert evaluate_expression(
        spark, relative_change(lit(40.4), col("x")), [100.0, 0.0, None]
    ) == [-0.6, None, None]


def test_format_number_avoids_scientific_notation(spark):
    cases = {
        1200.0: "1200,0",
        -0.67: "-0,67",
        -0.0: "0,0",
        12345678.9: "12345678,9",
        -1e21: "-1000000000000000000000,0",
        0.00001234: "0,00001234",
        None: None,
    }
    assert evaluate_expression(spark, format_number(col("x")), list(cases)) == list(
        cases.values()
    )


def test_format_number_round_trips_without_precision_loss(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10.0**power for power in range(-320, 309)] + [5e-324]
    assert (
        evaluate_expression(spark, parse_number(format_number(col("x"))), values)
        == values
    )
