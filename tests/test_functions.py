"""Tests for column expressions on valid and malformed values."""

import math

import pytest
from pyspark.sql import functions as F

from foldwise.functions import numeric, scores, text
from foldwise.session import small_frame
from tests.helpers import INF, NAN


def evaluate(spark, expression, values, value_type):
    df = small_frame(spark, enumerate(values), f"place int, value {value_type}")
    return [
        row[1]
        for row in sorted(df.select("place", expression(F.col("value"))).collect())
    ]


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "+0.25": 0.25,
        ".5": 0.5,
        "1.": 1.0,
        "1e-2": 0.01,
        "-3E+2": -300.0,
        "007": 7.0,
    }
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "0x1F",
        "4d",
        "4f",
        "",
        " 1",
        "1\n",
        ".",
        "+",
        "e5",
        "1e",
        "1e999",
        "1-2",
        "٣",
    ]
    texts = [*valid, *invalid, None]
    expected = [*valid.values()] + [None] * (len(invalid) + 1)
    assert evaluate(spark, text.to_number, texts, "string") == expected

    def parses_in_array(value):
        return numeric.all_finite(text.to_numbers(F.array(F.lit("1"), value)))

    assert evaluate(spark, parses_in_array, texts, "string") == [
        value is not None for value in expected
    ]


def test_integers_are_limited_to_eighteen_digits(spark):
    texts = ["-12", "+" + "9" * 18, "9" * 19, "1.0", "12\n", ""]
    assert evaluate(spark, text.is_integer, texts, "string") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("separator", [" ", "\t", ",", "|", ".", "x", "::"])
def test_split_fields_treats_separator_as_literal(spark, separator):
    line = separator.join(["a", "", "b", ""])
    assert evaluate(
        spark, lambda value: text.split_fields(value, separator), [line], "string"
    ) == [["a", "", "b", ""]]


def test_quoted_fields(spark):
    long_field = 'ab"",' * 50_000
    expected_by_line = {
        'a,"b,c",,"d ""e"""': ["a", "b,c", "", 'd "e"'],
        '"",x,': ["", "x", ""],
        f'"{long_field}"': [long_field.replace('""', '"')],
        'a,"open': None,
        'a,b"c': None,
        '"a"b,c': None,
        ' "a",b': None,
        'a,"': None,
    }
    parsed = evaluate(
        spark,
        lambda line: F.transform(text.split_quoted(line), text.unquote),
        list(expected_by_line),
        "string",
    )
    assert parsed == list(expected_by_line.values())


def test_vectors_must_be_complete_and_finite(spark):
    arrays = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
        [],
        None,
    ]
    is_vector = evaluate(
        spark, lambda value: numeric.is_vector(value, 2), arrays, "array<double>"
    )
    assert is_vector == [True] + [False] * 7


def test_columns_finite_accepts_extreme_doubles(spark):
    values = [1.7e308, -1.7e308, 0.0, NAN, INF, -INF, None]
    is_finite = evaluate(
        spark, lambda _: numeric.columns_finite(["value"] * 20), values, "double"
    )
    assert is_finite == [True] * 3 + [False] * 4


def test_constant_array_preserves_precision(spark):
    values = [0.1, 1 / 3, -5e-324, 1.7976931348623157e308, INF]
    assert spark.range(1).select(numeric.constant_array(values)).first()[0] == values
    assert spark.range(1).select(
        numeric.constant_array([2**63 - 1], "bigint")
    ).first()[0] == [2**63 - 1]


def test_ties_resolve_to_lower_class(spark):
    assert evaluate(
        spark, scores.threshold_class, [0.0, -0.0, 1e-300, None], "double"
    ) == [0, 0, 1, None]
    assert evaluate(
        spark,
        scores.argmax_class,
        [[1.0, 3.0, 3.0], [-0.0, 0.0], None],
        "array<double>",
    ) == [1, 0, None]


def test_logistic_loss_and_gradient_do_not_overflow(spark):
    margins = [-2000.0, 0.0, 2000.0]
    losses = evaluate(
        spark, lambda score: scores.logistic_loss(score, F.lit(1)), margins, "double"
    )
    assert losses == pytest.approx([2000, math.log(2), 0])
    assert evaluate(
        spark, lambda score: scores.logistic_slope(score, F.lit(0)), margins, "double"
    ) == [0, 0.5, 1]


def test_cross_entropy_is_shift_invariant(spark):
    logits = [[2.0, 1.0, 0.0], [5002.0, 5001.0, 5000.0], [-3000.0, 0.0, -9000.0]]
    losses = evaluate(
        spark,
        lambda value: scores.cross_entropy(value, F.lit(0)),
        logits,
        "array<double>",
    )
    assert losses == pytest.approx([0.407606, 0.407606, 3000], abs=1e-6)


def test_linear_score(spark):
    score = scores.linear_score("value", [0.5, -2.0], bias=1)
    assert evaluate(spark, lambda _: score, [[1.0, 2.0], None], "array<double>") == [
        -2.5,
        None,
    ]
