"""Tests for quoting, parsing and hashing expressions. Malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType

from tests.comparison import assert_rows_equal, collect_column
from voltscope.functions.hashing import draw
from voltscope.functions.sql import quote_identifier, literal, unquoted
from voltscope.functions.text import parse_as, parse_number, split_part

CONSTANTS = st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1)


def evaluate_expression(table, expression, texts):
    return table([(text,) for text in texts], "text string").selectExpr(
        "text", expression
    )


@given(st.lists(CONSTANTS, min_size=1))
@example(
    ["it's", "\\n", "\\u0041", "${java:user.dir}", "100%\\_", 0.1 + 0.2, -math.inf]
)
def test_literals_round_trip(spark, values):
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    "name", ["Electric Range", "2020 Census Tract", "a.b", "tick`s", "select"]
)
def test_quoted_identifiers_round_trip(spark, name):
    assert spark.range(1).toDF(name).selectExpr(quote_identifier(name)).columns == [
        name
    ]
    assert unquoted(quote_identifier(name)) == name


def test_parse_number_accepts_only_plain_finite_numbers(table):
    valid = {
        " +215 ": 215,
        "00215": 215,
        "4.15E4": 41500,
        ".5": 0.5,
        "5.": 5,
        "-1e-2": -0.01,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "41,500",
        "12D",
        "0x1p3",
    ]
    invalid += ["\t7", "7\n", "7 7", "٢١٥", "--1", "1" * 100_000 + "x"]
    expected = valid | dict.fromkeys(invalid)

    assert_rows_equal(
        evaluate_expression(table, parse_number("text"), expected), expected.items()
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {" -007 ": -7, "2147483647": 2**31 - 1, "2147483648": None, "2.0": None},
        ),
        (DoubleType(), {" NaN ": math.nan, "nan": None, "2": 2.0, "-Infinity": None}),
        (
            DateType(),
            {" 2020-02-29": date(2020, 2, 29)}
            | dict.fromkeys(
                ["2021-02-29", "2020-2-9", "2020", "2020-01-01T", "0000-01-01"]
            ),
        ),
    ],
)
def test_parse_as_converts_text_to_target_type(table, data_type, expected):
    assert_rows_equal(
        evaluate_expression(table, parse_as("text", data_type), expected),
        expected.items(),
    )


def test_parse_as_rejects_unsupported_type():
    with pytest.raises(TypeError):
        parse_as("text", BooleanType())


@pytest.mark.parametrize("separator", [",", "|", ".", "\\E", " - "])
def test_split_part_treats_separator_as_literal(table, separator):
    expected = {
        f"a{separator} b": " b",
        f"a{separator}": "",
        "a": None,
        "": None,
        None: None,
    }

    assert_rows_equal(
        evaluate_expression(table, split_part("text", 1, separator), expected),
        expected.items(),
    )


def test_seeded_hash_is_reproducible_outside_spark(table):
    keys = [0, -5, 5_000_000_004, 2**63 - 1]
    result = table([(key,) for key in keys], "key bigint").selectExpr(
        f"{draw('key', 42)} AS draw"
    )

    digests = [hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys]
    assert collect_column(result, "draw") == [int(digest[:8], 16) for digest in digests]
