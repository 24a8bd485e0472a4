"""Tests for string, numeric and date expressions on hand-picked values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rollbook.functions import cells, dates, numbers, text
from tests.comparing import create_df_with_line_id, collect_column


@pytest.fixture
def gives(spark):
    """Return a helper that checks an expression against ``{input_string: expected}`` cases."""

    def assert_results(build_expr, cases: dict) -> None:
        df = create_df_with_line_id(spark, cases, "text string").withColumn(
            "out", build_expr(F.col("text"))
        )
        assert dict(zip(cases, collect_column(df, "out"))) == cases

    return assert_results


def test_null_tokens_match_exactly(gives):
    unchanged = {value: value for value in ("na", " NA", "Null", "none", " ", "0")}
    gives(text.null_if_token, dict.fromkeys([*text.NULL_TOKENS, "", None]) | unchanged)


def test_strip_removes_leading_and_trailing_unicode_whitespace(gives):
    padded = "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\n"
    gives(text.strip, {padded: "a b", " ": "", "a\n b": "a\n b", None: None})


def test_collation_key_ignores_only_case_accents_and_trailing_spaces(gives):
    equivalent = dict.fromkeys(["ZOË  ", "Zoë", "Zoe\N{COMBINING DIAERESIS}"], "zoe")
    gives(
        text.collation_key,
        equivalent | {" Zoe\t": " zoe\t", "Søß": "søß", "": "", None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_string_parsing(gives, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {"007": 7.0, "+6": 6.0, ".5": 0.5, "8.": 8.0, "2.5E1": 25.0, " -3\t": -3.0}
    invalid = ["5d", "72,5", "inf", "NaN", "1 2", "7\n", ".", "e1", "0x1F", "", None]
    gives(numbers.number_or_null, valid | {"1e999": inf} | dict.fromkeys(invalid))
    gives(
        numbers.integer_or_null,
        {"-5": -5, "5.0": None, str(2**63): None, f"-{2**63}": -(2**63)},
    )


def test_strict_number_parsing_raises_on_invalid_text_but_not_on_null(gives):
    def parse_strict(value):
        return numbers.number_or_error(value, "Marks")

    gives(parse_strict, {"1.5": 1.5, None: None})
    with pytest.raises(PySparkException, match="Marks is not a number: 5d"):
        gives(parse_strict, {"5d": None})


def test_decimals_round_half_up_without_floating_point_error(gives):
    gives(
        lambda value: numbers.decimal_or_null(value, DecimalType(5, 2)),
        {
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "999.99499999999999999999": Decimal("999.99"),
            "1e-999999999": Decimal(0),
            " 2.5E1": Decimal(25),
            "999.995": None,
            "1e999999999": None,
            "absent": None,
        },
    )


def test_parse_date_requires_valid_date_and_exact_format(gives):
    invalid = [
        "2/29/1900",
        "14/02/2020",
        "1/2/03",
        "001/2/2003",
        "1/2/0000",
        " 1/2/2003",
        "",
        None,
    ]
    gives(
        lambda value: dates.parse_date(value, dates.MONTH_FIRST),
        {"2/29/2000": date(2000, 2, 29), "02/03/1850": date(1850, 2, 3)}
        | dict.fromkeys(invalid),
    )
    gives(
        lambda value: dates.parse_date(value, "dd MMM yyyy'T'HH:mm"),
        {"03 Aug 2019T09:30": date(2019, 8, 3), "3 Aug 2019T09:30": None},
    )


def test_year_only_value_parses_as_january_first(gives):
    years = dict.fromkeys(["1974", " 1974.0 "], date(1974, 1, 1))
    invalid = dict.fromkeys(["0999", "1974.5", "74", "\t1974", None])
    gives(dates.parse_year_or_date, years | invalid | {" 6/28/1943": date(1943, 6, 28)})


def test_cell_expressions_respect_column_type(spark):
    rows = [(101.0, "x", 1849), (nan, None, None), (-inf, " 2 ", 0), (None, "", 5)]
    df = create_df_with_line_id(spark, rows, "`a.b` double, words string, whole int")
    double_field, string_field, int_field = df.schema.fields[1:]

    def evaluate(expression):
        return collect_column(df.withColumn("out", expression), "out")

    assert evaluate(cells.any_missing(double_field)) == [False, True, False, True]
    assert evaluate(cells.any_missing(string_field, int_field)) == [
        False,
        True,
        False,
        False,
    ]
    assert evaluate(cells.as_number(string_field)) == [None, None, 2.0, None]
    assert evaluate(cells.as_message_text(double_field)) == [
        "101.0",
        "nan",
        "-inf",
        "nan",
    ]
    assert evaluate(cells.as_message_text(string_field)) == ["x", "None", " 2 ", ""]
    assert evaluate(cells.as_message_text(int_field)) == ["1849", "nan", "0", "5"]
