"""Tests for column selection and type coercion."""

from __future__ import annotations

from datetime import date
from math import nan

import pytest
from pyspark.errors import PySparkException

from rollbook.functions.dates import ISO
from rollbook.operators import coercion, columns
from rollbook.queries import files
from rollbook.queries.shared_sql import parse_date as sql_date
from tests.comparing import (
    connect_duckdb,
    create_df_with_line_id,
    collect_sorted_rows,
    collect_column,
)


def test_column_resolution_ignores_case_and_surrounding_whitespace(spark):
    df = columns.trim_headers(
        create_df_with_line_id(spark, [("a", nan)], "` Name ` string, Marks double")
    )
    assert columns.available_columns(df, ["marks", "absent", "NAME"]) == [
        "marks",
        "NAME",
    ]
    assert columns.numeric_columns(df) == ["Marks"]
    assert collect_sorted_rows(
        columns.project(df, {"mark": "marks", "who": "name"})
    ) == [(None, "a")]
    swapped_df = columns.rename_columns(
        df, {"name": "Marks", "marks": "Name", "absent": "x"}
    )
    assert swapped_df.columns == ["line_id", "Marks", "Name"]
    extended_df = columns.add_missing_columns(df, {"name": "int", "born": "date"})
    assert extended_df.dtypes == [*df.dtypes, ("born", "date")]
    with pytest.raises(columns.MissingColumnError, match="no column born"):
        columns.project(df, {"born": "born"})


def test_drop_incomplete_rows_allows_blank_strings_and_null_recorded_at(spark):
    rows = [(" ", 1.0, None), (None, 1.0, None), ("a", nan, None)]
    df = create_df_with_line_id(
        spark, rows, "name string, marks double, recorded_at timestamp_ntz"
    )
    assert collect_column(columns.drop_incomplete_rows(df), "name") == [" "]


def test_date_format_is_inferred_from_first_non_null_value_in_input_order(spark):
    rows = [
        (None, "14/02/2020", "?"),
        ("1/2/2000", "1/2/2000", "1/2/2000"),
        ("14/02/2020",) * 3,
    ]
    df = create_df_with_line_id(
        spark, rows, "a string, b string, c string"
    ).repartition(3)
    coerced_df = coercion.coerce_columns(
        df, {"a": None, "B": None, "c": None, "absent": None}
    )
    assert collect_sorted_rows(coerced_df) == [
        (0, None, date(2020, 2, 14), None),
        (1, date(2000, 1, 2), date(2000, 2, 1), None),
        (2, None, date(2020, 2, 14), None),
    ]


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "1", "1", "1", None), (" +2", None, "2.5", "5d", None)]
    df = create_df_with_line_id(
        spark, rows, "whole string, gaps string, real string, word string, no string"
    )
    inferred_df = coercion.infer_types(df)
    assert [
        dtype for _, dtype in inferred_df.dtypes[1:]
    ] == "bigint double double string double".split()
    assert collect_sorted_rows(inferred_df)[1] == (1, 2, None, 2.5, "5d", None)


def test_strict_coercion_raises_on_invalid_number_but_not_invalid_date(spark):
    df = create_df_with_line_id(
        spark, [("2019-02-30", "1"), (None, "5d")], "born string, mark string"
    )
    assert collect_sorted_rows(
        coercion.find_coercion_failures(df, {"born": ISO}, ["mark"])
    ) == [
        (0, "born", "date", "2019-02-30"),
        (1, "mark", "number", "5d"),
    ]
    invalid_date_df = df.where("line_id = 0")
    assert (
        coercion.find_coercion_failures(
            invalid_date_df, {"born": ISO}, ["mark"], strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="not a number"):
        coercion.find_coercion_failures(df, {}, ["mark"], strict=True).collect()


def test_freeform_dates_are_parsed_per_value(spark):
    third_of_august = [
        "8/3/2019",
        "08-03-2019",
        "2019-08-03",
        "2019/8/3",
        "20190803",
        "3.8.2019",
        "3 Aug 2019",
        "03-AUG-2019",
        "Aug. 3, 2019",
        " august 3rd, 2019",
        "Saturday, 3rd of August 2019",
        "2019-08-03T09:30:00Z",
        "8/3/2019 9:30 PM",
    ]
    cases = dict.fromkeys(third_of_august, (date(2019, 8, 3), "parsed")) | {
        "31/12/2000": (date(2000, 12, 31), "parsed"),
        "Sept 1 1999": (date(1999, 9, 1), "parsed"),
        "1/3/95": (date(1995, 1, 3), "century assumed"),
        "3-Aug-35": (date(2035, 8, 3), "century assumed"),
        "2/29/00": (date(2000, 2, 29), "century assumed"),
        **dict.fromkeys(
            ["2/30/2019", "0/0/0000", "see file", "1974", ""], (None, "unreadable")
        ),
    }
    parsed_df = coercion.parse_dates_freeform(
        create_df_with_line_id(spark, [*cases, None], "born string"), ["born"]
    )
    assert {
        row.raw_text: (row.parsed_date, row.status) for row in parsed_df.collect()
    } == cases


def test_freeform_dates_round_trip_through_unambiguous_formats(spark):
    days = [date.fromordinal(ordinal) for ordinal in range(712_000, 740_000, 97)]
    formats = [
        "%m/%d/%Y",
        "%Y-%m-%d",
        "%Y%m%d",
        "%d.%m.%Y",
        "%d %B %Y",
        "%b %d, %Y",
        "%m/%d/%y",
    ]
    formatted_df = create_df_with_line_id(
        spark, [day.strftime(fmt) for day in days for fmt in formats], "day string"
    )
    parsed_df = coercion.parse_dates_freeform(formatted_df, ["day"])
    assert collect_column(parsed_df, "parsed_date") == [
        day for day in days for _ in formats
    ]


def test_freeform_parsing_matches_standard_formats_and_recovers_more_dates(
    spark, larger_data
):
    parsed = files.parse_dates_freeform(spark, larger_data).toArrow()
    baseline_sql = f"coalesce({sql_date('raw_text')}, {sql_date('raw_text', ISO)})"
    with connect_duckdb(larger_data) as connection:
        connection.register("parsed", parsed)
        mismatch_count, recovered_count, output_count, input_count = connection.sql(f"""
            SELECT count(*) FILTER ({baseline_sql} IS NOT NULL AND {baseline_sql} IS DISTINCT FROM parsed_date),
                   count(parsed_date) - count({baseline_sql}), count(*),
                   (SELECT count(dob) + count(doa) FROM student_counseling)
                   + (SELECT count(dob) + count(doa) FROM reg_students)
            FROM parsed""").fetchall()[0]
    assert mismatch_count == 0 and recovered_count > 0 and output_count == input_count
