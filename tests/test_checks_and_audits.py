"""Edge-case tests for row-level checks and audit rules."""

from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from rollbook.operators import checks
from tests.comparing import create_df_with_line_id, collect_sorted_rows, collect_column


def collect_failing_line_ids(df, check) -> list[int]:
    return collect_column(checks.get_failing_rows(df, [check]), "line_id")


@pytest.mark.parametrize(
    ("bounds", "failing"),
    [
        ((0, 100, "both"), [0, 3, 4, 5]),
        ((0, 100, "left"), [0, 2, 3, 4, 5]),
        ((0, 100, "right"), [0, 1, 3, 4, 5]),
        ((0, 100, "neither"), [0, 1, 2, 3, 4, 5]),
        ((None, 100), [3, 4, 5]),
        ((0, None), [0, 4, 5]),
        ((None, None), []),
    ],
)
def test_range_check_on_numeric_and_string_columns(spark, bounds, failing):
    numeric_df = create_df_with_line_id(
        spark, [-1.0, 0.0, 100.0, 101.0, None, nan], "marks double"
    )
    string_df = create_df_with_line_id(
        spark, ["-1", "0", " 1e2", "101", None, "absent"], "marks string"
    )
    assert (
        collect_failing_line_ids(numeric_df, checks.in_range("Marks", *bounds))
        == failing
    )
    assert (
        collect_failing_line_ids(string_df, checks.in_range("Marks", *bounds))
        == failing
    )


def test_range_check_rejects_invalid_closed_option_and_non_numeric_text_when_strict(
    spark,
):
    with pytest.raises(ValueError, match="closed must be one of"):
        checks.in_range("Marks", 0, 1, "open")
    with pytest.raises(PySparkException, match="not a number"):
        collect_failing_line_ids(
            create_df_with_line_id(spark, ["x"], "h string"),
            checks.non_negative("h", strict=True),
        )


def test_foreign_key_check_fails_on_null_key_or_empty_parent(spark):
    child_df = create_df_with_line_id(spark, ["a", "b", None], "key string")
    parent_df = create_df_with_line_id(spark, ["a", "a", None], "id string")
    assert collect_failing_line_ids(
        child_df, checks.foreign_key("key", parent_df, "id")
    ) == [1, 2]
    assert collect_failing_line_ids(
        child_df, checks.foreign_key("key", parent_df.limit(0), "id")
    ) == [0, 1, 2]


def test_foreign_key_check_supports_self_reference(spark):
    staff_df = create_df_with_line_id(
        spark, [("a", "a"), ("b", "a"), ("c", "x")], "id string, boss string"
    )
    assert collect_failing_line_ids(
        staff_df, checks.foreign_key("boss", staff_df, "id")
    ) == [2]


def test_exception_report_deduplicates_rows_per_reason(spark):
    df = create_df_with_line_id(
        spark, [("a", None), ("a", nan), ("b", 2.5)], "key string, hours double"
    )
    row_checks = [
        checks.unique("Key"),
        checks.not_null(),
        checks.not_null("key"),
        checks.unique("Absent"),
    ]
    assert collect_sorted_rows(checks.build_exception_report(df, row_checks)) == [
        (0, "a", None, 0, "Duplicate Key"),
        (0, "a", None, 1, "Null values present"),
    ]


def test_summary_has_one_row_per_check_even_with_shared_reason(spark):
    df = create_df_with_line_id(
        spark, [("a", None), ("a", None), ("b", 2.5)], "key string, hours double"
    )
    row_checks = [
        checks.unique("key", "hours"),
        checks.not_null("key"),
        checks.not_null("hours"),
        checks.foreign_key("key", None, "id"),
    ]
    assert collect_sorted_rows(checks.summarise_checks(df, row_checks)) == [
        ("Duplicate ('key', 'hours')", "EXC", 2),
        ("FK key->id missing", "SKIP", None),
        ("Null values present", "EXC", 2),
        ("Null values present", "OK", 0),
    ]
