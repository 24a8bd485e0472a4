"""Tests that deduplication and row numbering are independent of physical row order."""

from __future__ import annotations

from math import nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollbook.operators import duplicates, ordering
from rollbook.operators.columns import create_literal_df
from tests.comparing import create_df_with_line_id, collect_sorted_rows, collect_column
from tests.volumes import count_shuffled_rows

BIGINTS = st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5)


def test_keep_first_takes_every_column_from_the_first_row(spark):
    rows = [("a", None, 1.0), (None, "x", None), ("a", "later", 2.0), (None, "y", 3.0)]
    df = create_df_with_line_id(
        spark, rows, "key string, name string, marks double"
    ).repartition(4)
    assert collect_sorted_rows(duplicates.keep_first(df, ["key"])) == [
        (0, *rows[0]),
        (1, *rows[1]),
    ]


def test_distinct_rows_counts_duplicates_treating_nan_as_null(spark):
    df = create_df_with_line_id(spark, [nan, None, 1.0, 1.0, 2.0], "marks double")
    distinct_df = duplicates.distinct_rows(df)
    assert collect_sorted_rows(distinct_df) == [(0, None, 2), (2, 1.0, 2), (4, 2.0, 1)]
    assert duplicates.distinct_rows(distinct_df.drop("copies")).count() == 3


def test_repeated_nulls_count_as_duplicates(spark):
    df = create_df_with_line_id(spark, ["a", "a", "b", None, None, "A"], "key string")
    assert collect_sorted_rows(duplicates.find_duplicate_values(df, "key")) == [
        (None, 2, 3, 4),
        ("a", 2, 0, 1),
    ]
    assert collect_column(duplicates.find_duplicate_rows(df, ["key"]), "key") == [
        "a",
        "a",
        None,
        None,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(BIGINTS, unique=True, max_size=40))
@example([2**63 - 1, -(2**63), -1, 0])
def test_row_index_is_the_rank_of_the_line_id(spark, line_ids):
    df = create_literal_df(spark, zip(line_ids), "line_id bigint")
    assert collect_column(ordering.with_row_index(df), "row_index") == list(
        range(len(line_ids))
    )


def test_row_index_is_correct_above_max_listed_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_LISTED_BLOCKS", 4)
    line_ids = sorted({sign * 3**power for power in range(40) for sign in (1, -1)})
    rows = [(section, line_id) for section in (0, 1) for line_id in line_ids]
    df = create_literal_df(spark, rows[::-1], "section int, line_id bigint")
    indexed_df = ordering.with_row_index(df, sections=["section"])
    assert collect_sorted_rows(indexed_df) == [
        (*row, index) for index, row in enumerate(rows)
    ]


def test_row_index_rejects_high_cardinality_sections(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_LISTED_BLOCKS", 2)
    with pytest.raises(ValueError, match="too many different values"):
        ordering.with_row_index(
            create_df_with_line_id(spark, range(3), "section int"), sections=["section"]
        )


def test_running_total_accumulates_across_blocks(spark):
    df = create_literal_df(
        spark, [(10**9, 5), (0, 1), (7, 0), (-(10**9), 2)], "year int, rows long"
    )
    totals_df = ordering.with_running_total(df, "total", of="rows", order="year")
    assert [total for *_, total in collect_sorted_rows(totals_df)] == [2, 3, 3, 8]


def test_head_and_surrogate_keys_follow_input_order(spark):
    df = create_df_with_line_id(
        spark, ["z", None, "a", "z", "m"], "name string"
    ).repartition(3)
    assert collect_sorted_rows(ordering.head(df, 2)) == [(0, 0, "z"), (1, 1, None)]
    assert ordering.head(df, 9).count() == 5
    assert collect_sorted_rows(ordering.build_surrogate_keys(df, "name", "key")) == [
        ("a", 2),
        ("m", 3),
        ("z", 1),
    ]


def test_distinct_rows_shuffles_only_duplicates_in_large_table(spark, all_large):
    rows = [("a", nan), ("a", None), (None, 0.0), (None, -0.0), ("b", -0.0)]
    rows += [("c", float(number)) for number in range(2000)]
    distinct_df = duplicates.distinct_rows(
        create_df_with_line_id(spark, rows, "name string, marks double")
    )
    expected = [(0, "a", None, 2), (2, None, 0.0, 2), (4, "b", 0.0, 1)]
    expected += [(line_id, *row, 1) for line_id, row in enumerate(rows[5:], 5)]
    assert repr(collect_sorted_rows(distinct_df)) == repr(
        expected
    ) and distinct_df.dtypes[-1] == ("copies", "bigint")
    assert 0 < count_shuffled_rows(distinct_df, "name") < 100
