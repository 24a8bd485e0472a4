"""Large CSV files are written in order and read without unnecessary shuffles. Data is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from rollbook.operators import ordering
from rollbook.operators.columns import create_literal_df
from rollbook.sources import csv_files
from rollbook.sources.catalog import Database
from rollbook.sources.scratch import materialize
from tests.comparing import capture_plans, collect_sorted_rows
from tests.volumes import capture_shuffle_row_counts


def test_multiline_records_do_not_trigger_full_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_SHUFFLED_RECORDS", 0)
    values = ["two\n\nparts" if i % 4000 == 9 else str(i) for i in range(12_000)]
    (tmp_path / "rows.csv").write_text(
        "a\n\n" + "".join(f'"{value}"\n' for value in values)
    )
    with capture_shuffle_row_counts("text") as shuffle_counts:
        df = csv_files.read_csv(spark, str(tmp_path))
    assert (
        collect_sorted_rows(df) == list(enumerate(values))
        and 0 < sum(shuffle_counts) < 100
    )


@pytest.mark.parametrize("rows_per_gap", [0, 1000])
def test_dense_index_matches_rank(spark, monkeypatch, rows_per_gap):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_GAP", rows_per_gap)
    positions = sorted(
        {*Random(0).sample(range(-700, 700), 900), *range(900, 1100), 1500, 2**62}
    )
    df = create_literal_df(spark, zip(positions[::-1]), "place bigint")
    indexed_df = ordering.with_dense_index(df, "rank", order="place", block_bits=9)
    assert collect_sorted_rows(indexed_df) == [
        (position, rank) for rank, position in enumerate(positions)
    ]


def test_header_detection_does_not_sort_records(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("\na\n1\n2\n")
    with capture_plans() as plans:
        assert collect_sorted_rows(csv_files.read_csv(spark, str(tmp_path)), "a") == [
            ("1",),
            ("2",),
        ]
    assert not any("SortAggregate" in plan and "text#" in plan for plan in plans)


def test_sorted_by_index_sorts_rows_stored_out_of_order(spark, monkeypatch):
    monkeypatch.setattr(ordering, "WORTH_CHAINING_BYTES", 0)
    unsorted_df = spark.range(0, 100, 1, 3).selectExpr("id * 7 % 100 AS row_index")
    for df in (unsorted_df, materialize(unsorted_df)):
        assert [index for (index,) in ordering.sorted_by_index(df).collect()] == list(
            range(100)
        )
