"""A Bloom prefilter excludes most rows from a shuffle without changing the result."""

from __future__ import annotations

import pytest

from rollbook.operators import sieves
from rollbook.operators.duplicates import keep_first
from rollbook.operators.sieves import BloomPrefilter
from rollbook.plans.quarantine import get_first_valid_marks, filter_valid_marks
from rollbook.plans.records import STUDENT_PAPER_KEY
from tests.comparing import collect_sorted_rows
from tests.volumes import MARKS, read_raw_marks, count_shuffled_rows


@pytest.mark.parametrize(("pages", "most"), [(1, 20_000), (100, 2100)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, pages, most
):
    monkeypatch.setattr(sieves, "MAX_PAGES", pages)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS `the.key`")
    prefilter = BloomPrefilter.of(df.where("id % 10 = 0").drop("id"), ["the.key"])
    candidates_df, unmatched_df = prefilter.split(df)
    assert (
        prefilter.table.count() <= pages and unmatched_df.where("id % 10 = 0").isEmpty()
    )
    assert 2000 <= candidates_df.count() == 20_000 - unmatched_df.count() <= most


def test_deduplication_shuffles_only_duplicate_pairs(spark, tidy_data, all_large):
    marks_df = read_raw_marks(spark, tidy_data)
    deduplicated_df = get_first_valid_marks(marks_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        keep_first(filter_valid_marks(marks_df), STUDENT_PAPER_KEY)
    )
    assert 0 < count_shuffled_rows(deduplicated_df, "paper_id") < MARKS / 10


@pytest.mark.parametrize(
    "value", ["rand()", "map(id, id)", "collate(string(id), 'UTF8_LCASE')"]
)
def test_prefilter_is_skipped_for_rows_without_stable_hash(spark, all_large, value):
    assert sieves.should_prefilter(spark.range(9))
    assert not sieves.should_prefilter(spark.range(9).selectExpr(value))
