"""Tests for the Bloom filter that prunes rows before a join."""

from __future__ import annotations

import pytest

from rollbook.llm import screening
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(("bits", "most"), [(screening.BITMAP_BITS, 100), (128, 700)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, bits, most):
    monkeypatch.setattr(screening, "BITMAP_BITS", bits)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.where("id IS NULL OR id < 100")
    candidates_df, unmatched_df = screening.split_by_bloom_filter(df, keys_df, "id")
    assert (
        set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(candidates_df))
        and candidates_df.count() <= most
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
