"""Tests that large-table audits shuffle each performance row about once and match reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.operators import ordering
from rollbook.queries import audit, audit_sql
from tests.comparing import assert_matches_sql
from tests.volumes import MARKS, capture_shuffle_row_counts


def test_audit_shuffles_each_performance_row_about_once(spark, tidy_data, all_large):
    with capture_shuffle_row_counts("paper_id") as shuffle_row_counts:
        cleaned_df = audit.audit_etl(spark, tidy_data)
    assert_matches_sql(cleaned_df, audit_sql.AUDIT_ETL, tidy_data)
    assert sum(shuffle_row_counts) < 1.2 * MARKS


def test_large_table_audits_match_sql_on_edge_case_data(spark, awkward_data, all_large):
    for query, sql in [
        (audit.audit_performance, audit_sql.AUDIT_PERFORMANCE),
        (audit.audit_counseling, audit_sql.AUDIT_COUNSELING),
    ]:
        assert_matches_sql(query(spark, awkward_data), sql, awkward_data)


@pytest.mark.parametrize(("broadcast_blocks", "shuffles"), [(MARKS, 1), (0, 2)])
def test_row_order_is_preserved_above_max_listed_blocks(
    spark, tidy_data, all_large, monkeypatch, broadcast_blocks, shuffles
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    monkeypatch.setattr(ordering, "MAX_LISTED_BLOCKS", 20)
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    monkeypatch.setattr(ordering, "SORTED_ROWS_PER_TASK", MARKS // 10)
    with capture_shuffle_row_counts("paper_id") as shuffle_row_counts:
        cleaned_df = audit.audit_etl(spark, tidy_data)
    assert_matches_sql(cleaned_df, audit_sql.AUDIT_ETL, tidy_data)
    assert sum(shuffle_row_counts) < (shuffles + 0.2) * MARKS


@pytest.mark.parametrize("in_order", [False, True])
def test_sorted_rows_per_task_are_bounded(spark, monkeypatch, in_order):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)
    monkeypatch.setattr(ordering, "SORTED_ROWS_PER_TASK", 200)
    indexed_df = ordering.with_row_index(
        spark.range(6000).toDF("line_id"), in_order=in_order
    )
    partition_counts_df = (
        indexed_df.where("row_index = line_id").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 400
