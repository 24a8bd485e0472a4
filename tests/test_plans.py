"""Test the scans, shuffles and broadcasts in physical query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators import checks, joins
from rollbook.plans.analysis import predict_marks
from rollbook.plans.quarantine import measure_checks
from rollbook.queries import analysis, diagnostics, files, quarantine, registry, streams
from rollbook.queries.tables import DataFolder
from tests.awkward import write_data_folder
from tests.comparing import (
    assert_distributed,
    create_df_with_line_id,
    get_physical_plan,
    capture_plans,
)


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def find_table_scans(df, table_name: str) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]


def test_assert_distributed_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(3)
    global_window_df = df.select(F.row_number().over(Window.orderBy("id")))
    for result_df in (df.crossJoin(df), global_window_df):
        with pytest.raises(AssertionError):
            assert_distributed(result_df)


def test_cleaning_pushes_down_range_filters_and_prunes_columns(spark, sample_data):
    (scan,) = find_table_scans(
        analysis.scatter_density(spark, sample_data), "student_performance"
    )
    assert (
        "LessThanOrEqual(marks,100.0)" in scan
        and "GreaterThanOrEqual(effort_hours,0.0)" in scan
    )
    assert "paper_name" not in scan


def test_candidate_and_dataset_filters_are_pushed_down(spark, sample_data):
    predictions_df = predict_marks(
        DataFolder(spark, sample_data)["student_performance"], ["a", "b"]
    )
    assert "In(student_id, [a,b])" in get_physical_plan(predictions_df)
    assert "EqualTo(dataset,performance)" in get_physical_plan(
        files.csv_scan(spark, sample_data)
    )


def test_row_level_checks_share_one_scan_without_shuffle(spark, sample_data):
    performance_df = DataFolder(spark, sample_data)["student_performance"]
    failing_df = checks.get_failing_rows(
        performance_df, [*measure_checks(), checks.not_null()]
    )
    assert len(find_table_scans(failing_df, "student_performance")) == 1
    assert "Exchange" not in get_physical_plan(failing_df)


@pytest.mark.parametrize(
    "query", [diagnostics.cleaning_funnel, diagnostics.exception_rates_by_department]
)
def test_summaries_scan_marks_once_and_reuse_partitioning_for_join(
    spark, sample_data, no_broadcasts, query
):
    result_df = query(spark, sample_data)
    assert len(find_table_scans(result_df, "student_performance")) == 1
    assert (
        len(
            re.findall(
                r"hashpartitioning\(student_id#\d+, \d", get_physical_plan(result_df)
            )
        )
        == 2
    )


def capture_table_read_plans(
    query, spark, data_folder: str, table_name: str
) -> list[str]:
    """Run a query and return the plans that scan the given table, with one entry per scan."""
    with capture_plans() as plans:
        query(spark, data_folder).collect()
    return [plan for plan in plans for _ in range(plan.count(f"/{table_name}.parquet"))]


def test_exception_report_scans_twice_and_joins_full_rows_once(
    spark, tmp_path, no_broadcasts
):
    marks = [
        (line_id, f"S{line_id % 3 and line_id}", "Spring", "P1", "Light", 50, 1)
        for line_id in range(90)
    ]
    folder = write_data_folder(tmp_path, {"student_performance": marks})
    count_plan, report_plan = capture_table_read_plans(
        quarantine.quarantine_performance, spark, folder, "student_performance"
    )
    assert "paper_name" not in count_plan
    (join,) = re.findall("SortMergeJoin .*", report_plan)
    assert "_slice" in join


def test_preview_builds_fact_table_once(spark, sample_data):
    assert (
        len(
            capture_table_read_plans(
                analysis.fact_preview, spark, sample_data, "student_performance"
            )
        )
        == 1
    )


def test_micro_batch_is_validated_once_for_both_sinks(spark, sample_data):
    with capture_plans() as plans:
        streams.stream_quarantine_rows(spark, sample_data)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_unbounded_tables_respect_broadcast_threshold(
    spark, sample_data, no_broadcasts
):
    plan = get_physical_plan(diagnostics.rule_set_disagreement(spark, sample_data))
    broadcast_inputs = re.findall(r"BroadcastExchange .*\n[ :+-]*(\w+ \[\w+)", plan)
    assert broadcast_inputs and set(broadcast_inputs) == {"LocalTableScan [_bucket"}


def test_small_batch_prefilters_large_table_without_shuffle(spark):
    batch_df = create_df_with_line_id(spark, [3, 3, None, -1], "id bigint")
    filtered_df = joins.prefilter_by_keys(spark.range(10**7), batch_df, ["id"])
    assert (
        "hashpartitioning" not in get_physical_plan(filtered_df)
        and filtered_df.count() == 1
    )
