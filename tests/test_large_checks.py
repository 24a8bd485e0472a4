"""Tests that large-table key checks shuffle only candidate violations and match reference SQL."""

from __future__ import annotations

from rollbook.plans.quarantine import Quarantine
from rollbook.queries import quarantine, quarantine_sql
from rollbook.queries.tables import DataFolder
from tests.comparing import assert_matches_sql
from tests.volumes import MARKS, count_shuffled_rows


def test_exception_report_avoids_shuffling_valid_rows(spark, tidy_data, all_large):
    marks_df, students_df = DataFolder(spark, tidy_data).marks_and_students()
    report_df = Quarantine(students=students_df, performance=marks_df).report(
        "performance"
    )
    assert (
        report_df.count() == 120
        and 0 < count_shuffled_rows(report_df, "paper_id") < MARKS / 4
    )


def test_large_performance_report_matches_sql_on_edge_case_data(
    spark, awkward_data, all_large
):
    report_df = quarantine.quarantine_performance(spark, awkward_data)
    assert_matches_sql(report_df, quarantine_sql.QUARANTINE_PERFORMANCE, awkward_data)


def test_multiple_key_checks_on_large_table_match_sql(spark, awkward_data, all_large):
    report_df = quarantine.quarantine_employees(spark, awkward_data)
    assert_matches_sql(report_df, quarantine_sql.QUARANTINE_EMPLOYEES, awkward_data)
