"""Incremental loads handle replayed batches, out-of-order batches and restarts after a failure."""

from __future__ import annotations

from datetime import datetime

import pytest

from rollbook.plans.merges import CurrentMarks, IncrementalFact, MarksArchive
from rollbook.queries import files, files_sql, quarantine_sql
from rollbook.queries.tables import DataFolder
from tests.comparing import (
    assert_matches_sql,
    create_df_with_line_id,
    collect_sorted_rows,
)
from tests.volumes import MARKS, capture_shuffle_row_counts


def test_archive_appends_only_missing_partitions(spark, database):
    rows = [
        (50.0, datetime(2019, 12, 31, 23)),
        (None, None),
        (70.0, datetime(2020, 1, 1)),
    ]
    marks_df = create_df_with_line_id(
        spark, rows, "marks double, recorded_at timestamp_ntz"
    )
    assert MarksArchive(database).append(marks_df.where("line_id < 2")) == 2
    initial_files = set(database.read(MarksArchive.TABLE).inputFiles())

    database.drop(MarksArchive.TABLE)
    archive = MarksArchive(database)
    assert (archive.append(marks_df), archive.append(marks_df)) == (1, 0)
    assert initial_files < set(database.read(MarksArchive.TABLE).inputFiles())
    summary = collect_sorted_rows(
        archive.summary(), "delivery", "rows_after", "null_marks"
    )
    assert summary == [(0, 1, 1), (2019, 2, 0), (2020, 3, 0)]


def test_upsert_is_order_independent_and_idempotent(spark, folder, awkward_data):
    data = DataFolder(spark, awkward_data)
    store = CurrentMarks(folder)
    store.start_from(data["student_performance"])
    store.merge(data["csv_uploads"].where("file_id >= 300"))
    store.merge(data["csv_uploads"].where("file_id < 300"))
    quarantined = collect_sorted_rows(store.quarantine.read())

    reopened_store = CurrentMarks(folder)
    reopened_store.merge(data["csv_uploads"])
    assert reopened_store.table.change(reopened_store.table.version()).count() == 0
    assert (
        quarantined
        and collect_sorted_rows(reopened_store.quarantine.read()) == quarantined
    )
    assert_matches_sql(
        reopened_store.table.read().drop("record_no"),
        files_sql.UPSERT_MARKS,
        awkward_data,
    )


def test_incremental_fact_refresh_matches_full_rebuild(
    spark, folder, awkward_data, monkeypatch
):
    inputs = DataFolder(spark, awkward_data).marks_and_students()
    first_batch, second_batch, third_batch = (
        [df.where(f"pmod(line_id, 3) = {batch_index}") for df in inputs]
        for batch_index in range(3)
    )
    IncrementalFact(folder).merge(*first_batch)
    rows_before_failure = collect_sorted_rows(IncrementalFact(folder).fact.read())

    def fail_commit(*_, **__):
        raise OSError("stopped before the last write")

    failing_store = IncrementalFact(folder)
    monkeypatch.setattr(failing_store.fact, "commit", fail_commit)
    with pytest.raises(OSError):
        failing_store.merge(*second_batch)
    assert collect_sorted_rows(failing_store.fact.read()) == rows_before_failure

    store = IncrementalFact(folder)
    change_types = {row.effect for row in store.merge(*third_batch).collect()}
    store.merge(*second_batch)
    assert change_types == {"inserted", "deleted"} and store.merge(*inputs).count() == 0
    assert_matches_sql(store.fact.read(), quarantine_sql.QUARANTINE_ETL, awkward_data)


def test_large_batch_shuffles_each_mark_about_once(spark, tidy_data, all_large):
    with capture_shuffle_row_counts("paper_id") as shuffle_counts:
        changes_df = files.incremental_fact_refresh(spark, tidy_data)
    assert_matches_sql(changes_df, files_sql.INCREMENTAL_FACT_REFRESH, tidy_data)
    assert {row.effect for row in changes_df.collect()} == {"inserted", "deleted"}
    assert sum(shuffle_counts) < 1.2 * MARKS


def test_large_edge_case_batches_match_full_rebuild(
    spark, folder, awkward_data, all_large
):
    inputs = DataFolder(spark, awkward_data).marks_and_students()
    store = IncrementalFact(folder)
    for batch_index in (1, 0):
        store.merge(*[df.where(f"pmod(line_id, 2) = {batch_index}") for df in inputs])
    assert_matches_sql(store.fact.read(), quarantine_sql.QUARANTINE_ETL, awkward_data)
