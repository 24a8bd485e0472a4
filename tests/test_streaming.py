"""A stream's final output is independent of batch size, arrival order, restarts and replays."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rollbook.queries import streams_sql
from rollbook.queries.streams import stream_orphan_marks
from rollbook.queries.tables import SCHEMAS, DataFolder
from rollbook.streaming import marks
from rollbook.streaming.orphans import OrphanMarkBuffer
from rollbook.streaming.runner import STATE_STORE_CONFIG, read_stream
from rollbook.streaming.uploads import UploadIngest
from tests.awkward import generate_edge_case_tables, write_table
from tests.comparing import assert_matches_sql, collect_column
from tests.volumes import MARKS, capture_shuffle_row_counts

TABLES = generate_edge_case_tables()
OLD_TIMESTAMP = 10**9


@pytest.fixture
def feed(spark, folder, tmp_path, settings):
    """Return a job runner that streams each table as three files, unordered by line ID or time.

    After two files, the job stops and its last checkpoint commit is deleted to simulate a
    crash. A new job instance then replays that micro-batch and processes the third file,
    whose modification time is years older than the others.
    """
    settings({"spark.sql.shuffle.partitions": "2"})

    def run_with_restart(job_type, table_names: list[str], *static_dfs):
        for parts in ([0, 1], [2]):
            for table_name in table_names:
                for part in parts:
                    file_path = tmp_path / table_name / f"{part}.parquet"
                    write_table(file_path, table_name, TABLES[table_name][part::3])
                    if part == 2:
                        os.utime(file_path, (OLD_TIMESTAMP, OLD_TIMESTAMP))
            streams = [
                read_stream(spark, str(tmp_path / t), SCHEMAS[t], 1)
                for t in table_names
            ]
            job = job_type(folder)
            query = job.start(*streams, *static_dfs)
            query.awaitTermination()
            assert len(query.recentProgress) == 2
            for commit_file in ("1", ".1.crc"):
                (Path(folder.path) / "progress" / "commits" / commit_file).unlink(
                    missing_ok=True
                )
        return job

    return run_with_restart


def test_rows_are_routed_exactly_once(spark, feed, awkward_data):
    students_df = DataFolder(spark, awkward_data)["student_counseling"]
    job = feed(marks.RowQuarantine, ["student_performance"], students_df)
    rejected_df = job.rejected.read().drop("semster_name", "paper_name")
    assert_matches_sql(rejected_df, streams_sql.STREAM_QUARANTINE_ROWS, awkward_data)
    routed_ids = collect_column(job.accepted.read(), "line_id") + list(
        set(collect_column(rejected_df, "line_id"))
    )
    assert sorted(routed_ids) == sorted(row[0] for row in TABLES["student_performance"])


def test_lower_line_id_replaces_stored_mark(spark, feed, awkward_data, no_broadcasts):
    students_df = DataFolder(spark, awkward_data)["student_counseling"]
    job = feed(marks.CleanMarks, ["student_performance"], students_df)
    assert_matches_sql(
        job.table.read(), streams_sql.STREAM_CLEAN_PERFORMANCE, awkward_data
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(
            marks.DailyStatus, streams_sql.STREAM_DAILY_CHECK_STATUS, id="days"
        ),
        pytest.param(
            marks.DuplicatePairs, streams_sql.STREAM_DUPLICATE_PAIRS, id="pairs"
        ),
        pytest.param(
            marks.LivePredictions, streams_sql.STREAM_STUDENT_PREDICTIONS, id="lines"
        ),
    ],
)
def test_aggregates_count_late_rows_once(feed, awkward_data, job_type, sql):
    assert_matches_sql(
        feed(job_type, ["student_performance"]).table.read(), sql, awkward_data
    )


def test_orphan_marks_are_buffered_until_student_arrives(feed, awkward_data):
    job = feed(OrphanMarkBuffer, ["student_performance", "student_counseling"])
    assert_matches_sql(job.report(), streams_sql.STREAM_ORPHAN_MARKS, awkward_data)
    stored_ids = collect_column(
        job.accepted.read().union(job.waiting.read()), "line_id"
    )
    assert stored_ids == sorted(row[0] for row in TABLES["student_performance"])


def test_each_file_name_is_loaded_once(feed, awkward_data):
    job = feed(UploadIngest, ["csv_uploads"])
    assert_matches_sql(job.report(), streams_sql.STREAM_INGEST_UPLOADS, awkward_data)
    assert job.records().count() == sum(row.records for row in job.report().collect())


def test_running_stream_uses_rocksdb_state_store_and_updates_table(
    spark, folder, tmp_path
):
    table_name = "student_performance"
    input_dir = tmp_path / "arrivals"
    timestamped_rows = [row for row in TABLES[table_name] if row[-1]]
    input_dir.mkdir()
    job = marks.DailyStatus(folder)
    query = job.start(
        read_stream(spark, str(input_dir), SCHEMAS[table_name]),
        every="100 milliseconds",
    )
    try:
        for count in (1, 2):
            write_table(
                tmp_path / "next.parquet",
                table_name,
                timestamped_rows[count : count + 1],
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert sum(row.row_count for row in job.table.read().collect()) == count
        assert (
            "rocksdbGetCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STATE_STORE_CONFIG
    )


def test_registered_student_marks_are_accepted_without_shuffle(
    spark, tidy_data, all_large
):
    with capture_shuffle_row_counts("paper_name") as shuffle_counts:
        report_df = stream_orphan_marks(spark, tidy_data)
    assert_matches_sql(report_df, streams_sql.STREAM_ORPHAN_MARKS, tidy_data)
    assert 0 < sum(shuffle_counts) < MARKS / 10


def test_large_edge_case_batch_retains_all_orphans(spark, awkward_data, all_large):
    report_df = stream_orphan_marks(spark, awkward_data)
    assert_matches_sql(report_df, streams_sql.STREAM_ORPHAN_MARKS, awkward_data)
