"""Queries that run a streaming job over all available input and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.tables import DataFolder
from rollbook.sources.scratch import create_scratch_folder
from rollbook.streaming import marks
from rollbook.streaming.orphans import OrphanMarkBuffer
from rollbook.streaming.uploads import UploadIngest


def stream_ingest_uploads(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest performance files, deduplicated by name, and return a load summary per file name."""
    job = UploadIngest(create_scratch_folder(spark, "upload_stream"))
    job.start(DataFolder(spark, data_folder).stream("csv_uploads")).awaitTermination()
    return job.report()


def stream_quarantine_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Route marks to the accepted or quarantine table and return the quarantined rows."""
    data = DataFolder(spark, data_folder)
    job = marks.RowQuarantine(create_scratch_folder(spark, "quarantine_stream"))
    job.start(
        data.stream("student_performance"), data["student_counseling"]
    ).awaitTermination()
    return job.rejected.read().drop("semster_name", "paper_name")


def stream_clean_performance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Keep the first valid mark for each known student and paper."""
    data = DataFolder(spark, data_folder)
    job = marks.CleanMarks(create_scratch_folder(spark, "clean_stream"))
    job.start(
        data.stream("student_performance"), data["student_counseling"]
    ).awaitTermination()
    return job.table.read()


def stream_daily_check_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count invalid marks per day, including late-arriving rows."""
    job = marks.DailyStatus(create_scratch_folder(spark, "status_stream"))
    job.start(
        DataFolder(spark, data_folder).stream("student_performance")
    ).awaitTermination()
    return job.table.read()


def stream_duplicate_pairs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find duplicate (student, paper) keys, regardless of how far apart the rows arrive."""
    job = marks.DuplicatePairs(create_scratch_folder(spark, "pair_stream"))
    job.start(
        DataFolder(spark, data_folder).stream("student_performance")
    ).awaitTermination()
    return job.table.read()


def stream_orphan_marks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Buffer marks until their student record arrives, and return released and pending marks."""
    data = DataFolder(spark, data_folder)
    job = OrphanMarkBuffer(create_scratch_folder(spark, "orphan_stream"))
    streams = data.stream("student_performance"), data.stream("student_counseling")
    job.start(*streams).awaitTermination()
    return job.report()


def stream_student_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Maintain each student's predicted mark for ten hours of effort."""
    job = marks.LivePredictions(create_scratch_folder(spark, "prediction_stream"))
    job.start(
        DataFolder(spark, data_folder).stream("student_performance")
    ).awaitTermination()
    return job.table.read()
