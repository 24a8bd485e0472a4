"""Streaming jobs over student marks.

Each job stores its checkpoint and output tables under one ``folder``. Counts and moments are
streaming aggregations, which partially aggregate hot keys before the shuffle and emit only the
keys updated by each batch. Output is independent of batch size, arrival order and restarts.
``every`` is the trigger interval; see ``start_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators import checks, regression
from rollbook.operators.columns import LINE_ID, nans_to_nulls
from rollbook.operators.duplicates import find_duplicate_keys
from rollbook.plans import quarantine
from rollbook.plans.analysis import TARGET_HOURS
from rollbook.plans.records import MARK_COLUMNS, STUDENT_PAPER_KEY
from rollbook.session import cached, run_concurrently
from rollbook.sources.folders import Folder
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.runner import start_stream


class RowQuarantine:
    """Routes valid marks to ``accepted`` and writes one ``rejected`` row per failed check."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.accepted = VersionedTable(folder / "accepted", MARK_COLUMNS)
        self.rejected = VersionedTable(
            folder / "rejected", f"{MARK_COLUMNS}, reason string"
        )

    def start(
        self, marks: DataFrame, students: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Validate each row's measures and check its student against the static ``students``."""
        row_checks = [*quarantine.measure_checks(), quarantine.student_check(students)]

        def route_batch(batch_id: int, batch_df: DataFrame) -> None:
            checked = checks.CheckedRows(batch_df, row_checks)
            with cached(checked.flagged):
                rejected_df = checked.failing().withColumnRenamed(
                    checks.REASON, "reason"
                )
                run_concurrently(
                    self.folder.spark,
                    {
                        "rejected": lambda: self.rejected.commit(batch_id, rejected_df),
                        "accepted": lambda: self.accepted.commit(
                            batch_id, checked.passing()
                        ),
                    },
                )

        return start_stream(marks, self.folder, route_batch, every)


class CleanMarks:
    """Maintains cleaned marks in ``table``, matching the quarantine job on all input so far."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.table = VersionedTable(
            folder / "table", MARK_COLUMNS, keys=STUDENT_PAPER_KEY, lowest=LINE_ID
        )

    def start(
        self, marks: DataFrame, students: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Upsert each batch, keeping the lowest ``line_id`` per key even if it arrives late."""

        def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
            self.table.commit(
                batch_id, quarantine.clean_performance(batch_df, students)
            )

        return start_stream(marks, self.folder, upsert_batch, every)


class DailyStatus:
    """Maintains daily counts of invalid rows in ``table``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.table = VersionedTable(
            folder / "table",
            "recorded_day date, row_count bigint, bad_marks bigint, bad_hours bigint, "
            "null_rows bigint, status string",
            keys=["recorded_day"],
        )

    def start(self, marks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Aggregate by event date, including late data. Rows with a null timestamp are skipped."""
        row_checks = [*quarantine.measure_checks(), checks.not_null()]
        failure_counts = [
            F.count_if(check.condition.holds(marks)).alias(name)
            for name, check in zip(("bad_marks", "bad_hours", "null_rows"), row_checks)
        ]
        daily_df = (
            marks.where("recorded_at IS NOT NULL")
            .groupBy(F.to_date("recorded_at").alias("recorded_day"))
            .agg(F.count("*").alias("row_count"), *failure_counts)
            .withColumn(
                "status",
                checks.status_from_count(F.expr("bad_marks + bad_hours + null_rows")),
            )
        )
        return start_stream(daily_df, self.folder, self.table.commit, every)


class DuplicatePairs:
    """Tracks duplicate (student, paper) keys in ``table``, with their first and last rows."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.table = VersionedTable(
            folder / "table",
            "student_id string, paper_id string, row_count bigint, first_line_id bigint, "
            "last_line_id bigint, first_marks double, last_marks double",
            keys=STUDENT_PAPER_KEY,
        )

    def start(self, marks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Keep state for every key, valid or not, since a duplicate can arrive at any time."""
        duplicates_df = find_duplicate_keys(
            nans_to_nulls(marks),
            STUDENT_PAPER_KEY,
            F.min(LINE_ID).alias("first_line_id"),
            F.max(LINE_ID).alias("last_line_id"),
            F.min_by("marks", LINE_ID).alias("first_marks"),
            F.max_by("marks", LINE_ID).alias("last_marks"),
        ).withColumnRenamed("occurrences", "row_count")
        return start_stream(duplicates_df, self.folder, self.table.commit, every)


class LivePredictions:
    """Maintains each student's predicted mark for ``hours`` of effort in ``table``."""

    def __init__(self, folder: Folder, hours: float = TARGET_HOURS):
        self.folder = folder
        self.hours = hours
        self.table = VersionedTable(
            folder / "table",
            "student_id string, history_rows bigint, status string, prediction double",
            keys=["student_id"],
        )

    def start(self, marks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Incrementally update each student's moments from all valid marks, including resits."""
        valid_df = quarantine.filter_valid_marks(marks).where("student_id IS NOT NULL")
        fits_df = regression.fit_lines(
            valid_df, "effort_hours", "marks", ["student_id"]
        )
        predictions_df = regression.predict(fits_df, self.hours).select(
            *self.table.schema.names
        )
        return start_stream(predictions_df, self.folder, self.table.commit, every)
