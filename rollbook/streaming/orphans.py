"""Buffer orphan marks until the matching student arrives on a second stream.

A stream-stream join would retain every mark in state indefinitely and send all marks with a
placeholder ID to a single task. This job buffers only the unmatched marks, in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.columns import LINE_ID, drop_incomplete_rows
from rollbook.operators.joins import (
    lookup,
    prefilter_by_keys,
    semi_join,
    split_by_parent,
)
from rollbook.plans.records import PERFORMANCE_SCHEMA
from rollbook.session import run_concurrently
from rollbook.sources.folders import Folder
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.runner import start_stream

STUDENT_KEY = ["student_id"]


class OrphanMarkBuffer:
    """Moves marks from ``waiting`` to ``accepted`` once their student is in ``registered``.

    A student's registration time is the timestamp of their earliest complete counseling row.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.registered = VersionedTable(
            folder / "registered",
            "student_id string, registered_at timestamp_ntz",
            keys=STUDENT_KEY,
        )
        self.waiting = VersionedTable(
            folder / "waiting", PERFORMANCE_SCHEMA, keys=[LINE_ID]
        )
        self.accepted = VersionedTable(folder / "accepted", PERFORMANCE_SCHEMA)

    def start(
        self, marks: DataFrame, counseling: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Union the two streams so that they share micro-batches and a checkpoint."""
        students = drop_incomplete_rows(counseling).select(*STUDENT_KEY, "recorded_at")
        combined_df = marks.withColumn("is_mark", F.lit(True)).unionByName(
            students.withColumn("is_mark", F.lit(False)), allowMissingColumns=True
        )
        return start_stream(combined_df, self.folder, self._take_batch, every)

    def _take_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process a batch, reading prior state as of the previous one so replays are idempotent."""
        incoming_df = (
            batch_df.where("NOT is_mark")
            .groupBy(*STUDENT_KEY)
            .agg(F.min("recorded_at").alias("at"))
        )
        existing_df = prefilter_by_keys(
            self.registered.read(batch_id - 1), incoming_df, STUDENT_KEY
        )
        joined_df = incoming_df.join(existing_df, STUDENT_KEY, "left")
        updates_df = joined_df.withColumn(
            "registered_at", F.least("registered_at", "at")
        )
        self.registered.commit(batch_id, updates_df)

        marks = batch_df.where("is_mark").drop("is_mark")
        registered_df = prefilter_by_keys(
            self.registered.read(batch_id), marks, STUDENT_KEY
        )
        released_df = semi_join(
            self.waiting.read(batch_id - 1),
            self.registered.change(batch_id),
            STUDENT_KEY,
        )
        matched_df, unmatched_df = split_by_parent(marks, registered_df, STUDENT_KEY)
        accepted_df = matched_df.unionByName(released_df)
        run_concurrently(
            self.folder.spark,
            {
                "accepted": lambda: self.accepted.commit(batch_id, accepted_df),
                "waiting": lambda: self.waiting.commit(
                    batch_id, unmatched_df, deleted=released_df
                ),
            },
        )

    def report(self) -> DataFrame:
        """Return each mark that is still an ``orphan`` or was ``released`` after ``wait_days``.

        A mark counts as released if its event time precedes the student's registration,
        regardless of processing order.
        """
        version = min(self.accepted.version(), self.waiting.version())
        orphans_df = self.waiting.read(version).selectExpr(
            LINE_ID, *STUDENT_KEY, "'orphan' AS status", "int(null) AS wait_days"
        )
        joined_df = lookup(
            self.accepted.read(version), self.registered.read(version), STUDENT_KEY
        )
        released_df = joined_df.where("recorded_at < registered_at").selectExpr(
            LINE_ID,
            *STUDENT_KEY,
            "'released'",
            "datediff(date(registered_at), date(recorded_at))",
        )
        return orphans_df.union(released_df)
