"""Incremental loads that merge new batches into stored tables without a full rebuild.

Loads are idempotent, and an interrupted load leaves either the old or the new table version.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators import checks
from rollbook.operators.columns import LINE_ID
from rollbook.operators.duplicates import keep_first
from rollbook.operators.joins import (
    fits_broadcast,
    lookup,
    prefilter_by_keys,
    semi_join,
    build_shared_key_filter,
)
from rollbook.operators.ordering import with_running_total
from rollbook.operators.sieves import BloomPrefilter
from rollbook.plans import quarantine
from rollbook.plans.ingest import POSITION, read_records
from rollbook.plans.records import (
    MARK_COLUMNS,
    MEASURES,
    STUDENT_PAPER_KEY,
    STUDENT_COLUMNS,
    STUDENT_DETAILS,
)
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Database
from rollbook.sources.folders import Folder
from rollbook.sources.scratch import materialize
from rollbook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class MarksArchive:
    """The ``marks_archive`` table: raw marks partitioned by ``delivery``, the year recorded.

    Rows with a null timestamp go to partition 0. The table is created if it does not exist.
    """

    TABLE = "marks_archive"
    SCHEMA = (
        "line_id bigint, student_id string, paper_id string, mark double, hours double, "
        "delivery int"
    )

    def __init__(self, database: Database):
        self.database = database
        database.create_if_absent(
            self.TABLE, StructType.fromDDL(self.SCHEMA), "delivery"
        )

    @staticmethod
    def delivery() -> Column:
        """Return the expression that computes a raw row's ``delivery`` partition."""
        return F.zeroifnull(F.year("recorded_at"))

    def deliveries(self) -> list[int]:
        """List the table's existing ``delivery`` partitions."""
        return self.database.partitions(self.TABLE)

    def append(self, performance: DataFrame) -> int:
        """Append new partitions in a single scan and return the number of rows added."""
        renamed_df = performance.withColumnsRenamed(
            {"marks": "mark", "effort_hours": "hours"}
        )
        batch_df = renamed_df.withColumn("delivery", self.delivery())
        appended_count = self.database.append_new_partitions(
            self.TABLE, batch_df, "delivery"
        )
        log.info("appended %d rows to %s", appended_count, self.TABLE)
        return appended_count

    def summary(self) -> DataFrame:
        """Return row, cumulative row, null and distinct student counts per partition."""
        counts = (
            self.database.read(self.TABLE)
            .groupBy("delivery")
            .agg(
                F.count("*").alias("rows_appended"),
                F.count_if(F.isnull("mark")).alias("null_marks"),
                F.count_if(F.isnull("hours")).alias("null_hours"),
                F.count_distinct("student_id").alias("distinct_students"),
            )
        )
        materialized_counts = materialize(counts)
        totals = with_running_total(
            materialized_counts, "rows_after", of="rows_appended", order="delivery"
        )
        return totals.select(
            "delivery", "rows_appended", "rows_after", *counts.columns[2:]
        )


class CurrentMarks:
    """The current mark for each student and paper, upserted from uploaded files.

    ``table`` stores the measures, the position of the uploaded record that last set them, and an
    ``outcome`` of ``kept``, ``updated`` or ``inserted`` relative to the initial load.
    ``quarantine`` stores invalid uploaded records, with one row per failure reason.
    """

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder / "marks",
            "student_id string, paper_id string, marks double, effort_hours double, "
            "file_id bigint, record_no bigint, outcome string",
            keys=STUDENT_PAPER_KEY,
        )
        self.quarantine = VersionedTable(
            folder / "quarantine",
            "file_id bigint, record_no bigint, student_id string, paper_id string, marks string, "
            "effort_hours string, reason string",
            keys=[*POSITION, "reason"],
        )

    def start_from(self, performance: DataFrame) -> None:
        """Overwrite the table with the first valid mark per student and paper, skipping null keys."""
        marks = quarantine.get_first_valid_marks(
            performance.dropna(subset=STUDENT_PAPER_KEY)
        )
        null_position = dict.fromkeys(POSITION, F.lit(None).cast("bigint"))
        initial_df = marks.withColumns({**null_position, "outcome": F.lit("kept")})
        self.table.replace(self.table.version() + 1, initial_df)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert performance files, keeping each key's last valid record from the latest file.

        Records are also compared with the stored position, so files can be merged in any order.
        """
        records = materialize(
            read_records(uploads, "performance").select(
                *POSITION, *STUDENT_PAPER_KEY, *MEASURES
            )
        )
        record_checks = [
            checks.not_null(*STUDENT_PAPER_KEY),
            *quarantine.measure_checks(),
        ]
        invalid_df = checks.get_failing_rows(records, record_checks)
        invalid_df = invalid_df.withColumnRenamed(checks.REASON, "reason")

        valid_df = quarantine.filter_valid_marks(
            records.dropna(subset=STUDENT_PAPER_KEY)
        )
        latest_df = keep_first(
            valid_df, STUDENT_PAPER_KEY, F.struct(*map(F.bitwise_not, POSITION))
        )
        existing_df = self.table.read().select(
            *STUDENT_PAPER_KEY, F.struct(*POSITION).alias("set_at"), "outcome"
        )
        newer_df = latest_df.join(
            prefilter_by_keys(existing_df, valid_df, STUDENT_PAPER_KEY),
            list(STUDENT_PAPER_KEY),
            "left",
        ).where(F.isnull("set_at.file_id") | (F.struct(*POSITION) > F.col("set_at")))
        outcome = F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        upserts = newer_df.withColumn("outcome", outcome)
        run_concurrently(
            uploads.sparkSession,
            {
                "marks": lambda: self.table.commit(self.table.version() + 1, upserts),
                "invalid": lambda: self.quarantine.commit(
                    self.quarantine.version() + 1, invalid_df
                ),
            },
        )


def _join_student_subset(marks: DataFrame, students: DataFrame) -> DataFrame:
    """Apply ``join_with_students`` to a subset of students without shuffling unrelated marks."""
    if not fits_broadcast(students):
        marks = BloomPrefilter.of(students.select("student_id"), ["student_id"]).caught(
            marks
        )
    return quarantine.join_with_students(marks, students)


class IncrementalFact:
    """The quarantine job's fact table, updated incrementally with each batch.

    The first valid ``marks`` and the complete ``students`` are stored alongside ``fact``, since
    either side of the join may arrive late. ``fact`` is committed last and the other two are read
    at its version, so a partial merge is never visible and the next merge overwrites it.
    """

    def __init__(self, folder: Folder):
        self.marks = VersionedTable(
            folder / "marks", MARK_COLUMNS, keys=STUDENT_PAPER_KEY
        )
        self.students = VersionedTable(folder / "students", STUDENT_COLUMNS)
        self.fact = VersionedTable(
            folder / "fact",
            f"{MARK_COLUMNS}, student_line_id bigint, {STUDENT_DETAILS}",
            keys=[LINE_ID, "student_line_id"],
        )

    def merge(self, performance: DataFrame, students: DataFrame) -> DataFrame:
        """Merge raw rows and return the changed fact rows, with ``effect`` inserted or deleted."""
        current_version = self.fact.version()
        next_version = current_version + 1
        old_marks = self.marks.read(current_version)
        old_students = self.students.read(current_version)

        def upsert_marks() -> None:
            existing_df = old_marks.select(
                *STUDENT_PAPER_KEY, F.col(LINE_ID).alias("held")
            )
            existing_df = prefilter_by_keys(existing_df, performance, STUDENT_PAPER_KEY)
            key_filter = build_shared_key_filter(
                performance, existing_df, STUDENT_PAPER_KEY
            )
            candidate_df, unmatched_df = key_filter.split(
                quarantine.get_first_valid_marks(performance)
            )
            existing_df = key_filter.caught(existing_df)
            joined_df = lookup(
                candidate_df,
                existing_df,
                STUDENT_PAPER_KEY,
                null_safe=True,
                key_source=performance,
            )
            upserts = joined_df.where(f"held IS NULL OR {LINE_ID} < held").drop("held")
            self.marks.commit(next_version, unmatched_df.union(upserts))

        def insert_students() -> None:
            complete_students = quarantine.clean_students(students)
            existing_ids = prefilter_by_keys(
                old_students.select(LINE_ID), students, [LINE_ID]
            )
            self.students.commit(
                next_version, complete_students.join(existing_ids, LINE_ID, "left_anti")
            )

        run_concurrently(
            performance.sparkSession,
            {"marks": upsert_marks, "students": insert_students},
        )
        new_marks = self.marks.change(next_version).drop("deleted")
        new_students = self.students.change(next_version).drop("deleted")

        new_student_facts = _join_student_subset(
            self.marks.read(next_version), new_students
        )
        candidate_students = prefilter_by_keys(old_students, new_marks, ["student_id"])
        old_student_facts = _join_student_subset(new_marks, candidate_students)
        old_fact = self.fact.read(current_version)
        changed_keys = new_marks.select(*STUDENT_PAPER_KEY)
        prefilter = build_shared_key_filter(
            old_fact, changed_keys, STUDENT_PAPER_KEY
        ).caught
        superseded_df = semi_join(
            prefilter(old_fact),
            prefilter(changed_keys),
            STUDENT_PAPER_KEY,
            null_safe=True,
        )
        self.fact.commit(
            next_version,
            new_student_facts.unionByName(old_student_facts),
            deleted=superseded_df,
        )
        change_type = F.when(F.col("deleted"), "deleted").otherwise("inserted")
        return (
            self.fact.change(next_version)
            .withColumn("effect", change_type)
            .drop("deleted")
        )
