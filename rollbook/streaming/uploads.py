"""Streaming ingestion of performance files, deduplicated by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.checks import not_null
from rollbook.operators.joins import prefilter_by_keys, semi_join
from rollbook.plans.ingest import LAYOUTS, filter_uploads, read_records
from rollbook.plans.records import MEASURES, STUDENT_PAPER_KEY
from rollbook.sources.folders import Folder
from rollbook.sources.uploads import has_bytes
from rollbook.sources.versioned import VersionedTable
from rollbook.streaming.runner import start_stream

DATASET = "performance"


class UploadIngest:
    """Maintains a raw table of records from the upload with the lowest ``file_id`` per file name.

    ``files`` tracks the selected ID and upload count for each name. Duplicate uploads are skipped
    without parsing, but a late arrival with a lower ID replaces the file already loaded.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.files = VersionedTable(
            folder / "files",
            "file_name string, file_id bigint, times_sent bigint",
            ["file_name"],
        )
        text_columns = ", ".join(f"{name} string" for name in LAYOUTS[DATASET])
        self._parsed = VersionedTable(
            folder / "records", f"file_id bigint, record_no bigint, {text_columns}"
        )

    def start(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest the non-empty performance files from a stream of uploads."""
        performance_df = filter_uploads(uploads, DATASET).where(has_bytes())
        return start_stream(performance_df, self.folder, self._take_batch, every)

    def _take_batch(self, batch_id: int, uploads: DataFrame) -> None:
        incoming_df = uploads.groupBy("file_name").agg(F.min("file_id"), F.count("*"))
        existing_df = prefilter_by_keys(
            self.files.read(batch_id - 1), uploads, ["file_name"]
        )
        joined_df = incoming_df.toDF("file_name", "lowest_id", "copies").join(
            existing_df, "file_name", "left"
        )
        self.files.commit(
            batch_id,
            joined_df.selectExpr(
                "file_name",
                "least(file_id, lowest_id) AS file_id",
                "coalesce(times_sent, 0) + copies AS times_sent",
            ),
        )
        selected_df = uploads.join(self.files.change(batch_id), "file_id", "left_semi")
        self._parsed.commit(batch_id, read_records(selected_df, DATASET))

    def records(self) -> DataFrame:
        """Return the raw string records of the loaded files, with their positions."""
        version = self._parsed.version()
        return semi_join(
            self._parsed.read(version), self.files.read(version), ["file_id"]
        )

    def report(self) -> DataFrame:
        """Return ``files`` with per-file ``records`` and ``incomplete_records`` counts."""
        version = self._parsed.version()
        parsed_df = self._parsed.read(version)
        is_incomplete = not_null(*STUDENT_PAPER_KEY, *MEASURES).condition.holds(
            parsed_df
        )
        counts_df = parsed_df.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(is_incomplete).alias("incomplete_records"),
        )
        report_df = (
            self.files.read(version).join(counts_df, "file_id", "left").fillna(0)
        )
        return report_df.select(
            *self.files.schema.names, "records", "incomplete_records"
        )
