"""Queries for CSV ingestion, exports, external databases and incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import MONTH_FIRST
from rollbook.operators import coercion
from rollbook.operators.columns import (
    LINE_ID,
    add_missing_columns,
    union_with_source_label,
)
from rollbook.plans import audit, ingest, quarantine, student_files
from rollbook.plans.merges import CurrentMarks, IncrementalFact, MarksArchive
from rollbook.plans.records import MEASURES, STUDENT_PAPER_KEY, with_internal_names
from rollbook.queries.tables import (
    DataFolder,
    Workspace,
    union_table_results,
    get_sql_database,
)
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import read_csv, read_export, write_csv
from rollbook.sources.scratch import materialize
from rollbook.sources.uploads import infer_column_types


def _load_uploads(spark: SparkSession, data_folder: str) -> DataFrame:
    return DataFolder(spark, data_folder)["csv_uploads"]


def csv_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read all uploaded performance records as strings, matching columns by header name."""
    return ingest.read_records(_load_uploads(spark, data_folder), "performance")


def csv_encoding_fallback(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read all uploaded employee records, including the encoding used to decode each file."""
    return ingest.read_records(
        _load_uploads(spark, data_folder), "employees", ["file_encoding"]
    )


def csv_scan_typed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read uploaded marks with numeric measures; unparseable values become null and are counted."""
    return ingest.parse_marks(_load_uploads(spark, data_folder))


def csv_infer_schema(spark: SparkSession, data_folder: str) -> DataFrame:
    """Infer the column types of each uploaded file."""
    return infer_column_types(_load_uploads(spark, data_folder))


def csv_date_guess(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read uploaded students, parsing dates with one inferred format per file and column."""
    return ingest.parse_students(_load_uploads(spark, data_folder))


def csv_founding_years(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read uploaded departments, parsing the founding date from either a year or a full date."""
    return ingest.parse_departments(_load_uploads(spark, data_folder))


def upload_check_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate each uploaded performance file separately and return its three check statuses."""
    return ingest.check_performance_files(_load_uploads(spark, data_folder))


def ingest_datasets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage all uploads into one raw table per dataset and return the load log."""
    database = Workspace(spark, "staging").database.name
    return ingest.stage_uploads(_load_uploads(spark, data_folder), database)


def load_student_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load uploaded student files with varying date formats and return the students table."""
    database = Workspace(spark, "students").database.name
    return student_files.load_student_files(
        _load_uploads(spark, data_folder), database
    )["students"]


def parse_dates_freeform(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse all student birth and admission dates from free-form strings."""
    data = DataFolder(spark, data_folder)
    tables = ("student_counseling", "reg_students")
    return union_table_results(
        {t: coercion.parse_dates_freeform(data[t], ["dob", "doa"]) for t in tables}
    )


def csv_export_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the marks as CSV and read them back."""
    marks_df = DataFolder(spark, data_folder)["student_performance"].drop("recorded_at")
    output_path = f"{Workspace(spark, 'export').output}/marks"
    write_csv(marks_df, output_path)
    return read_export(spark, output_path, marks_df.schema)


def csv_outputs_in_order(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the fact rows and audit-cleaned marks with the jobs' CSV writers and read them back.

    The files contain no line IDs, so ``row_index`` is a record's position across all part files
    of its output.
    """
    performance_df, students_df = DataFolder(spark, data_folder).marks_and_students()
    output_path = Workspace(spark, "outputs").output
    student_column_types = dict.fromkeys(
        ["doa", "dob", "department_choices", "department_admission"], "string"
    )

    def read_output(output_name: str) -> DataFrame:
        df = with_internal_names(
            read_csv(spark, f"{output_path}/{output_name}", null_tokens=())
        )
        df = df.withColumns(
            {measure: F.col(measure).cast("double") for measure in MEASURES}
        )
        return add_missing_columns(df, student_column_types).withColumnRenamed(
            LINE_ID, "row_index"
        )

    def round_trip_fact() -> DataFrame:
        quarantine.write_fact_csv(
            materialize(quarantine.fact_rows(performance_df, students_df)), output_path
        )
        return read_output(quarantine.FACT_CSV)

    def round_trip_cleaned() -> DataFrame:
        audit.write_cleaned_csv(
            materialize(audit.cleaned_performance(performance_df)), output_path
        )
        return read_output(audit.CLEAN_CSV)

    outputs = run_concurrently(
        spark,
        {quarantine.FACT_CSV: round_trip_fact, audit.CLEAN_CSV: round_trip_cleaned},
    )
    return union_with_source_label(outputs, "output_name")


def database_round_trip(
    spark: SparkSession, data_folder: str, url: str | None = None
) -> DataFrame:
    """Write the counseling rows to the database from ``get_sql_database`` and read them back."""
    database = get_sql_database(spark, url)
    counseling_df = DataFolder(spark, data_folder)["student_counseling"]
    selected_df = counseling_df.select(
        LINE_ID, "student_id", "doa", "department_admission"
    )
    database.replace(
        "counseling", coercion.coerce_columns(selected_df, {"doa": MONTH_FIRST})
    )
    return database.read("counseling")


def table_append_by_name(spark: SparkSession, data_folder: str) -> DataFrame:
    """Append the yearly batches of marks, replay the latest batch and return a table summary."""
    performance_df = DataFolder(spark, data_folder)["student_performance"]
    archive = MarksArchive(Workspace(spark, "archive").database)
    archive.append(performance_df)
    archive.append(
        performance_df.where(archive.delivery() == max(archive.deliveries(), default=0))
    )
    return archive.summary()


def upsert_marks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert new and corrected marks from the uploads and return the updated table."""
    data = DataFolder(spark, data_folder)
    current_marks = CurrentMarks(Workspace(spark, "marks").folder)
    current_marks.start_from(data["student_performance"])
    current_marks.merge(data["csv_uploads"])
    return current_marks.table.read().drop("record_no")


def incremental_fact_refresh(
    spark: SparkSession, data_folder: str, cutoff_date: str = "2021-01-01"
) -> DataFrame:
    """Build the fact table from rows before the cutoff, merge the rest and return the changes."""
    input_dfs = DataFolder(spark, data_folder).marks_and_students()
    before_cutoff = F.coalesce(
        F.col("recorded_at") < F.lit(cutoff_date).cast("timestamp_ntz"), F.lit(False)
    )
    fact_table = IncrementalFact(Workspace(spark, "fact").folder)
    fact_table.merge(*[df.where(before_cutoff) for df in input_dfs])
    changes_df = fact_table.merge(*[df.where(~before_cutoff) for df in input_dfs])
    return changes_df.select(
        LINE_ID, "student_line_id", *STUDENT_PAPER_KEY, "marks", "effect"
    )
