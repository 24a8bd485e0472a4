"""Schemas and column naming for the four flat source datasets supplied by the offices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.coercion import infer_types
from rollbook.operators.columns import Schema, has_columns, rename_columns
from rollbook.sources.inputs import Source, read_inputs

# Source file name for each dataset.
FILE_NAMES = {
    "departments": "Department_Information.csv",
    "employees": "Employee_Information.csv",
    "students": "Student_Counceling_Information.csv",
    "performance": "Student_Performance_Data.csv",
}
DATASETS = tuple(FILE_NAMES)

# A student takes each paper once, so this key should uniquely identify a performance row.
STUDENT_PAPER_KEY = ("student_id", "paper_id")
MEASURES = ("marks", "effort_hours")
LOWEST_MARK, HIGHEST_MARK = 0, 100

# DDL for marks and students, for streams and tables that require an explicit schema.
MARK_COLUMNS = (
    "line_id bigint, student_id string, semster_name string, paper_id string, paper_name string, "
    "marks double, effort_hours double"
)
STUDENT_DETAILS = (
    "doa string, dob string, department_choices string, department_admission string"
)
STUDENT_COLUMNS = f"line_id bigint, student_id string, {STUDENT_DETAILS}"
PERFORMANCE_SCHEMA = f"{MARK_COLUMNS}, recorded_at timestamp_ntz"
COUNSELING_SCHEMA = f"{STUDENT_COLUMNS}, recorded_at timestamp_ntz"

# Source file headers, including the upstream misspelling "Semster". Jobs lowercase these
# names internally and restore them in outputs sent back to the offices.
SOURCE_HEADERS = (
    "Department_ID",
    "Department_Name",
    "DOE",
    "Employee_ID",
    "Employee_Name",
    "Email",
    "Student_ID",
    "DOA",
    "DOB",
    "Department_Choices",
    "Department_Admission",
    "Notes",
    "Semster_Name",
    "Semester_Name",
    "Paper_ID",
    "Paper_Name",
    "Marks",
    "Effort_Hours",
)


def with_internal_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names listed in ``SOURCE_HEADERS``."""
    return rename_columns(df, {header: header.lower() for header in SOURCE_HEADERS})


def with_source_headers(df: DataFrame) -> DataFrame:
    """Restore the original casing of the column names listed in ``SOURCE_HEADERS``."""
    return rename_columns(df, {header: header for header in SOURCE_HEADERS})


def with_semester_name(performance: DataFrame) -> DataFrame:
    """Standardise the semester column as ``semester_name``, coalescing if both spellings exist."""
    if has_columns(performance, "semster_name", "semester_name"):
        semester_name = F.coalesce("semster_name", "semester_name")
        performance = performance.withColumn("semster_name", semester_name).drop(
            "semester_name"
        )
    return rename_columns(performance, {"semster_name": "semester_name"})


def open_datasets(
    spark: SparkSession,
    sources: Mapping[str, Source | None],
    *,
    schemas: Mapping[str, Schema] | None = None,
    skip_missing: bool = False,
) -> dict[str, DataFrame]:
    """Read the ``DATASETS`` with internal column names.

    Datasets with a schema are cast to it, and values that fail the cast become null. Otherwise, a
    string measure is cast only if all its values are numeric, and identifiers remain strings.
    This inference costs a scan but preserves non-numeric values for the exception reports.
    """
    tables = read_inputs(
        spark, sources, DATASETS, schemas=schemas, skip_missing=skip_missing
    )
    return {
        name: infer_types(
            with_internal_names(df), () if name in (schemas or {}) else MEASURES
        )
        for name, df in tables.items()
    }
