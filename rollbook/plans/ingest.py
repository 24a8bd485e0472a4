"""Read, validate and stage the CSV files uploaded by the university offices.

``uploads`` is a DataFrame as described in ``rollbook.sources.uploads``. Its ``dataset`` column
identifies the dataset that each file belongs to.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.functions.dates import parse_year_or_date
from rollbook.functions.numbers import is_number_text
from rollbook.operators import checks
from rollbook.operators.coercion import coerce_columns, infer_and_parse_dates
from rollbook.operators.columns import union_all
from rollbook.plans.quarantine import measure_checks, pair_check
from rollbook.plans.records import DATASETS, MEASURES, SOURCE_HEADERS, STUDENT_PAPER_KEY
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Database
from rollbook.sources.scratch import ScratchTable, materialize
from rollbook.sources.uploads import (
    field_value,
    has_bytes,
    decode_files,
    read_columns,
    split_records,
)

log = logging.getLogger(__name__)

POSITION = ("file_id", "record_no")

# Maps each dataset's columns to their accepted source header names.
LAYOUTS = {
    "departments": {
        "department_id": "Department_ID",
        "department_name": "Department_Name",
        "doe": "DOE",
    },
    "employees": {
        "employee_id": "Employee_ID",
        "employee_name": "Employee_Name",
        "email": "Email",
        "department_id": "Department_ID",
    },
    "students": {
        "student_id": "Student_ID",
        "doa": "DOA",
        "dob": "DOB",
        "department_choices": "Department_Choices",
        "department_admission": ("Department_Admission", "Department_ID"),
    },
    "performance": {
        "student_id": "Student_ID",
        "semester_name": ("Semster_Name", "Semester_Name"),
        "paper_id": "Paper_ID",
        "paper_name": "Paper_Name",
        "marks": "Marks",
        "effort_hours": "Effort_Hours",
    },
}


def filter_uploads(uploads: DataFrame, dataset: str) -> DataFrame:
    """Return the uploads whose dataset exactly matches ``dataset``."""
    return uploads.where(F.col("dataset") == dataset)


def read_records(
    uploads: DataFrame, dataset: str, file_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a dataset's records as text: ``POSITION``, any ``file_columns``, then its layout."""
    records_df = read_columns(filter_uploads(uploads, dataset), LAYOUTS[dataset])
    return records_df.select(*POSITION, *file_columns, *LAYOUTS[dataset])


def parse_marks(uploads: DataFrame) -> DataFrame:
    """Parse performance measures as numbers, counting parse failures in ``unreadable_cells``."""
    records_df = read_records(uploads, "performance").select(
        *POSITION, *STUDENT_PAPER_KEY, *MEASURES
    )
    failure_count = sum(
        F.when(~is_number_text(F.col(name)), 1).otherwise(0) for name in MEASURES
    )
    return coerce_columns(
        records_df.withColumn("unreadable_cells", failure_count), numbers=MEASURES
    )


def parse_students(uploads: DataFrame) -> DataFrame:
    """Parse student records, inferring one date format per file and column."""
    records_df = materialize(
        read_records(uploads, "students").select(*POSITION, "student_id", "doa", "dob")
    )
    parsed_df = infer_and_parse_dates(
        records_df, ["doa", "dob"], by=["file_id"], order="record_no"
    )
    return parsed_df.select(
        *POSITION, "student_id", "doa_format", "doa", "dob_format", "dob"
    )


def parse_departments(uploads: DataFrame) -> DataFrame:
    """Parse department records, reading ``doe`` from a year or a date and adding ``doe_year``."""
    parsed_df = read_records(uploads, "departments").withColumn(
        "doe", parse_year_or_date(F.col("doe"))
    )
    return parsed_df.withColumn("doe_year", F.year("doe"))


def check_performance_files(uploads: DataFrame) -> DataFrame:
    """Validate each file separately and return ``(file_id, check_name, status, offending_rows)``.

    A check is skipped for a file whose header is missing one of its required columns.
    """
    file_checks = [*measure_checks(), pair_check()]
    records_df = materialize(
        read_records(uploads, "performance").select(
            "file_id", *STUDENT_PAPER_KEY, *MEASURES
        )
    )
    counts_df = checks.count_failures(records_df, file_checks, by=["file_id"])
    check_structs = [
        F.struct(
            F.lit(check.reason).alias("check_name"),
            F.array_except(F.lit(list(check.condition.columns)), "header").alias(
                "lacking"
            ),
        )
        for check in file_checks
    ]
    files_df = decode_files(filter_uploads(uploads, "performance"))
    report_df = files_df.select("file_id", F.inline(F.array(*check_structs)))
    failure_count = F.when(
        F.array_size("lacking") == 0, F.coalesce("offending_rows", F.lit(0))
    )
    return report_df.join(counts_df, ["file_id", "check_name"], "left").select(
        "file_id",
        "check_name",
        checks.status_from_count(failure_count).alias("status"),
        failure_count.alias("offending_rows"),
    )


def _resolve_raw_columns(headers_df: DataFrame) -> dict[str, str]:
    """Map each header name to a unique column name, in order of first appearance.

    Spark column names are case-insensitive. Among headers that differ only in case, the standard
    source spelling keeps its name, or failing that the first seen. The others get a CRC32 suffix.
    """
    names_df = headers_df.select(
        "file_id", F.posexplode("header").alias("position", "name")
    )
    first_seen_df = names_df.groupBy("name").agg(
        F.min(F.struct("file_id", "position")).alias("first")
    )
    header_names = [
        name for _, name in sorted(first_seen_df.select("first", "name").collect())
    ]
    canonical = {
        name.lower(): name for name in (*reversed(header_names), *SOURCE_HEADERS)
    }
    canonical |= dict.fromkeys(("", *POSITION))
    return {
        name: (
            name
            if canonical[name.lower()] == name
            else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
        for name in header_names
    }


def _read_raw_records(files: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Read the ``POSITION`` and all raw field values of every record."""

    def get_header_index(name: Column) -> Column:
        return (F.array_position("header", name) - 1).cast("int")

    indices = F.transform(
        F.lit(list(column_mapping)).cast("array<string>"), get_header_index
    )
    values = [field_value(F.col("places")[i]) for i in range(len(column_mapping))]
    records_df = split_records(decode_files(files).withColumn("places", indices))
    return records_df.select(*POSITION, *values).toDF(
        *POSITION, *column_mapping.values()
    )


def _stage_dataset(
    uploads: DataFrame, files: DataFrame, dataset: str, target: Database
) -> DataFrame:
    """Overwrite a dataset's raw table and return its record and non-null cell counts per file."""
    column_mapping = _resolve_raw_columns(filter_uploads(files, dataset))
    staged_df = target.replace(
        dataset, _read_raw_records(filter_uploads(uploads, dataset), column_mapping)
    )
    non_null_values = F.array_compact(F.array(*map(column, column_mapping.values())))
    return staged_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.sum(F.array_size(non_null_values)).alias("filled"),
    )


def stage_uploads(uploads: DataFrame, database: str) -> DataFrame:
    """Overwrite each dataset's raw table, with one string column per distinct header name.

    Returns a load log with one row per upload: ``file_id``, ``dataset``, ``status`` (``loaded``,
    ``missing`` or ``unknown dataset``) and, for loaded files, ``rows_stored``, ``header_fields``
    and ``null_cells``. Row and cell counts are computed from the staged tables.
    """
    spark = uploads.sparkSession
    is_known_dataset = F.col("dataset").isin(*DATASETS)
    status = F.when(is_known_dataset & has_bytes(), "loaded").when(
        is_known_dataset, "missing"
    )
    decoded_df = decode_files(
        uploads.withColumn("status", status.otherwise("unknown dataset"))
    )
    is_loaded = F.col("status") == "loaded"
    files = ScratchTable(
        decoded_df.select("file_id", "dataset", "status", "header"),
        skipped=F.count_if(~is_loaded),
    )
    if files.totals["skipped"]:
        log.warning(
            "skipping %d files that are empty or of no dataset", files.totals["skipped"]
        )

    target = Database(spark, database)
    steps = {
        name: partial(_stage_dataset, uploads, files.rows, name, target)
        for name in DATASETS
    }
    counts_df = union_all(run_concurrently(spark, steps).values())
    record_count = F.zeroifnull("records")
    total_cells = record_count * F.zeroifnull(F.array_size(F.array_distinct("header")))
    return files.rows.join(counts_df, "file_id", "left").select(
        "file_id",
        "dataset",
        "status",
        F.when(is_loaded, record_count).alias("rows_stored"),
        F.when(is_loaded, F.zeroifnull(F.array_size("header"))).alias("header_fields"),
        F.when(is_loaded, total_cells - F.zeroifnull("filled")).alias("null_cells"),
    )
