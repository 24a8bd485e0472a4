"""Data profiling for the raw tables and diagnostics for cleaning and normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import duplicates, graphs, profiles, sketches
from rollbook.operators.columns import LINE_ID, union_all
from rollbook.plans import diagnostics
from rollbook.plans.records import STUDENT_PAPER_KEY
from rollbook.queries.tables import (
    FLAT_INPUTS,
    DataFolder,
    Workspace,
    union_table_results,
)

COLLATED_COLUMNS = (
    ("reg_departments", "department_name"),
    ("employee_info", "employee_id"),
    ("employee_info", "employee_name"),
    ("student_counseling", "student_id"),
)

EXPECTED_UNIQUE_KEYS = {
    "employee_info": ("employee_id",),
    "student_counseling": ("student_id",),
    "student_performance": STUDENT_PAPER_KEY,
    "reg_students": ("student_id",),
    "reg_admissions": ("student_id", "department_id"),
    "reg_marks": STUDENT_PAPER_KEY,
}


def rule_set_disagreement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the marks kept by either the quarantine rules or the audit rules, but not both."""
    return diagnostics.rule_set_disagreement(
        *DataFolder(spark, data_folder).marks_and_students()
    )


def cleaning_funnel(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the row count at each stage from the raw marks to the fact table."""
    return diagnostics.cleaning_funnel(
        *DataFolder(spark, data_folder).marks_and_students()
    )


def orphan_causes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify orphaned marks by cause: incomplete student row, mistyped ID or unknown student."""
    return diagnostics.orphan_causes(
        *DataFolder(spark, data_folder).marks_and_students()
    )


def join_fanout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find students whose marks fan out when joined to duplicate counseling or department keys."""
    data = DataFolder(spark, data_folder)
    return diagnostics.join_fanout(*data.marks_and_students(), data["department_info"])


def duplicate_pair_conflicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify duplicate (student, paper) keys by whether their measures match or conflict."""
    performance_df = DataFolder(spark, data_folder)["student_performance"]
    return diagnostics.duplicate_pair_conflicts(performance_df)


def exception_rates_by_department(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the quarantine check failure rate for each department's marks."""
    performance_df, students_df = DataFolder(spark, data_folder).marks_and_students()
    return diagnostics.exception_rates_by_department(performance_df, students_df)


def normalisation_losses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows per paper whose paper name or semester would change during normalisation."""
    performance_df = DataFolder(spark, data_folder)["student_performance"]
    return profiles.find_first_value_conflicts(
        performance_df, "paper_id", ["paper_name", "semster_name"]
    )


def column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile nulls, blanks, padding and duplicates in every source column of the flat tables."""
    data = DataFolder(spark, data_folder)
    return union_table_results(
        {table: profiles.profile_columns(data[table]) for table in FLAT_INPUTS.values()}
    )


def collation_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find values that collide under a collation that ignores case, accents and trailing spaces."""
    data = DataFolder(spark, data_folder)
    return union_all(
        duplicates.collation_duplicates(data[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column in COLLATED_COLUMNS
    )


def duplicate_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find connected components of employee rows linked by a shared ID or email address."""
    employees_df = DataFolder(spark, data_folder)["employee_info"]
    return graphs.linked_clusters(employees_df, ["employee_id", "email"])


def key_uniqueness_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare row and approximate distinct key counts per large table to detect duplicate loads."""
    data = DataFolder(spark, data_folder)
    return union_table_results(
        {
            table: sketches.estimate_distinct_keys(data[table], key_columns)
            for table, key_columns in EXPECTED_UNIQUE_KEYS.items()
        }
    )


def frequent_keys_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find student and paper IDs that appear in roughly 1% or more of the marks rows."""
    performance_df = DataFolder(spark, data_folder)["student_performance"]
    return union_all(
        sketches.frequent_values(performance_df, column) for column in STUDENT_PAPER_KEY
    )


def orphan_screen_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store a membership filter of registry students and return definitely orphaned student IDs."""
    data = DataFolder(spark, data_folder)
    database = Workspace(spark, "screen").database
    key_filter = sketches.KeyFilter.of(data["reg_students"], "student_id")
    stored_filter = sketches.KeyFilter(
        database.replace("student_id_filter", key_filter.table)
    )
    by_student = data["reg_marks"].where("student_id IS NOT NULL").groupBy("student_id")
    ids_df = by_student.agg(
        F.count("*").alias("mark_rows"), F.min(LINE_ID).alias("first_line_id")
    )
    return stored_filter.surely_absent(ids_df, "student_id")
