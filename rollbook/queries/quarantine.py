"""Queries for data quality checks, exception reports, cleaning and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import checks, duplicates, joins
from rollbook.operators.checks import CHECK_NO, REASON
from rollbook.operators.columns import LINE_ID, union_all
from rollbook.operators.ordering import with_row_index
from rollbook.plans import quarantine
from rollbook.plans.quarantine import Quarantine, run_quarantine, write_report
from rollbook.queries.tables import DataFolder, Workspace

# Rules for check_range_bounds: (column, lower bound, upper bound, which bounds are inclusive).
RANGE_RULES = {
    "both": ("Marks", 0, 100, "both"),
    "left": ("Marks", 0, 100, "left"),
    "right": ("Marks", 0, 100, "right"),
    "neither": ("Marks", 0, 100, "neither"),
    "upper_only": ("Marks", None, 100, "both"),
    "lower_only": ("Effort_Hours", 0, None, "both"),
    "unbounded": ("Marks", None, None, "both"),
}

UNIQUE_COLUMNS = (
    ("department_info", "department_id"),
    ("department_info", "department_name"),
    ("employee_info", "employee_id"),
    ("employee_info", "email"),
    ("student_counseling", "student_id"),
)


def _with_plain_reason(report: DataFrame) -> DataFrame:
    return report.drop(CHECK_NO).withColumnRenamed(REASON, "reason")


def _publish_report(report: DataFrame, workspace: Workspace, dataset: str) -> DataFrame:
    return write_report(report, f"{workspace.output}/{dataset}_exceptions")


def quarantine_etl(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the full quarantine job and return the saved fact table."""
    workspace = Workspace(spark, "quarantine")
    sources = DataFolder(spark, data_folder).flat()
    return run_quarantine(
        spark, sources, workspace.output, workspace.database.name
    ).fact


def fact_with_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the quarantine job and return the fact table joined on ``Department_Admission``."""
    workspace = Workspace(spark, "quarantine")
    sources = DataFolder(spark, data_folder).flat()
    return run_quarantine(
        spark,
        sources,
        workspace.output,
        workspace.database.name,
        department_key="Department_Admission",
    ).fact


def fact_single_match(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one fact row per cleaned mark, even with duplicate students or departments."""
    data = DataFolder(spark, data_folder)
    tables = (
        data["department_info"],
        data["student_counseling"],
        data["student_performance"],
    )
    return Quarantine(
        *tables, department_key="Department_Admission", single_match=True
    ).fact()


def quarantine_performance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report rows with out-of-range marks, invalid hours, a duplicate key or an unknown student."""
    performance, students = DataFolder(spark, data_folder).marks_and_students()
    report = Quarantine(students=students, performance=performance).report(
        "performance"
    )
    return _with_plain_reason(
        _publish_report(report, Workspace(spark, "quarantine"), "performance")
    )


def quarantine_students(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report counseling rows with nulls or an unknown department, and save rows without nulls."""
    workspace = Workspace(spark, "quarantine")
    data = DataFolder(spark, data_folder)
    students = data["student_counseling"]
    workspace.database.replace("students_clean", quarantine.clean_students(students))
    plan = Quarantine(
        data["department_info"], students, department_key="Department_Admission"
    )
    return _with_plain_reason(
        _publish_report(plan.report("students"), workspace, "students")
    )


def quarantine_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report duplicate and incomplete departments; ``kept`` flags rows retained after cleaning."""
    workspace = Workspace(spark, "quarantine")
    departments = DataFolder(spark, data_folder)["department_info"]
    cleaned = workspace.database.replace(
        "departments_clean", quarantine.clean_departments(departments)
    )
    report = _publish_report(
        Quarantine(departments).report("departments"), workspace, "departments"
    )
    retained_ids = cleaned.select(LINE_ID, F.lit(True).alias("kept"))
    return (
        _with_plain_reason(report)
        .join(retained_ids, LINE_ID, "left")
        .fillna({"kept": False})
    )


def quarantine_employees(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run custom checks on employees and return the exceptions, numbered in report order."""
    data = DataFolder(spark, data_folder)
    custom_checks = [
        checks.unique("Employee_ID"),
        checks.unique("Email"),
        checks.not_null("Employee_ID", "Department_ID"),
        checks.foreign_key("Department_ID", data["department_info"], "Department_ID"),
    ]
    report = checks.build_exception_report(data["employee_info"], custom_checks)
    report = _publish_report(report, Workspace(spark, "quarantine"), "employees")
    indexed_report = with_row_index(report, "report_position", sections=[CHECK_NO])
    return _with_plain_reason(indexed_report.select("report_position", *report.columns))


def clean_performance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Save and return the first valid mark for each known student and paper."""
    cleaned = quarantine.clean_performance(
        *DataFolder(spark, data_folder).marks_and_students()
    )
    return Workspace(spark, "quarantine").database.replace("performance_clean", cleaned)


def clean_students(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the counseling rows that contain no nulls."""
    return quarantine.clean_students(
        DataFolder(spark, data_folder)["student_counseling"]
    )


def check_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one status row for each check in the quarantine job."""
    sources = DataFolder(spark, data_folder).flat()
    return Quarantine(
        sources["departments"], sources["students"], sources["performance"]
    ).status()


def check_unique_students(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all counseling rows with a duplicate student ID, with the row count for that ID."""
    students = DataFolder(spark, data_folder)["student_counseling"].drop("recorded_at")
    duplicate_rows = duplicates.find_duplicate_rows(students, ["student_id"])
    return duplicate_rows.withColumn(
        "reason", F.lit(checks.unique("Student_ID").reason)
    )


def _get_failing_marks(data: DataFolder, check: checks.Check) -> DataFrame:
    marks = data["student_performance"].drop("recorded_at")
    return _with_plain_reason(checks.get_failing_rows(marks, [check]))


def check_nulls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return performance rows with a null or NaN. The default job omits this check for marks."""
    return _get_failing_marks(DataFolder(spark, data_folder), checks.not_null())


def check_nonneg(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return performance rows with negative or missing effort hours."""
    return _get_failing_marks(
        DataFolder(spark, data_folder), checks.non_negative("Effort_Hours")
    )


def check_unique_composite(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all performance rows with a duplicate (student, paper) key."""
    return _get_failing_marks(DataFolder(spark, data_folder), quarantine.pair_check())


def check_foreign_key(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return performance rows whose student is missing from the raw, uncleaned counseling table."""
    data = DataFolder(spark, data_folder)
    student_fk_check = checks.foreign_key(
        "Student_ID", data["student_counseling"], "Student_ID"
    )
    return _get_failing_marks(data, student_fk_check)


def check_range_bounds(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the performance rows that fail each rule in ``RANGE_RULES``, using a single scan."""
    performance = DataFolder(spark, data_folder)["student_performance"]
    failures = checks.get_failing_rows(
        performance, [checks.in_range(*r) for r in RANGE_RULES.values()]
    )
    checked_values = F.array(*[column for column, *_ in RANGE_RULES.values()])
    return failures.select(
        LINE_ID,
        F.get(F.lit(list(RANGE_RULES)), CHECK_NO).alias("rule_name"),
        F.get(checked_values, CHECK_NO).alias("checked_value"),
        F.col(REASON).alias("reason"),
    )


def duplicate_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the duplicate values for each column in ``UNIQUE_COLUMNS``."""
    data = DataFolder(spark, data_folder)
    return union_all(
        duplicates.find_duplicate_values(data[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column in UNIQUE_COLUMNS
    )


def distinct_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate identical performance rows, counting their occurrences in ``copies``."""
    return duplicates.distinct_rows(
        DataFolder(spark, data_folder)["student_performance"]
    )


def left_join_suffixed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Left join employees to departments with the same join semantics as the fact table."""
    data = DataFolder(spark, data_folder)
    return joins.left_join_suffixed(
        data["employee_info"], data["department_info"], ["department_id"], "_dept"
    )
