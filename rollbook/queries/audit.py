"""Queries that run the audit job and build exception ledgers indexed by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import audits
from rollbook.plans import audit
from rollbook.plans.normalise import departments_table
from rollbook.plans.records import with_source_headers, with_internal_names
from rollbook.queries.tables import (
    FLAT_INPUTS,
    DataFolder,
    Workspace,
    union_table_results,
)

AUDITED_INPUTS = dict(zip(audit.AUDITED, FLAT_INPUTS.values()))


def _publish_ledger(
    dataset: str, df: DataFrame, rules: Sequence[audits.Rule]
) -> DataFrame:
    """Write a table's exception ledger as CSV and return its entries."""
    output_path = f"{Workspace(df.sparkSession, 'audit').output}/{dataset}_exceptions"
    ledger_df, _ = audit.write_ledger(
        audits.ledger(with_source_headers(df), rules), output_path
    )
    return ledger_df


def audit_etl(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the full audit on the raw flat tables and return the stored cleaned marks."""
    workspace = Workspace(spark, "audit")
    data = DataFolder(spark, data_folder)
    for dataset, table in AUDITED_INPUTS.items():
        workspace.database.attach(dataset, data.path_of(table), data[table].schema)
    result = audit.run_audit(
        spark, workspace.database.name, workspace.output, sound_line_ids=True
    )
    return with_internal_names(result.cleaned)


def exception_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the audit exceptions in each flat table without writing any ledgers."""
    data = DataFolder(spark, data_folder)
    tables = {dataset: data[table] for dataset, table in AUDITED_INPUTS.items()}
    return audits.exception_summary(audit.with_rules(tables))


def audit_performance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ledger of missing values, out-of-range marks, invalid hours and duplicate keys."""
    performance_df = DataFolder(spark, data_folder)["student_performance"]
    return _publish_ledger(audit.PERFORMANCE, performance_df, audit.performance_rules())


def audit_counseling(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ledger of admissions with a missing or unknown department."""
    data = DataFolder(spark, data_folder)
    rules = audit.counseling_rules(data["department_info"])
    return _publish_ledger(audit.COUNSELING, data["student_counseling"], rules)


def audit_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the department exception ledger, validating the founding date as a year."""
    departments_df = departments_table(
        DataFolder(spark, data_folder)["department_info"]
    )
    with_year_df = departments_df.withColumn("doe", F.year("doe"))
    return _publish_ledger(audit.DEPARTMENTS, with_year_df, audit.department_rules())


def audit_missing_cells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a ledger entry for each missing value in the three large flat tables."""
    data = DataFolder(spark, data_folder)
    tables = ("employee_info", "student_counseling", "student_performance")
    ledgers = {
        table: audits.ledger(data[table], [audits.missing_cells()]) for table in tables
    }
    return union_table_results(ledgers).select("table_name", *audits.LEDGER_COLUMNS)


def audit_text_measures(spark: SparkSession, data_folder: str) -> DataFrame:
    """Audit string-typed marks and hours, distinguishing type errors from range violations."""
    marks_df = DataFolder(spark, data_folder)["reg_marks"]
    renamed_df = marks_df.withColumnsRenamed({"mark": "marks", "hours": "effort_hours"})
    return audits.ledger(renamed_df, audit.measure_rules()).select(
        *audits.LEDGER_COLUMNS
    )
