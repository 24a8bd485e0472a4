"""The quarantine job: report invalid rows in full, clean the datasets and build the fact table.

Reports cover the raw rows. Cleaning applies separate rules, so not every reported row is
dropped. Steps that depend on a missing dataset or column are skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import checks
from rollbook.operators.checks import CHECK_NO, Check
from rollbook.operators.coercion import coerce_columns
from rollbook.operators.columns import (
    LINE_ID,
    Schema,
    available_columns,
    drop_incomplete_rows,
    has_columns,
    create_literal_df,
    rename_columns,
    union_with_source_label,
)
from rollbook.operators.conditions import drop_invalid_rows
from rollbook.operators.duplicates import deduplicate_by_key, keep_first
from rollbook.operators.joins import (
    join_many_to_many,
    left_join_suffixed,
    semi_join,
    suffix_conflicting_columns,
)
from rollbook.plans.records import (
    DATASETS,
    HIGHEST_MARK,
    LOWEST_MARK,
    MEASURES,
    STUDENT_PAPER_KEY,
    open_datasets,
    with_source_headers,
)
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Database
from rollbook.sources.csv_files import write_csv, write_sorted_csv
from rollbook.sources.folders import Folder
from rollbook.sources.inputs import Source
from rollbook.sources.jdbc import SqlDatabase

log = logging.getLogger(__name__)

CHECKED_DATASETS = ("departments", "students", "performance")
FACT_TABLE = "fact_performance"
FACT_CSV = "transformed"

# The source line IDs of a fact row, which together form its unique key and sort order.
FACT_LINES = (LINE_ID, "student_line_id", "department_line_id")


def measure_checks(*, strict: bool = False) -> list[Check]:
    """Build checks that marks are in [0, 100] and hours are non-negative. Fractions are valid."""
    return [
        checks.in_range("Marks", LOWEST_MARK, HIGHEST_MARK, strict=strict),
        checks.non_negative("Effort_Hours", strict=strict),
    ]


def pair_check() -> Check:
    """Build a uniqueness check on the (student, paper) key."""
    return checks.unique("Student_ID", "Paper_ID")


def student_check(students: DataFrame | None) -> Check:
    """Build a foreign key check from marks to the complete rows of the raw ``students``."""
    complete_students = None if students is None else clean_students(students)
    return checks.foreign_key("Student_ID", complete_students, "Student_ID")


def clean_departments(departments: DataFrame) -> DataFrame:
    """Deduplicate by ID and name, keeping the first row. An ID with two names keeps both rows."""
    keys = available_columns(departments, ["department_id", "department_name"])
    return (keep_first(departments, keys) if keys else departments).drop("recorded_at")


def clean_students(students: DataFrame) -> DataFrame:
    """Drop incomplete rows. Duplicate students and unknown departments are kept."""
    return drop_incomplete_rows(students).drop("recorded_at")


def filter_valid_marks(performance: DataFrame) -> DataFrame:
    """Return the rows that pass ``measure_checks``, with both measures cast to double."""
    valid_df = drop_invalid_rows(
        performance, [check.condition for check in measure_checks()]
    )
    return coerce_columns(valid_df, numbers=MEASURES).drop("recorded_at")


def get_first_valid_marks(performance: DataFrame) -> DataFrame:
    """Return the first valid row per student and paper, e.g. 70 for marks of 150, 70 and 80."""
    valid_df = filter_valid_marks(performance)
    return (
        deduplicate_by_key(valid_df, STUDENT_PAPER_KEY)
        if has_columns(valid_df, *STUDENT_PAPER_KEY)
        else valid_df
    )


def _both_have_student_id(performance: DataFrame, students: DataFrame | None) -> bool:
    return has_columns(performance, "student_id") and has_columns(
        students, "student_id"
    )


def clean_performance(performance: DataFrame, students: DataFrame | None) -> DataFrame:
    """Apply ``get_first_valid_marks`` and keep the marks of students with a complete row."""
    marks = get_first_valid_marks(performance)
    if not _both_have_student_id(performance, students):
        return marks
    return semi_join(
        marks, clean_students(students), ["student_id"], key_source=performance
    )


def join_with_students(
    marks: DataFrame, students: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Join each mark to every matching student row, identified by ``student_line_id``."""
    students = students.withColumnRenamed(LINE_ID, "student_line_id")
    students = suffix_conflicting_columns(students, marks, ["student_id"], "_student")
    return join_many_to_many(marks, students, ["student_id"], key_source=key_source)


@dataclass(frozen=True)
class Quarantine:
    """Validation and cleaning rules for the raw datasets, each of which is optional.

    ``department_key`` is the students' foreign key to departments. The standard source file has
    no ``Department_ID``; pass ``Department_Admission`` to validate and join on that column.
    With ``strict``, a non-numeric measure raises an error instead of failing a check.
    With ``single_match``, each mark joins only to the first matching student and department row,
    which prevents fan-out from duplicate keys.
    """

    departments: DataFrame | None = None
    students: DataFrame | None = None
    performance: DataFrame | None = None
    department_key: str = "Department_ID"
    strict: bool = False
    single_match: bool = False

    def _checked(self) -> dict[str, tuple[DataFrame, list[Check]]]:
        """Return each available dataset with its checks in report order."""
        department_unique_checks = [
            checks.unique("Department_ID"),
            checks.unique("Department_Name"),
        ]
        department_fk_check = checks.foreign_key(
            self.department_key, self.departments, "Department_ID"
        )
        performance_checks = [
            *measure_checks(strict=self.strict),
            pair_check(),
            student_check(self.students),
        ]
        checks_by_dataset = {
            "departments": (
                self.departments,
                [*department_unique_checks, checks.not_null()],
            ),
            "students": (self.students, [checks.not_null(), department_fk_check]),
            "performance": (self.performance, performance_checks),
        }
        return {
            dataset: entry
            for dataset, entry in checks_by_dataset.items()
            if entry[0] is not None
        }

    def report(self, dataset: str) -> DataFrame:
        """Build the exception report for one of the ``CHECKED_DATASETS``."""
        return checks.build_exception_report(*self._checked()[dataset])

    def status(self) -> DataFrame:
        """Return ``(dataset, check_name, status, offending_rows)`` for every check."""
        statuses = {
            name: checks.summarise_checks(*entry)
            for name, entry in self._checked().items()
        }
        if not statuses:
            schema = "dataset string, check_name string, status string, offending_rows bigint"
            return create_literal_df(SparkSession.active(), [], schema)
        return union_with_source_label(statuses, "dataset")

    def _joins_departments(self) -> bool:
        input_dfs = [self.performance]
        if _both_have_student_id(self.performance, self.students):
            input_dfs.append(self.students)
        has_join_key = any(has_columns(df, self.department_key) for df in input_dfs)
        return has_join_key and has_columns(self.departments, "department_id")

    def skipped(self) -> list[str]:
        """List the checks and joins skipped because a column or dataset is missing."""
        skipped_steps = [
            f"{dataset}: {check.reason}"
            for dataset, (df, dataset_checks) in self._checked().items()
            for check in dataset_checks
            if not check.condition.applies_to(df)
        ]
        if not _both_have_student_id(self.performance, self.students):
            skipped_steps.append("fact: join to students")
        if not self._joins_departments():
            skipped_steps.append("fact: join to departments")
        return skipped_steps

    def fact(self) -> DataFrame:
        """Join the cleaned marks to student details and, where available, department details."""
        fact = get_first_valid_marks(self.performance)
        if _both_have_student_id(self.performance, self.students):
            students = clean_students(self.students)
            if self.single_match:
                students = keep_first(students, ["student_id"])
            fact = join_with_students(fact, students, key_source=self.performance)
        if self._joins_departments():
            departments = clean_departments(self.departments)
            if self.single_match:
                departments = keep_first(departments, ["department_id"])
            column_mapping = {
                LINE_ID: "department_line_id",
                "department_id": self.department_key,
            }
            departments = rename_columns(departments, column_mapping)
            fact = left_join_suffixed(fact, departments, [self.department_key], "_dept")
        return fact


def fact_rows(performance: DataFrame, students: DataFrame) -> DataFrame:
    """Build the fact table from raw marks and students, without joining departments."""
    return Quarantine(students=students, performance=performance).fact()


def write_report(
    report: DataFrame, folder: str, *, single_file: bool = False
) -> DataFrame:
    """Write an exception report as CSV, sorted by check and line, and return it materialized."""

    def format_output(df: DataFrame) -> DataFrame:
        return with_source_headers(df.drop(CHECK_NO, LINE_ID))

    sort_columns = [CHECK_NO, LINE_ID]
    return write_sorted_csv(
        report, folder, sort_columns, format_output, single_file=single_file
    )[0]


def write_fact_csv(
    fact: DataFrame, output_folder: str, *, keep_order: bool = True
) -> None:
    """Write materialized fact rows, without their line IDs, to the ``transformed`` CSV output."""
    output_df = (
        fact.orderBy(*available_columns(fact, FACT_LINES)) if keep_order else fact
    )
    write_csv(
        with_source_headers(output_df.drop(*FACT_LINES)), f"{output_folder}/{FACT_CSV}"
    )


@dataclass(frozen=True)
class QuarantineRun:
    """Job result: the stored ``fact`` table (None without performance input) and its row count."""

    rules: Quarantine
    fact: DataFrame | None
    fact_rows: int
    skipped: list[str]


def _truncate_outputs(dataset: str, target: Database, output_folder: str) -> None:
    """Truncate the outputs that an earlier run wrote for a dataset that is now missing."""
    tables = [dataset]
    csv_headers = {f"{dataset}_exceptions": checks.REASON}
    if dataset == "performance":
        tables = [*tables, FACT_TABLE]
        csv_headers = csv_headers | {FACT_CSV: "Student_ID"}
    for table in tables:
        target.empty_if_present(table)
    for name, header in csv_headers.items():
        if (folder := Folder(target.spark, output_folder) / name).exists():
            write_csv(
                create_literal_df(target.spark, [], f"{header} string"), folder.path
            )


def run_quarantine(
    spark: SparkSession,
    sources: Mapping[str, Source | None],
    output_folder: str,
    database: str,
    *,
    schemas: Mapping[str, Schema] | None = None,
    keep_order: bool = True,
    single_file: bool = False,
    publish_to: SqlDatabase | None = None,
    **options,
) -> QuarantineRun:
    """Run the quarantine job on ``sources`` and their ``schemas``, both keyed by dataset.

    Writes a raw copy of each dataset and ``fact_performance`` to the database, and publishes the
    fact table to ``publish_to`` if set. Writes ``<dataset>_exceptions`` (one file each with
    ``single_file``) and the ``transformed`` fact rows (in input order with ``keep_order``) to the
    output folder. ``options`` are passed to ``Quarantine``.

    Every output is overwritten, or truncated if its input is missing, so an interrupted job can
    be rerun without leaving stale data.
    """
    tables = open_datasets(spark, sources, schemas=schemas, skip_missing=True)
    target = Database(spark, database)
    rules = Quarantine(*map(tables.get, CHECKED_DATASETS), **options)
    for skipped_step in rules.skipped():
        log.warning("skipping %s", skipped_step)
    missing_inputs = [
        f"{dataset}: input missing" for dataset in DATASETS if dataset not in tables
    ]
    skipped_steps = missing_inputs + rules.skipped()

    def write_dataset_report(dataset: str) -> None:
        folder = f"{output_folder}/{dataset}_exceptions"
        write_report(rules.report(dataset), folder, single_file=single_file)

    def write_fact() -> int:
        fact = target.replace(FACT_TABLE, rules.fact())
        write_fact_csv(fact, output_folder, keep_order=keep_order)
        return publish_to.replace(FACT_TABLE, fact) if publish_to else fact.count()

    steps = {"fact": write_fact} if "performance" in tables else {}
    if publish_to and not steps:
        publish_to.empty_if_present(FACT_TABLE)
    for dataset in DATASETS:
        if dataset not in tables:
            steps[f"empty {dataset}"] = partial(
                _truncate_outputs, dataset, target, output_folder
            )
            continue
        steps[f"raw {dataset}"] = partial(target.replace, dataset, tables[dataset])
        if dataset in CHECKED_DATASETS:
            steps[f"report {dataset}"] = partial(write_dataset_report, dataset)
    fact_count = run_concurrently(spark, steps).get("fact")
    if fact_count is None:
        return QuarantineRun(rules, None, 0, skipped_steps)
    log.info("wrote %d fact rows", fact_count)
    return QuarantineRun(rules, target.read(FACT_TABLE), fact_count, skipped_steps)
