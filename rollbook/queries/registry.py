"""Queries that validate, load and update the registry."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rollbook.operators.columns import LINE_ID, add_missing_columns, union_all
from rollbook.plans import key_changes, registry, sql_registry
from rollbook.plans.key_changes import KeyChange
from rollbook.queries.tables import (
    DataFolder,
    Workspace,
    union_table_results,
    get_sql_database,
    with_input_names,
)
from rollbook.session import run_concurrently

# Maps each entity in the university catalogue to its parent table.
CATALOGUE = {"department": "departments", "paper": "performances"}


def _run_key_changes(
    spark: SparkSession, data_folder: str, job: Callable[..., KeyChange], *parents: str
) -> dict[str, KeyChange]:
    """Run a key-change job for each parent table concurrently, writing to one new database."""
    data = DataFolder(spark, data_folder)
    target = Workspace(spark, "registry").database
    run_job = partial(job, data.registry(), data["key_changes"], target=target)
    return run_concurrently(
        spark, {parent: partial(run_job, parent) for parent in parents}
    )


def delete_students_cascade(spark: SparkSession, data_folder: str) -> DataFrame:
    """Delete the requested students, cascade to admissions and marks, and return remaining rows."""
    change = _run_key_changes(spark, data_folder, key_changes.run_deletes, "students")[
        "students"
    ]
    remaining = {
        name: df.select(LINE_ID, "student_id") for name, df in change.tables.items()
    }
    return with_input_names(union_table_results(remaining))


def delete_restricted(spark: SparkSession, data_folder: str) -> DataFrame:
    """Delete the requested departments and papers if unreferenced, and return each outcome."""
    changes = _run_key_changes(
        spark, data_folder, key_changes.run_deletes, *CATALOGUE.values()
    )
    return union_all(
        changes[parent]
        .decisions.withColumnRenamed(f"{entity}_id", "entity_id")
        .select(F.lit(entity).alias("entity"), "*")
        for entity, parent in CATALOGUE.items()
    )


def update_student_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Update student IDs, cascade to admissions and marks, and return every row's resulting ID."""
    change = _run_key_changes(
        spark, data_folder, key_changes.run_renumbering, "students"
    )["students"]
    output_columns = LINE_ID, "student_id", F.isnotnull("old_id").alias("changed")
    updated = {name: df.select(*output_columns) for name, df in change.tables.items()}
    return with_input_names(union_table_results(updated))


def update_catalog_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Update department and paper IDs, cascade to child tables, and return the changed rows."""
    changes = _run_key_changes(
        spark, data_folder, key_changes.run_renumbering, *CATALOGUE.values()
    )
    updated = {
        name: df.select(LINE_ID, "old_id", F.col(f"{entity}_id").alias("new_id"))
        for entity, parent in CATALOGUE.items()
        for name, df in changes[parent].tables.items()
    }
    return with_input_names(union_table_results(updated).where("old_id IS NOT NULL"))


def resolve_key_chains(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve each chain of student ID changes to its final ID, flagging cycles."""
    return key_changes.resolve_chains(
        DataFolder(spark, data_folder)["key_changes"], "students"
    )


def assign_integer_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the flat marks dataset with dense integer surrogate keys for students and papers."""
    performance, students = DataFolder(spark, data_folder).marks_and_students()
    return key_changes.assign_integer_keys(
        performance, students, Workspace(spark, "keys").database
    )
