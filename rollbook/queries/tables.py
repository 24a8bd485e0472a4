"""Input table readers and output workspaces for queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import union_with_source_label
from rollbook.plans.records import COUNSELING_SCHEMA, PERFORMANCE_SCHEMA
from rollbook.sources.catalog import Database
from rollbook.sources.inputs import mark_line_id_trusted
from rollbook.sources.jdbc import SqlDatabase
from rollbook.sources.scratch import create_scratch_folder
from rollbook.sources.uploads import UPLOADS_SCHEMA
from rollbook.streaming.runner import read_stream

log = logging.getLogger(__name__)

# Spark config key for the JDBC URL used by queries that need a SQL database.
JDBC_URL_CONFIG_KEY = "spark.rollbook.jdbc.url"

# Each table is stored as a file or folder named "<name>.parquet". Its first column is unique and
# non-null; any other column may contain null, duplicate or malformed values.
SCHEMAS = {
    "department_info": "line_id bigint, department_id string, department_name string, doe string",
    "employee_info": (
        "line_id bigint, employee_id string, employee_name string, email string, "
        "department_id string"
    ),
    "student_counseling": COUNSELING_SCHEMA,
    "student_performance": PERFORMANCE_SCHEMA,
    "reg_departments": "line_id bigint, department_id bigint, department_name string, doe string",
    "reg_students": "line_id bigint, student_id bigint, dob string, doa string",
    "reg_papers": "line_id bigint, paper_id bigint, paper_name string, semester_name string",
    "reg_employees": (
        "line_id bigint, employee_id bigint, department_id bigint, dob string, doj string"
    ),
    "reg_admissions": "line_id bigint, student_id bigint, department_id bigint, choice string",
    "reg_marks": "line_id bigint, student_id bigint, paper_id bigint, mark string, hours string",
    "key_changes": (
        "change_id bigint, kind string, student_id bigint, new_student_id bigint, "
        "department_id bigint, new_department_id bigint, paper_id bigint, new_paper_id bigint"
    ),
    "csv_uploads": UPLOADS_SCHEMA,
}

# Input table names for each flat dataset and each registry table.
FLAT_INPUTS = {
    "departments": "department_info",
    "employees": "employee_info",
    "students": "student_counseling",
    "performance": "student_performance",
}
REGISTRY_INPUTS = {
    "departments": "reg_departments",
    "students": "reg_students",
    "performances": "reg_papers",
    "employees": "reg_employees",
    "admissions": "reg_admissions",
    "student_performances": "reg_marks",
}


class DataFolder:
    """Reader for the Parquet tables in a folder, e.g. ``data["student_performance"]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.path}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path_of(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return read_stream(self.spark, self.path_of(table), SCHEMAS[table])

    def flat(self) -> dict[str, DataFrame]:
        """Read the four flat datasets, keyed by dataset name."""
        return {
            dataset: mark_line_id_trusted(self[table])
            for dataset, table in FLAT_INPUTS.items()
        }

    def registry(self) -> dict[str, DataFrame]:
        """Read the six registry inputs, keyed by registry table name."""
        return {
            name: mark_line_id_trusted(self[table])
            for name, table in REGISTRY_INPUTS.items()
        }

    def marks_and_students(self) -> tuple[DataFrame, DataFrame]:
        """Read the raw performance and counseling tables."""
        return self["student_performance"], self["student_counseling"]


class Workspace:
    """A new scratch folder on shared cluster storage, containing a database of the same name."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = create_scratch_folder(spark, purpose)
        database_name = self.folder.path.rpartition("/")[2]
        self.database = Database(spark, database_name, (self.folder / "tables").path)
        self.output = (self.folder / "output").path
        log.info("writing to %s and database %s", self.folder.path, database_name)


def get_sql_database(spark: SparkSession, url: str | None = None) -> SqlDatabase:
    """Return the SQL database at ``url``, defaulting to the URL set in ``JDBC_URL_CONFIG_KEY``.

    If neither is set, create an embedded in-memory Derby database, which only works in a
    single-process session.
    """
    url = url or spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    return SqlDatabase(spark, url) if url else SqlDatabase.embedded(spark)


def union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_with_source_label(results, "table_name")


def with_input_names(df: DataFrame) -> DataFrame:
    """Replace registry table names in ``table_name`` with their input table names."""
    return df.replace(REGISTRY_INPUTS, subset=["table_name"])
