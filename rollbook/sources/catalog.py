"""Manage Parquet tables and views in a Spark catalog database."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.cells import nan_as_null, quote_identifier
from rollbook.operators.columns import (
    LINE_ID,
    add_missing_columns,
    create_literal_df,
    require_fields,
    trim_headers,
)
from rollbook.session import is_one_process, run_concurrently
from rollbook.sources.folders import Folder


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def require_shared_warehouse(spark: SparkSession, location: str | None = None) -> None:
    """On a cluster, raise if ``location`` (default: the warehouse) is in a local warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    in_warehouse = (location or warehouse).startswith(warehouse)
    if (
        in_warehouse
        and urlparse(warehouse).scheme == "file"
        and not is_one_process(spark)
    ):
        raise ValueError(
            "set spark.sql.warehouse.dir to a folder that all executors share"
        )


class Database:
    """A catalog database, created at ``location`` (default: the warehouse) if it does not exist.

    Tables are external, with explicit paths. This lets the next run overwrite orphaned files
    from an interrupted run, whereas creating a managed table over them would fail.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        if spark.catalog.databaseExists(name):
            require_shared_warehouse(spark, spark.catalog.getDatabase(name).locationUri)
        elif not location:
            require_shared_warehouse(spark)
        location_clause = f" LOCATION {_string_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
        )
        self.folder = Folder(spark, spark.catalog.getDatabase(name).locationUri)

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def _folder_of(self, table: str) -> Folder:
        return self.folder / table.lower()

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def feeds(self, rows: DataFrame, tables: Iterable[str]) -> bool:
        """Return whether any input file of ``rows`` belongs to one of ``tables``."""
        prefixes = tuple(
            f"{urlparse(self._folder_of(table).path).path}/" for table in tables
        )
        return any(
            unquote(urlparse(file).path).startswith(prefixes)
            for file in rows.inputFiles()
        )

    def attach(
        self, table: str, path: str | None = None, schema: StructType | None = None
    ) -> None:
        """Register the Parquet files at ``path`` (default: the table's folder) as a table."""
        path = path or self._folder_of(table).path
        self.spark.catalog.createTable(self.qualified(table), path, "parquet", schema)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``rows`` and return the saved table."""
        writer = rows.write.format("parquet").mode("overwrite")
        writer.option("path", self._folder_of(table).path).saveAsTable(
            self.qualified(table)
        )
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently using ``replace``."""
        steps = {
            table: partial(self.replace, table, df) for table, df in tables.items()
        }
        return run_concurrently(self.spark, steps)

    def drop(self, table: str) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def create_if_absent(
        self, table: str, schema: StructType, partition_col: str | None = None
    ) -> None:
        """Create the table if it does not exist, including any data already in its folder."""
        if self.has(table):
            return
        folder = self._folder_of(table)
        folder.create()
        columns_ddl = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) USING parquet "
            f"{partition_clause} LOCATION {_string_literal(folder.path)}"
        )
        if partition_col:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def create_empty(self, table: str, schema: StructType) -> None:
        """Create an empty table with ``schema``, replacing any existing table or data."""
        if self.has(table) or self._folder_of(table).exists():
            self.replace(table, create_literal_df(self.spark, [], schema))
        else:
            self.create_if_absent(table, schema)

    def empty_if_present(self, table: str) -> None:
        """Truncate the table if it exists, either in the catalog or as orphaned files."""
        if self.has(table):
            self.create_empty(table, self.read(table).schema)
        elif self._folder_of(table).exists():
            self.create_empty(table, StructType().add(LINE_ID, "long"))

    def _conform(self, table: str, rows: DataFrame) -> DataFrame:
        """Cast to the table schema by name. Extra columns are dropped; missing ones are null."""
        target_schema = self.read(table).schema
        padded_df = add_missing_columns(
            trim_headers(rows), {name: "string" for name in target_schema.names}
        )
        field_pairs = zip(
            require_fields(padded_df, *target_schema.names), target_schema
        )
        return padded_df.select(
            *[nan_as_null(src).cast(dst.dataType) for src, dst in field_pairs]
        ).toDF(*target_schema.names)

    def append(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` to an existing table by column name and return the number written."""
        observation = Observation()
        observed_df = self._conform(table, rows).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.insertInto(self.qualified(table))
        return observation.get["rows"]

    def partitions(self, table: str) -> list[int]:
        """Return the sorted partition values of a table with one integer partition column."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return sorted(int(row.partition.rpartition("=")[2]) for row in partition_rows)

    def append_new_partitions(
        self, table: str, rows: DataFrame, partition_col: str
    ) -> int:
        """Append ``rows``, skipping existing partitions, and return the number of rows written.

        New partitions are staged in a single scan, then renamed into place in ascending order.
        Nothing is overwritten, and each partition commits atomically if renames are atomic.
        The write is idempotent: a retry, even after an interruption, adds only missing partitions.
        """
        name = self.qualified(table)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        table_folder = Folder(self.spark, unquote(metadata["location"]))
        table_folder.create()
        # An interrupted run may have moved a partition into place without registering it.
        self.spark.catalog.recoverPartitions(name)
        new_df = self._conform(table, rows).where(
            ~F.col(partition_col).isin(self.partitions(table))
        )
        staging = table_folder / f"_staging_{uuid.uuid4().hex}"
        observation = Observation()
        try:
            writer = new_df.observe(observation, F.count("*").alias("rows")).write
            writer.save(staging.path, metadata["provider"], partitionBy=partition_col)
            new_partitions = staging.children("*=*")
            for partition in sorted(
                new_partitions, key=lambda p: int(p.rpartition("=")[2])
            ):
                (staging / partition).move_to(table_folder / partition)
        finally:
            staging.remove()
        self.spark.catalog.recoverPartitions(name)
        return observation.get["rows"]

    def define_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)
