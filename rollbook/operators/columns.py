"""Resolve, select and rename columns. Name matching is case-insensitive, as in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.functions.cells import any_missing, nan_as_null, is_floating, is_numeric

# Row identifier: a unique bigint that increases monotonically in input order and may have gaps.
LINE_ID = "line_id"

# Ingestion metadata recording where and when a row arrived. Validation rules ignore these columns.
METADATA_COLUMNS = (LINE_ID, "recorded_at")

# A StructType or the equivalent Spark DDL string.
Schema = StructType | str


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def find_field(table: DataFrame, col_name: str) -> StructField | None:
    """Return the field named ``col_name``, or None if it does not exist."""
    return next(
        (field for field in table.schema if field.name.lower() == col_name.lower()),
        None,
    )


def has_columns(table: DataFrame | None, *col_names: str) -> bool:
    """Return whether ``table`` is not None and contains all the given columns."""
    return table is not None and all(find_field(table, name) for name in col_names)


def require_fields(table: DataFrame, *col_names: str) -> list[StructField]:
    """Return the named fields, raising ``MissingColumnError`` if any are missing."""
    missing_cols = [name for name in col_names if not find_field(table, name)]
    if missing_cols:
        raise MissingColumnError(
            f"no column {', '.join(missing_cols)} among {table.columns}"
        )
    return [find_field(table, name) for name in col_names]


def source_fields(table: DataFrame) -> list[StructField]:
    """Return the data fields, excluding ``METADATA_COLUMNS``."""
    return [
        field for field in table.schema if field.name.lower() not in METADATA_COLUMNS
    ]


def source_columns(table: DataFrame) -> list[str]:
    """Return the names of the ``source_fields``."""
    return [field.name for field in source_fields(table)]


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric source columns."""
    return [field.name for field in source_fields(table) if is_numeric(field)]


def available_columns(table: DataFrame, col_names: Iterable[str]) -> list[str]:
    """Return the names in ``col_names`` that exist in the table."""
    return [name for name in col_names if find_field(table, name)]


def trim_headers(table: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return table.toDF(*[name.strip() for name in table.columns])


def rename_columns(table: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step so that names can be swapped. Missing columns are ignored."""
    lowercase_mapping = {old.lower(): new for old, new in new_names.items()}
    return table.toDF(
        *[lowercase_mapping.get(name.lower(), name) for name in table.columns]
    )


def project(table: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``{alias: source column}`` in order, with NaN as null. Raise on missing columns."""
    fields = require_fields(table, *mapping.values())
    return table.select(
        *[nan_as_null(field).alias(name) for name, field in zip(mapping, fields)]
    )


def add_missing_columns(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed, all-null column for each ``{name: type}`` entry missing from the table."""
    missing_cols = [name for name in types if not find_field(table, name)]
    return table.withColumns(
        {name: F.lit(None).cast(types[name]) for name in missing_cols}
    )


def nans_to_nulls(table: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_fields = [field for field in table.schema if is_floating(field)]
    return table.withColumns({field.name: nan_as_null(field) for field in float_fields})


def drop_incomplete_rows(table: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any source column."""
    return table.where(~any_missing(*source_fields(table)))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name, keeping duplicates."""
    tables = list(tables)
    if len(tables) > 8:
        # Spark re-analyses the whole plan for each union, so a long chain takes quadratic time.
        midpoint = len(tables) // 2
        tables = [union_all(tables[:midpoint]), union_all(tables[midpoint:])]
    return reduce(DataFrame.unionByName, tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the tables, prepending ``label_col`` with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, without starting a Python worker."""
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
