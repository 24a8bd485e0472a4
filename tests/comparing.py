"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe as classic

from rollbook.operators.columns import create_literal_df
from rollbook.queries.tables import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_df_with_line_id(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or scalars, prepending a zero-based ``line_id``."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    indexed_rows = [(line_id, *row) for line_id, row in enumerate(tuples)]
    return create_literal_df(spark, indexed_rows, f"line_id bigint, {schema}")


def _sort_key(row) -> list:
    exact = [(value is None, value) for value in row if not isinstance(value, float)]
    rounded = [round(value, 6) for value in row if isinstance(value, float)]
    return [repr(exact), repr([value + 0.0 for value in rounded])]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``line_id``."""
    return [
        row[1]
        for row in sorted(df.select("line_id", column).collect(), key=lambda r: r[0])
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles to nine decimal places."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_folder) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on the folder's tables."""
    with connect_duckdb(data_folder) as connection:
        expected = connection.sql(sql)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or collected inside the block."""
    plans, df_class = [], classic.DataFrame

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        patch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
        yield plans


def assert_distributed(df_or_plan: DataFrame | str) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindow)", plan
    ), plan


def read_csv_rows(folder) -> list[list[str]]:
    """Read a CSV output directory, returning the header and then all records in part-file order."""
    header, records = None, []
    for part in sorted(Path(folder).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            part_header, *part_records = csv.reader(file)
        assert header in (None, part_header)
        header = part_header
        records += part_records
    return [header, *records]
