"""Synthetic tables with few data quality issues, and helpers for counting shuffled rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe as classic

from rollbook.queries.tables import DataFolder

STUDENTS, MARKS = 400, 4000


def generate_realistic_tables() -> dict[str, list[tuple]]:
    """Generate tables with 1% duplicate (student, paper) keys and 1% unknown students."""

    def make_mark_row(index: int) -> tuple:
        student, paper = divmod(index - (index % 100 == 1), MARKS // STUDENTS)
        ts = datetime(2021 if student % 3 == 0 or index % 200 == 0 else 2020, 6, 1)
        return (
            index,
            f"S{student}",
            "Spring",
            f"P{paper}",
            "Light",
            index % 101,
            index % 7,
            ts,
        )

    def make_student_row(index: int) -> tuple:
        ts = datetime(2021 if index % 3 == 0 or index % 50 == 1 else 2020, 1, 1)
        return index, f"S{index}", "1/1/2020", "1/1/2000", "D1", f"D{min(index, 1)}", ts

    return {
        "department_info": [(0, "D1", "Optics", "1/1/1950")],
        "student_counseling": [
            make_student_row(i) for i in range(STUDENTS) if i % 100 != 7
        ],
        "student_performance": [make_mark_row(i) for i in range(MARKS)],
    }


def read_raw_marks(spark, data_folder: str) -> DataFrame:
    """Read the raw ``student_performance`` table from a data folder."""
    return DataFolder(spark, data_folder)["student_performance"]


def _find_shuffles(plan) -> Iterator:
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan
    if node_name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif node_name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
    for child in children:
        yield from _find_shuffles(child)


def count_shuffled_rows(df: DataFrame, column_name: str) -> int:
    """Execute the query and sum the rows written by all shuffles containing the given column."""
    df.collect()
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value()
        for shuffle in _find_shuffles(df._jdf.queryExecution().executedPlan())
        if column_name in map(str.lower, shuffle.schema().fieldNames())
    )


@contextmanager
def capture_shuffle_row_counts(column_name: str) -> Iterator[list[int]]:
    """Record ``count_shuffled_rows`` for every DataFrame written within the context."""
    counts = []
    original_write = classic.DataFrame.write.fget

    def patched_write(df: DataFrame):
        counts.append(count_shuffled_rows(df, column_name))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classic.DataFrame, "write", property(patched_write))
        yield counts
