"""Load uploaded student files into typed tables, handling each office's date format.

Dates such as 3/4/2001 are ambiguous. Each office uses one order, so it is inferred per file: a file
is treated as day-first if more of its dates parse only as day-first than only as month-first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import LATEST_YEAR, parse_date, expand_two_digit_year
from rollbook.functions.text import strip
from rollbook.operators.duplicates import keep_first
from rollbook.operators.joins import lookup
from rollbook.plans.ingest import POSITION, read_records
from rollbook.sources.catalog import Database
from rollbook.sources.scratch import materialize

log = logging.getLogger(__name__)

DATE_COLUMNS = ("doa", "dob")
EARLIEST_YEAR = 1000

# Supported date patterns, grouped by day/month order. The "plain" patterns are unambiguous.
DATE_FORMATS = {
    "plain": (
        "yyyy-M-d",
        "yyyy/M/d",
        "yyyyMMdd",
        "d MMM yyyy",
        "d MMMM yyyy",
        "MMM d, yyyy",
        "MMMM d, yyyy",
        "yyyy",
    ),
    "month_first": ("M/d/yyyy", "M-d-yyyy", "M.d.yyyy"),
    "day_first": ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy"),
}


def _expand_short_year(text: Column) -> Column:
    has_short_year = text.rlike(r"\A[0-9]+/[0-9]+/[0-9]{2}\z")
    return F.when(has_short_year, expand_two_digit_year(text, LATEST_YEAR)).otherwise(
        text
    )


def _parse_valid_date(text: Column, patterns: Sequence[str]) -> Column:
    date = F.coalesce(*[parse_date(text, pattern) for pattern in patterns])
    return F.when(F.year(date) >= EARLIEST_YEAR, date)


def _with_date_candidates(records: DataFrame) -> DataFrame:
    """Add a parsed ``<column>_<format_group>`` per date column and group in ``DATE_FORMATS``."""
    records = records.withColumns({name: strip(F.col(name)) for name in DATE_COLUMNS})
    records = records.withColumns(
        {name: _expand_short_year(F.col(name)) for name in DATE_COLUMNS}
    )
    return records.withColumns(
        {
            f"{name}_{format_group}": _parse_valid_date(F.col(name), patterns)
            for name in DATE_COLUMNS
            for format_group, patterns in DATE_FORMATS.items()
        }
    )


def _infer_file_date_order(records: DataFrame) -> DataFrame:
    """Infer ``day_first`` per file and list entirely unparseable columns in ``lost_columns``."""

    def count_parsed_only_as(name: str, format_group: str, other_group: str) -> Column:
        return F.count_if(
            F.isnotnull(f"{name}_{format_group}") & F.isnull(f"{name}_{other_group}")
        )

    def flag_unparseable_column(name: str) -> Column:
        parsed_count = F.count(
            F.coalesce(*[f"{name}_{format_group}" for format_group in DATE_FORMATS])
        )
        return F.when((F.count(name) > 0) & (parsed_count == 0), name.upper())

    day_first_margin = sum(
        count_parsed_only_as(name, "day_first", "month_first")
        - count_parsed_only_as(name, "month_first", "day_first")
        for name in DATE_COLUMNS
    )
    return records.groupBy("file_id", "file_name").agg(
        (day_first_margin > 0).alias("day_first"),
        F.array_compact(F.array(*map(flag_unparseable_column, DATE_COLUMNS))).alias(
            "lost_columns"
        ),
    )


def _coalesce_date_candidates(name: str) -> Column:
    preferred_date = F.when(F.col("day_first"), F.col(f"{name}_day_first"))
    return F.coalesce(
        preferred_date, *[f"{name}_{format_group}" for format_group in DATE_FORMATS]
    ).alias(name)


def load_student_files(uploads: DataFrame, database: str) -> dict[str, DataFrame]:
    """Overwrite and return ``students`` (first record per student) and ``admissions`` (all records).

    Unparseable dates become null. Logs a warning for each file and date column that has values
    but none that can be parsed.
    """
    records = materialize(
        _with_date_candidates(read_records(uploads, "students", ["file_name"]))
    )
    file_date_orders = materialize(_infer_file_date_order(records))
    unparseable_columns = file_date_orders.select(
        F.explode("lost_columns"), "file_id", "file_name"
    )
    for row in unparseable_columns.toLocalIterator():
        log.warning("no value of %s in file %d (%s) could be read as a date", *row)

    parsed_df = lookup(
        records, file_date_orders.select("file_id", "day_first"), ["file_id"]
    )
    parsed_df = parsed_df.select(
        *POSITION, "student_id", *map(_coalesce_date_candidates, DATE_COLUMNS)
    )
    tables = {
        "students": keep_first(parsed_df, ["student_id"], F.struct(*POSITION)),
        "admissions": records.select(
            *POSITION,
            "student_id",
            F.col("department_admission").alias("department_id"),
        ),
    }
    return Database(uploads.sparkSession, database).replace_all(tables)
