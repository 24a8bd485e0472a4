"""Reusable data quality checks, row-level exception reports and per-check status summaries.

A check is skipped if its columns or parent table are missing; ``summarise_checks`` reports this.
Failure reasons use column names exactly as they were passed to the check.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rollbook.functions.cells import (
    any_missing,
    as_number,
    column,
    is_numeric,
    quote_identifier,
)
from rollbook.operators.columns import (
    LINE_ID,
    create_literal_df,
    nans_to_nulls,
    source_columns,
    union_all,
)
from rollbook.operators.conditions import (
    RowCondition,
    Condition,
    MissingParent,
    DuplicateKey,
    any_of,
    explode_flags,
    flag_rows,
)
from rollbook.operators.duplicates import distinct_rows

log = logging.getLogger(__name__)

# Columns added to reports, prefixed to avoid collisions with input columns.
REASON = "__reason"
CHECK_NO = "__check_no"

CLOSED_OPTIONS = ("both", "left", "right", "neither")


@dataclass(frozen=True)
class Check:
    """A failure condition and the reason reported for rows that match it."""

    reason: str
    condition: Condition


def unique(*columns: str) -> Check:
    """Build a check that fails all rows sharing a key, including the first. Nulls compare equal."""
    return Check(
        f"Duplicate {columns[0] if len(columns) == 1 else columns}",
        DuplicateKey(columns),
    )


def not_null(*columns: str) -> Check:
    """Build a check for null or NaN in any of ``columns`` (default: all source columns)."""
    return Check("Null values present", RowCondition(columns, any_missing))


def in_range(
    col_name: str,
    low: float | None = None,
    high: float | None = None,
    closed: str = "both",
    *,
    strict: bool = False,
) -> Check:
    """Build a check that fails out-of-range values; ``closed`` sets which bounds are inclusive.

    If either bound is set, nulls, NaNs and unparseable strings also fail. With ``strict``,
    unparseable strings raise an error instead.
    """
    if closed not in CLOSED_OPTIONS:
        raise ValueError(f"closed must be one of {CLOSED_OPTIONS}, not {closed!r}")

    def is_out_of_range(field: StructField) -> Column:
        # Compare numeric columns without a cast to allow predicate pushdown to the Parquet scan.
        value = (
            column(field.name) if is_numeric(field) else as_number(field, strict=strict)
        )
        violations = []
        if low is not None:
            violations.append(
                value < low if closed in ("both", "left") else value <= low
            )
        if high is not None:
            violations.append(
                value > high if closed in ("both", "right") else value >= high
            )
        if not violations:
            return F.lit(False)
        if is_numeric(field):
            return any_of([any_missing(field), *violations])
        return F.coalesce(any_of(violations), F.lit(True))

    return Check(
        f"{col_name} outside range", RowCondition((col_name,), is_out_of_range)
    )


def non_negative(col_name: str, *, strict: bool = False) -> Check:
    """Build a check that fails negative or missing values."""
    return Check(
        f"{col_name} negative or null",
        in_range(col_name, low=0, strict=strict).condition,
    )


def foreign_key(col_name: str, parent: DataFrame | None, parent_column: str) -> Check:
    """Build a check that fails null or orphaned foreign keys; an empty parent fails every row."""
    condition = MissingParent((col_name,), parent, parent_column)
    return Check(f"FK {col_name}->{parent_column} missing", condition)


def get_applicable_checks(table: DataFrame, checks: Sequence[Check]) -> list[Check]:
    """Return the checks that can run on the table, and log the rest as skipped."""
    for check in checks:
        if not check.condition.applies_to(table):
            log.debug(
                "skipping check %r: a column or table that it needs is absent",
                check.reason,
            )
    return [check for check in checks if check.condition.applies_to(table)]


class CheckedRows:
    """Row-level check results. Cache ``flagged`` when reading both failing and passing rows."""

    def __init__(self, table: DataFrame, checks: Sequence[Check]):
        self._columns = list(map(quote_identifier, table.columns))
        self._checks = get_applicable_checks(table, checks)
        self.flagged, self._flags = flag_rows(
            table, [check.condition for check in self._checks]
        )

    def failing(self) -> DataFrame:
        """See ``get_failing_rows``."""
        if not self._checks:
            return self.flagged.limit(0).withColumns(
                {CHECK_NO: F.lit(0), REASON: F.lit("")}
            )
        check_indices = [F.lit(index) for index in range(len(self._checks))]
        failed_df = explode_flags(self.flagged, self._flags, check_indices, CHECK_NO)
        reason = F.get(F.lit([check.reason for check in self._checks]), CHECK_NO).alias(
            REASON
        )
        return nans_to_nulls(failed_df.select(*self._columns, CHECK_NO, reason))

    def passing(self) -> DataFrame:
        """See ``get_passing_rows``."""
        return self.flagged.where(~any_of(self._flags)).select(*self._columns)


def get_failing_rows(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each input row once per failed check, with ``CHECK_NO`` and ``REASON`` added.

    ``CHECK_NO`` is the check's index among the applicable checks. NaN is returned as null.
    """
    return CheckedRows(table, checks).failing()


def get_passing_rows(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that pass all applicable checks."""
    return CheckedRows(table, checks).passing()


def build_exception_report(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Deduplicate the result of ``get_failing_rows``, keeping the lowest ``line_id``.

    Output columns: ``line_id``, the source columns, ``CHECK_NO`` and ``REASON``.
    """
    report = distinct_rows(get_failing_rows(table, checks), count_as="__copies")
    return report.select(
        LINE_ID, *map(quote_identifier, source_columns(table)), CHECK_NO, REASON
    )


def count_failures(
    table: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return failure counts as ``(*by, check_name, offending_rows)``. All checks must apply.

    Each ``by`` group is checked independently and may have no row for a check that it passes.
    Key violations are aggregated without joining back to the input rows.
    """
    count_dfs = []
    row_check_aggs = [
        F.struct(
            F.lit(check.reason).alias("check_name"),
            F.count_if(check.condition.holds(table)).alias("offending_rows"),
        )
        for check in checks
        if isinstance(check.condition, RowCondition)
    ]
    if row_check_aggs:
        aggregated_df = table.groupBy(*by).agg(F.array(*row_check_aggs).alias("counts"))
        count_dfs.append(aggregated_df.select(*by, F.inline("counts")))
    for check in checks:
        if not isinstance(check.condition, RowCondition):
            invalid_keys = check.condition.offending_keys(table, by)
            total = F.coalesce(F.sum("occurrences"), F.lit(0)).alias("offending_rows")
            count_dfs.append(
                invalid_keys.groupBy(*by).agg(
                    F.lit(check.reason).alias("check_name"), total
                )
            )
    return union_all(count_dfs)


def status_from_count(failure_count: Column) -> Column:
    """Map a failure count to a status: ``OK`` if zero, ``EXC`` if positive, ``SKIP`` if null."""
    return (
        F.when(failure_count == 0, "OK")
        .when(failure_count > 0, "EXC")
        .otherwise("SKIP")
    )


def summarise_checks(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``status`` and ``offending_rows``."""
    applicable_checks = get_applicable_checks(table, checks)
    skipped = [
        (check.reason, None)
        for check in checks
        if not check.condition.applies_to(table)
    ]
    counts = create_literal_df(
        table.sparkSession, skipped, "check_name string, offending_rows bigint"
    )
    if applicable_checks:
        counts = counts.unionByName(count_failures(table, applicable_checks))
    status = status_from_count(F.col("offending_rows")).alias("status")
    return counts.select("check_name", status, "offending_rows")
