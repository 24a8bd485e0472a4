"""Coerce string columns to target types and report values that fail to convert."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from rollbook.functions import dates
from rollbook.functions.cells import (
    any_missing,
    as_number,
    nan_as_null,
    column,
    quote_identifier,
)
from rollbook.functions.numbers import decimal_or_null, integer_or_null, narrowest_type
from rollbook.operators.columns import (
    LINE_ID,
    Schema,
    as_struct,
    find_field,
    require_fields,
)
from rollbook.operators.conditions import explode_flags
from rollbook.operators.joins import lookup
from rollbook.session import repartition_small_input

log = logging.getLogger(__name__)


def _resolve_text_columns(table: DataFrame, col_names: Sequence[str]) -> list[str]:
    """Return the string columns among ``col_names``, using the casing in the table's schema."""
    fields = filter(None, (find_field(table, name) for name in col_names))
    return [field.name for field in fields if isinstance(field.dataType, StringType)]


def coerce(
    field: StructField, target: DataType, date_pattern: str = dates.ISO
) -> Column:
    """Convert a column to the ``target`` type; values that cannot be converted become null."""
    if field.dataType == target:
        return nan_as_null(field)
    text = nan_as_null(field).cast("string")
    if isinstance(target, DateType) and isinstance(field.dataType, StringType):
        return dates.parse_date(text, date_pattern)
    if isinstance(target, DecimalType):
        return decimal_or_null(text, target)
    if isinstance(target, IntegralType):
        # Spreadsheets and pandas write integer columns as floats (7.0) if any value is missing.
        return integer_or_null(F.regexp_replace(text, r"\.0*[ \t]*\z", "")).try_cast(
            target
        )
    if isinstance(target, NumericType):
        return as_number(field).cast(target)
    return nan_as_null(field).try_cast(target)


def apply_schema(table: DataFrame, schema: Schema) -> DataFrame:
    """Coerce the columns in ``schema``, ignoring missing ones and leaving the rest unchanged."""
    field_types = (
        (find_field(table, expected.name), expected.dataType)
        for expected in as_struct(schema)
    )
    return table.withColumns(
        {field.name: coerce(field, dtype) for field, dtype in field_types if field}
    )


def infer_and_parse_dates(
    table: DataFrame,
    col_names: Sequence[str],
    by: Sequence[str] = (),
    order: str = LINE_ID,
) -> DataFrame:
    """Parse each string column with one inferred date pattern, recorded in ``<column>_format``.

    The pattern is the first of ``GUESSED_PATTERNS`` that matches the column's first non-null
    value, across the table or within each ``by`` group. Values in other formats become null.
    """
    format_cols = {name: f"{name}_format" for name in col_names}
    pattern_aggs = []
    for name, format_col in format_cols.items():
        first_value = F.min_by(
            quote_identifier(name), F.when(column(name).isNotNull(), column(order))
        )
        inferred_pattern = dates.first_matching_pattern(
            first_value, dates.GUESSED_PATTERNS
        )
        pattern_aggs.append(inferred_pattern.alias(format_col))
    patterns_df = table.groupBy(*by).agg(*pattern_aggs)
    if by:
        table = lookup(table, patterns_df, by, null_safe=True)
    else:
        patterns = patterns_df.first().asDict()
        table = table.withColumns(
            {name: F.lit(p).cast("string") for name, p in patterns.items()}
        )
    return table.withColumns(
        {
            name: dates.parse_date_as(
                column(name), column(format_col), dates.GUESSED_PATTERNS
            )
            for name, format_col in format_cols.items()
        }
    )


def _with_freeform_date(
    df: DataFrame, text: Column, latest_year: int = dates.LATEST_YEAR
) -> DataFrame:
    """Parse ``text`` into ``_date``, keeping intermediate ``_tidy``, ``_full`` and ``_pattern``."""
    expanded_text = F.col("_full")
    patterns = dates.COMMON_PATTERNS
    pattern_matches = [
        F.when(dates.matches_date_pattern(expanded_text, p), p) for p in patterns
    ]
    return (
        df.withColumn("_tidy", dates.clean_date_text(text))
        .withColumn("_full", dates.expand_two_digit_year(F.col("_tidy"), latest_year))
        .withColumn("_pattern", F.coalesce(*pattern_matches))
        .withColumn(
            "_date", dates.parse_date_as(expanded_text, F.col("_pattern"), patterns)
        )
    )


def coerce_columns(
    table: DataFrame,
    date_patterns: Mapping[str, str | None] | None = None,
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Convert the given columns to dates or doubles; unparseable values become null.

    A date pattern of None is inferred with ``infer_and_parse_dates``, and ``ANY_FORMAT`` parses
    values as ``parse_dates_freeform`` does. Missing columns are ignored.
    """
    for name, pattern in (date_patterns or {}).items():
        if pattern is None and _resolve_text_columns(table, [name]):
            inferred_df = infer_and_parse_dates(
                table, _resolve_text_columns(table, [name])
            )
            table = inferred_df.select(*map(quote_identifier, table.columns))
        elif pattern == dates.ANY_FORMAT and _resolve_text_columns(table, [name]):
            parsed_df = _with_freeform_date(table, column(name))
            table = parsed_df.withColumn(name, F.col("_date")).select(
                *map(quote_identifier, table.columns)
            )
        elif field := find_field(table, name):
            table = table.withColumn(field.name, coerce(field, DateType(), pattern))
    fields = filter(None, (find_field(table, name) for name in numbers))
    return table.withColumns({field.name: as_number(field) for field in fields})


def warn_on_unparsed_date_columns(
    label: str, raw_df: DataFrame, typed_df: DataFrame
) -> None:
    """Warn if parsing nulled every value in a date column, which usually means a wrong format.

    The scan stops at the first non-null date, so it is cheap when parsing succeeded.
    """
    for field in typed_df.schema:
        if isinstance(field.dataType, DateType) and find_field(raw_df, field.name):
            is_not_null = column(field.name).isNotNull()
            if (
                typed_df.where(is_not_null).isEmpty()
                and not raw_df.where(is_not_null).isEmpty()
            ):
                log.warning(
                    "no value of %s in %s could be read as a date", field.name, label
                )


def infer_types(table: DataFrame, col_names: Sequence[str] | None = None) -> DataFrame:
    """Cast string columns (default: all) to the ``narrowest_type`` that fits every value."""
    col_names = _resolve_text_columns(
        table, table.columns if col_names is None else col_names
    )
    if not col_names:
        return table
    types = table.agg(
        *[narrowest_type(column(name), F.lit(True)) for name in col_names]
    ).first()
    return table.withColumns(
        {name: column(name).cast(dtype) for name, dtype in zip(col_names, types)}
    )


def find_coercion_failures(
    table: DataFrame,
    date_patterns: Mapping[str, str],
    numbers: Sequence[str] = (),
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the non-null values that ``coerce_columns`` would convert to null.

    Output columns: ``line_id``, ``column_name``, ``target_type`` and ``raw_text``. With
    ``strict``, an unparseable number raises an error.
    """
    failure_flags, failure_details = [], []
    for name in [*date_patterns, *numbers]:
        (field,) = require_fields(table, name)
        if name in date_patterns:
            target = "date"
            coerced = coerce(field, DateType(), date_patterns[name])
        else:
            target = "number"
            coerced = as_number(field, strict=strict)
        failure_flags.append(~any_missing(field) & coerced.isNull())
        failure_details.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(target).alias("target_type"),
                column(name).cast("string").alias("raw_text"),
            )
        )
    return explode_flags(table, failure_flags, failure_details, "cell").select(
        LINE_ID, "cell.*"
    )


def parse_dates_freeform(
    table: DataFrame, col_names: Sequence[str], latest_year: int = dates.LATEST_YEAR
) -> DataFrame:
    """Parse the non-null values of string columns as dates, detecting the format per value.

    Returns one row per value: ``line_id``, ``column_name``, ``raw_text``, ``parsed_date``,
    ``date_format`` (the first of ``COMMON_PATTERNS`` that matches the cleaned text) and
    ``status``. The status is ``unreadable`` if parsing fails, ``century assumed`` for a two-digit
    year (expanded to no later than ``latest_year``), and ``parsed`` otherwise.
    """
    text_df = repartition_small_input(table.select(LINE_ID, *col_names), LINE_ID)
    unpivoted_df = text_df.unpivot(LINE_ID, None, "column_name", "raw_text").dropna()
    status = F.when(F.isnull("_date"), "unreadable")
    status = status.when(F.expr("_tidy != _full"), "century assumed")
    return _with_freeform_date(unpivoted_df, F.col("raw_text"), latest_year).select(
        *unpivoted_df.columns,
        F.col("_date").alias("parsed_date"),
        F.when(F.isnotnull("_date"), F.col("_pattern")).alias("date_format"),
        status.otherwise("parsed").alias("status"),
    )
