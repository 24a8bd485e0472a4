"""Expressions that read a cell according to the type of its column.

The same measure arrives as a double from Parquet and as text from CSV. These functions take
the column's ``StructField``, so a rule is written once and works on both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from rollbook.functions.numbers import nan_to_null, number_or_error, number_or_null


def quote_identifier(name: str) -> str:
    """``name`` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column called exactly ``name``; unlike ``F.col``, dots and backticks are ordinary."""
    return F.col(quote_identifier(name))


def is_numeric(field: StructField) -> bool:
    """Whether the column has a number type."""
    return isinstance(field.dataType, NumericType)


def is_floating(field: StructField) -> bool:
    """Whether the column can hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_as_null(field: StructField) -> Column:
    """The cell, with NaN as null."""
    return nan_to_null(column(field.name)) if is_floating(field) else column(field.name)


def any_missing(*fields: StructField) -> Column:
    """True if one of the cells is null or NaN. Blank text is not missing."""
    tests = [f"isnull({quote_identifier(field.name)})" for field in fields]
    tests += [
        f"isnan({quote_identifier(field.name)})"
        for field in fields
        if is_floating(field)
    ]
    return F.expr(" OR ".join(tests) or "false")


def as_number(field: StructField, *, strict: bool = False) -> Column:
    """The cell as a double. NaN gives null; so does unreadable text, unless ``strict``."""
    if is_numeric(field):
        return nan_as_null(field).cast("double")
    text = column(field.name).cast("string")
    return number_or_error(text, field.name) if strict else number_or_null(text)


def as_message_text(field: StructField) -> Column:
    """The cell as a report prints it: a missing number is ``nan``, anything else ``None``."""
    text = nan_as_null(field).cast("string")
    if is_numeric(field):
        return F.coalesce(
            F.replace(text, F.lit("Infinity"), F.lit("inf")), F.lit("nan")
        )
    return F.coalesce(text, F.lit("None"))
