"""Numeric parsing and validation expressions.

Spark's casts accept values that are not valid numbers in these records (``5d``, ``inf``), so each
cast is guarded by a regex. The results are the same with ANSI mode on and off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NUMBER_TEXT = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
INTEGER_TEXT = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None))


def is_finite(number: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def is_whole(number: Column) -> Column:
    """Check that the value is finite and has no fractional part. Null input returns null."""
    return number % 1 == 0


def is_number_text(text: Column) -> Column:
    """Check for a numeric string: digits with optional sign, decimal point, exponent, padding."""
    return text.rlike(NUMBER_TEXT)


def is_integer_text(text: Column) -> Column:
    """Check for a numeric string of any length with no decimal point or exponent."""
    return text.rlike(INTEGER_TEXT)


def number_or_null(text: Column) -> Column:
    """Cast a numeric string to double, returning null for anything else."""
    return F.when(is_number_text(text), text.try_cast("double"))


def number_or_error(text: Column, label: str) -> Column:
    """Cast a numeric string to double, failing the query on any other non-null value."""
    parse_error = F.raise_error(F.concat(F.lit(f"{label} is not a number: "), text))
    return F.when(~is_number_text(text), parse_error).otherwise(text.try_cast("double"))


def integer_or_null(text: Column) -> Column:
    """Cast an integer string to bigint, returning null on invalid input or 64-bit overflow."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def decimal_or_null(text: Column, target: DecimalType) -> Column:
    """Cast a numeric string to ``target``, rounding half up; null on invalid input or overflow.

    The string is rounded directly, never via a double. The double only screens for clear underflow
    and overflow first, so that an exponent such as ``1e-999999999`` is not expanded.
    """
    magnitude = F.abs(number_or_null(text))
    return F.when(magnitude < 10.0 ** -(target.scale + 1), F.lit(0).cast(target)).when(
        magnitude <= 10.0 ** (target.precision - target.scale), text.try_cast(target)
    )


def narrowest_type(text: Column, is_record: Column) -> Column:
    """Build an aggregate that infers the narrowest type name for ``text`` across all records.

    ``bigint`` requires a 64-bit integer in every record, and ``double`` a number or a null. Falls
    back to ``string`` if there are no records or any value is non-numeric.
    """
    record_count = F.count_if(is_record)
    return (
        F.when((record_count == 0) | (F.count_if(~is_number_text(text)) > 0), "string")
        .when(F.count(integer_or_null(text)) == record_count, "bigint")
        .otherwise("double")
    )
