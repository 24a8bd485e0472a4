"""Date parsing with Spark datetime patterns. Unparseable strings become null."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import strip

MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
ISO = "yyyy-MM-dd"

# Sentinel passed instead of a pattern to detect the format of each value individually.
ANY_FORMAT = "any"

# Two-digit years resolve to the 100-year window ending in this year.
LATEST_YEAR = 2035

# Patterns tried, in order, when inferring a single format for a whole column.
GUESSED_PATTERNS = (MONTH_FIRST, DAY_FIRST, ISO)

# Patterns tried, in order, when detecting the format per value. Slashes and dashes are parsed
# month-first and dots day-first, unless only the other order gives a valid date.
COMMON_PATTERNS = (
    MONTH_FIRST,
    "yyyy-M-d",
    DAY_FIRST,
    "yyyyMMdd",
    "d MMM yyyy",
    "MMM d yyyy",
    "d.M.yyyy",
    "M.d.yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "d-MMM-yyyy",
    "yyyy/M/d",
    "yyyy.M.d",
)

_TIME_OF_DAY = r"[T ]+\d{1,2}:\d\d(?::\d\d(?:\.\d+)?)? ?(?:[AP]M|Z|[+-]\d\d:?\d\d)?\z"
_WEEKDAY = r"\A(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?[., ]+"
_ORDINAL_SUFFIX = r"(?<=\d)(?:st|nd|rd|th)\b(?: of\b)?"
_LONG_MONTH = (
    r"(?i)\b(?=([a-z]{3}))(?:january|february|march|april|june|july|august|september|sept"
    r"|october|november|december)\b"
)
_TWO_DIGIT_YEAR = r"\A(?:\d{1,2}|[A-Za-z]{3})[-/. ](?:\d{1,2}|[A-Za-z]{3})[-/. ]\d\d\z"

# Validation regex for each pattern field. Spark alone would also accept 001 as a month and +12345
# as a year, and it is slow to reject invalid input.
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "MM": "(?:0[1-9]|1[0-2])",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def matches_date_pattern(text: Column, pattern: str) -> Column:
    """Check that the whole string matches ``pattern``; dates like 30 February still pass."""
    fields = ["".join(chars) for _, chars in groupby(pattern.replace("'", ""))]
    regexes = [
        _FIELD_REGEXES.get(f, ".+") if f.isalpha() else re.escape(f) for f in fields
    ]
    return text.rlike(rf"\A{''.join(regexes)}\z")


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date, returning null unless it is valid and matches ``pattern`` exactly."""
    return F.try_to_date(F.when(matches_date_pattern(text, pattern), text), pattern)


def first_matching_pattern(text: Column, patterns: Sequence[str]) -> Column:
    """Return the first of ``patterns`` that parses the string as a valid date."""
    return F.coalesce(
        *[F.when(F.isnotnull(parse_date(text, fmt)), fmt) for fmt in patterns]
    )


def parse_date_as(text: Column, pattern_col: Column, patterns: Sequence[str]) -> Column:
    """Parse each row using its pattern in ``pattern_col``, which must be one of ``patterns``."""
    return F.coalesce(
        *[F.when(pattern_col == fmt, parse_date(text, fmt)) for fmt in patterns]
    )


def year_to_date(text: Column) -> Column:
    """Convert a four-digit year to 1 January, accepting spreadsheet values like ``1974.0``."""
    year = F.regexp_extract(text, r"\A([1-9][0-9]{3})(?:\.0)?\z", 1).try_cast("int")
    return F.make_date(year, F.lit(1), F.lit(1))


def parse_year_or_date(text: Column, pattern: str = MONTH_FIRST) -> Column:
    """Parse a year or a full date, ignoring leading and trailing spaces."""
    trimmed = F.trim(text)
    return F.coalesce(year_to_date(trimmed), parse_date(trimmed, pattern))


def clean_date_text(text: Column) -> Column:
    """Normalise a free-form date string to its day, month and year.

    Removes padding, weekday, time of day, ordinal suffixes and commas, and abbreviates months to
    three letters: ``Monday, March 3rd, 1997 9:30 AM`` becomes ``Mar 3 1997``.
    """
    date_only = F.regexp_replace(
        strip(text), f"(?i){_WEEKDAY}|{_ORDINAL_SUFFIX}|{_TIME_OF_DAY}", ""
    )
    abbreviated = F.regexp_replace(date_only, _LONG_MONTH, "$1")
    normalised = F.regexp_replace(abbreviated, r"(?U)(?:(?<=\p{L})\.)?[,\s]+", " ")
    return F.when(text.rlike("[^-/.0-9]"), normalised).otherwise(text)


def expand_two_digit_year(text: Column, latest_year: int) -> Column:
    """Expand a cleaned date's trailing two-digit year into the 100 years up to ``latest_year``."""
    year = latest_year - F.pmod(
        latest_year - F.right(text, F.lit(2)).try_cast("int"), 100
    )
    expanded = F.concat(F.left(text, F.length(text) - 2), year.cast("string"))
    return F.when(text.rlike(_TWO_DIGIT_YEAR), expanded).otherwise(text)
