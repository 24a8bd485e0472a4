"""String expressions: null tokens, Unicode whitespace, messages and collation keys."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers that spreadsheets, databases and pandas write to CSV files.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The lookbehind ensures each whitespace run is tried only once, keeping matching linear-time.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace empty strings and values in ``tokens`` with null."""
    return F.when(~text.isin("", *tokens), text)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; ``F.trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def concat_message(*parts: str | Column) -> Column:
    """Concatenate string literals and columns into one message."""
    return F.concat(*[F.lit(part) if isinstance(part, str) else part for part in parts])


def collation_key(text: Column) -> Column:
    """Build a collation key that ignores case, accents and trailing spaces.

    Spark has no Unicode decomposition, and its ICU collations fold more than accents (``ß``
    equals ``ss``, ``ø`` equals ``o``), so non-ASCII values are decomposed in a vectorised
    pandas UDF.
    """

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFD")

    non_ascii = F.when(F.octet_length(text) != F.length(text), text)
    unaccented = F.regexp_replace(decompose(non_ascii), r"\p{M}+", "")
    return F.rtrim(F.lower(F.coalesce(unaccented, text)))
