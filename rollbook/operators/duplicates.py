"""Find and remove duplicates. Nulls compare equal, and "first" means lowest ``line_id``.

These operators use grouped aggregations rather than window functions, so partial aggregation
reduces a hot key to one row per task before the shuffle. This does not help when most keys are
unique, so in that case a ``BloomPrefilter`` separates out the unique keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column, is_floating, quote_identifier
from rollbook.functions.text import collation_key
from rollbook.operators.columns import (
    LINE_ID,
    nans_to_nulls,
    require_fields,
    source_columns,
)
from rollbook.operators.joins import lookup
from rollbook.operators.sieves import BloomPrefilter, should_prefilter


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str | Column = LINE_ID
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key; ties within a key are not supported.

    Each column has its own ``min_by``, so Spark can prune unused columns from the scan and
    the shuffle. Also supports streaming DataFrames.
    """
    key_cols = [field.name for field in require_fields(df, *keys)]
    value_cols = [name for name in df.columns if name not in key_cols]
    group_cols = [quote_identifier(name) for name in key_cols]
    # String columns force sort-based aggregation, which is fast only when the keys' leading
    # bytes differ. Identifiers share a prefix, so group by their hash first.
    grouped = df.groupBy(F.hash(*group_cols).alias("_key_hash"), *group_cols)
    deduplicated_df = grouped.agg(
        *[F.min_by(quote_identifier(name), order_by).alias(name) for name in value_cols]
    )
    return deduplicated_df.select(*map(quote_identifier, df.columns))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``keep_first`` to mostly unique keys; large inputs shuffle only possible duplicates."""
    if not should_prefilter(df):
        return keep_first(df, keys)
    candidates_df, unique_df = BloomPrefilter.of_repeats(df, keys).split(df)
    return unique_df.union(keep_first(candidates_df, keys))


def distinct_rows(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """Deduplicate on the source columns, returning each row's first ``line_id`` and its count."""
    source_cols = [quote_identifier(name) for name in source_columns(df)]
    df = nans_to_nulls(df)

    def count_occurrences(input_df: DataFrame) -> DataFrame:
        aggs = F.min(LINE_ID).alias(LINE_ID), F.count("*").alias(count_as)
        return (
            input_df.groupBy(*source_cols)
            .agg(*aggs)
            .select(LINE_ID, *source_cols, count_as)
        )

    if not should_prefilter(df):
        return count_occurrences(df)
    candidates_df, unique_df = BloomPrefilter.of_repeats(df, source_columns(df)).split(
        df
    )
    # Grouping normalizes -0.0 to 0.0; adding zero does the same for rows that bypass it.
    float_fields = filter(is_floating, df.schema)
    normalized_floats = {
        f.name: column(f.name) + F.lit(0).cast(f.dataType) for f in float_fields
    }
    return count_occurrences(candidates_df).union(
        unique_df.withColumns(normalized_floats).select(LINE_ID, *source_cols, F.lit(1))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each duplicate key with its ``occurrences`` and any ``extra_aggs``."""
    counts = df.groupBy(*map(quote_identifier, keys)).agg(
        F.count("*").alias("occurrences"), *extra_aggs
    )
    return counts.where("occurrences > 1")


def find_duplicate_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return each duplicate value in a column with its row count and first and last ``line_id``."""
    line_id_aggs = F.min(LINE_ID).alias("first_line_id"), F.max(LINE_ID).alias(
        "last_line_id"
    )
    return find_duplicate_keys(df, [col_name], *line_id_aggs).withColumnRenamed(
        col_name, "repeated_value"
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows sharing a key, including the first, with the group size as ``group_rows``."""
    group_sizes = find_duplicate_keys(df, keys).withColumnRenamed(
        "occurrences", "group_rows"
    )
    return lookup(df, group_sizes, keys, null_safe=True).where("group_rows IS NOT NULL")


def collation_duplicates(df: DataFrame, col_name: str) -> DataFrame:
    """Find groups of distinct strings that share a ``collation_key``, ignoring nulls.

    Output columns: ``first_line_id``, ``first_spelling``, ``row_count`` and ``spellings``.
    """
    spellings = (
        df.where(column(col_name).isNotNull())
        .groupBy(column(col_name).alias("spelling"))
        .agg(F.min(LINE_ID).alias(LINE_ID), F.count("*").alias("row_count"))
    )
    groups = spellings.groupBy(collation_key(F.col("spelling")).alias("key")).agg(
        F.min(LINE_ID).alias("first_line_id"),
        F.min_by("spelling", LINE_ID).alias("first_spelling"),
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("spellings"),
    )
    return groups.where("spellings > 1").drop("key")
