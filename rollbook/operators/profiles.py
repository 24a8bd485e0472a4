"""Column-level data profiling with exact counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rollbook.functions.cells import nan_as_null, is_floating
from rollbook.functions.text import strip
from rollbook.operators.columns import LINE_ID, source_fields


def _comparable_text(field: StructField) -> Column:
    """Cast a field to string, preserving equality. Adding zero normalises -0.0 to 0.0."""
    value = nan_as_null(field)
    return (value + 0.0 if is_floating(field) else value).cast("string")


def count_values(table: DataFrame) -> DataFrame:
    """Return the row, null and distinct counts of ``profile_columns`` without casting to string."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(nan_as_null(field).isNull()).alias("null_count"),
            F.count_distinct(nan_as_null(field)).alias("distinct_count"),
        )
        for field in source_fields(table)
    ]
    return table.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile the table in a single scan, returning one row per source column.

    Columns: ``column_name``, ``row_count``, ``null_count``, ``distinct_count``, ``top_count``
    (frequency of the most common value) and, for strings only, ``blank_count``, ``padded_count``
    and ``max_length``.
    """
    fields = source_fields(table)
    unpivoted = table.select(
        F.posexplode(F.array(*map(_comparable_text, fields))), F.lit(1)
    )
    # Add a zero-weight null per column so that an empty table still yields one row per column.
    placeholders = table.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id)", "null", "0"
    )
    value_counts = (
        unpivoted.union(placeholders)
        .toDF("column_no", "value", "weight")
        .groupBy("column_no", "value")
        .agg(F.sum("weight").alias("weight"))
    )

    value = F.col("value")
    stripped = strip(F.col("value"))
    is_string = F.get(
        F.lit([isinstance(f.dataType, StringType) for f in fields]), "column_no"
    )

    def weight_if(condition: Column) -> Column:
        return F.when(condition, F.col("weight")).otherwise(0)

    profile = value_counts.groupBy("column_no").agg(
        F.get(F.lit([field.name for field in fields]), "column_no").alias(
            "column_name"
        ),
        F.sum("weight").alias("row_count"),
        F.sum(weight_if(value.isNull())).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(weight_if(value.isNotNull())).alias("top_count"),
        F.when(is_string, F.sum(weight_if(stripped == ""))).alias("blank_count"),
        F.when(is_string, F.sum(weight_if(~stripped.isin("", value)))).alias(
            "padded_count"
        ),
        F.when(is_string, F.max(F.length(value)).cast("bigint")).alias("max_length"),
    )
    return profile.drop("column_no")


def find_first_value_conflicts(
    table: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Find non-null keys with values that differ from those in the key's first row.

    Returns one row per conflicting key and ``column_name``, with ``kept_value`` (the first value),
    ``commonest_value`` (ties broken by first occurrence), ``row_count``, ``changed_rows`` and
    ``distinct_values``.
    """
    value_counts = (
        table.dropna(subset=[key])
        .unpivot([key, LINE_ID], list(value_cols), "column_name", "value")
        .groupBy(key, "column_name", "value")
        .agg(F.count("*").alias("weight"), F.min(LINE_ID).alias("first_seen"))
    )
    mode_sql = "min_by(value, (-weight, first_seen)) FILTER (WHERE value IS NOT NULL)"
    summary = value_counts.groupBy(key, "column_name").agg(
        F.min_by("value", "first_seen").alias("kept_value"),
        F.expr(mode_sql).alias("commonest_value"),
        F.sum("weight").alias("row_count"),
        (F.sum("weight") - F.min_by("weight", "first_seen")).alias("changed_rows"),
        F.count("value").alias("distinct_values"),
    )
    return summary.where("changed_rows > 0")
