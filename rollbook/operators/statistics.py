"""Descriptive statistics and scatter plot data. Non-finite values are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import as_number, column
from rollbook.functions.numbers import is_finite
from rollbook.operators.columns import create_literal_df, require_fields
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import ScratchTable, materialize, materialize_if_shuffled

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Up to this many distinct values, exact quartiles sort each group in a single task.
VALUES_PER_TASK = 200_000

# Each task sends a full-size sample to the final task, so the number of tasks is capped.
MAX_SAMPLING_TASKS = 4096


def _unpivot(rows: DataFrame, col_names: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Unpivot to ``(*by, column_no, value)``, replacing non-finite values with null."""
    values = F.array(*map(as_number, require_fields(rows, *col_names))).cast(
        "array<double>"
    )
    long_df = rows.select(*by, F.posexplode(values).alias("column_no", "value"))
    return long_df.withColumn(
        "value", F.when(is_finite(F.col("value")), F.col("value"))
    )


def _column_name(col_names: Sequence[str]) -> Column:
    return F.get(F.lit(list(col_names)).cast("array<string>"), "column_no").alias(
        "column_name"
    )


def _sum_before(name: str, group: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(name).over(window) - F.col(name)


def _with_group_rank(counts: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add ``rank`` (the total weight of preceding rows) and the group's ``size`` and ``mean``."""
    group_window = Window.partitionBy(*group)
    group_size = F.sum("weight").over(group_window)
    return counts.withColumns(
        {
            "rank": _sum_before("weight", group, order),
            "size": group_size,
            "mean": F.try_divide(F.sum("mass").over(group_window), group_size),
        }
    )


def _rank_values(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Apply ``_with_group_rank`` ordered by value, scaling to high-cardinality groups.

    Above ``VALUES_PER_TASK``, the values are range-partitioned. Each partition's offset in its
    group is computed from the partition totals, then added to the ranks within the partition.
    """
    scratch = ScratchTable(counts, rows=F.count("*"))
    if scratch.totals["rows"] <= VALUES_PER_TASK:
        return _with_group_rank(scratch.rows, group, "value")
    repartitioned_df = scratch.rows.repartitionByRange(*group, "value")
    ranged_df = materialize(
        repartitioned_df.withColumn("range", F.spark_partition_id())
    )
    range_key = [*group, "range"]
    totals_df = ranged_df.groupBy(*range_key).agg(
        F.sum("weight").alias("weight"), F.sum("mass").alias("mass")
    )
    offsets_df = _with_group_rank(totals_df, group, "range").drop("weight", "mass")
    joined_df = lookup(ranged_df, offsets_df, range_key, null_safe=True)
    return joined_df.withColumn(
        "rank", F.col("rank") + _sum_before("weight", range_key, "value")
    )


def _quantile(probability: float) -> Column:
    """Return an aggregate that linearly interpolates at rank ``probability * (size - 1)``."""
    position = f"{probability}D * (size - 1)"

    def value_at(rank: str) -> Column:
        return F.expr(f"max(value) FILTER (WHERE rank <= {rank})")

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return lower + (upper - lower) * F.expr(f"max({position} % 1)")


def describe(
    rows: DataFrame, col_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics for each of the given columns, grouped by ``by``.

    Columns: ``*by``, ``column_name``, ``value_count``, ``mean``, ``std`` (sample), ``minimum``,
    the ``QUARTILES`` and ``maximum``. The input is scanned once and reduced to value counts.
    Spark's built-in ``percentile`` would hold all of a group's values in one task's memory.
    """
    group_cols = [*by, "column_no"]
    long_df = _unpivot(rows, col_names, by)
    if not by:
        placeholders = [(i, None) for i in range(len(col_names))]
        long_df = long_df.union(
            create_literal_df(rows.sparkSession, placeholders, long_df.schema)
        )
    counts_df = long_df.groupBy(*group_cols, "value").agg(
        F.count("value").alias("weight")
    )
    ranked_df = _rank_values(
        counts_df.withColumn("mass", F.expr("value * weight")), group_cols
    )
    stddev_sql = "sqrt(sum(weight * pow(value - mean, 2)) / (sum(weight) - 1))"
    stats_df = ranked_df.groupBy(*group_cols).agg(
        _column_name(col_names),
        F.sum("weight").alias("value_count"),
        F.max("mean").alias("mean"),
        F.expr(f"if(sum(weight) > 1, {stddev_sql}, null)").alias("std"),
        F.min("value").alias("minimum"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("value").alias("maximum"),
    )
    return stats_df.drop("column_no")


def describe_approx(
    rows: DataFrame,
    col_names: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact count, min and max, and quartiles within ``rank_error``, in bounded memory."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    stats_df = (
        _unpivot(rows, col_names, by)
        .groupBy(*by, "column_no")
        .agg(
            _column_name(col_names),
            F.count("value").alias("value_count"),
            F.min("value").alias("minimum"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("value").alias("maximum"),
        )
    )
    return stats_df.drop("column_no")


def finite_rows(rows: DataFrame, *col_names: str) -> DataFrame:
    """Return the rows where all the given columns hold finite numbers."""
    for name in col_names:
        rows = rows.where(is_finite(column(name)))
    return rows


def grid_counts(
    rows: DataFrame, x: str, y: str, x_step: float, y_step: float
) -> DataFrame:
    """Return ``(x_from, y_from, points)`` for each non-empty 2D bin. Lower bounds are inclusive."""
    x_from = (F.floor(column(x) / x_step) * x_step).alias("x_from")
    y_from = (F.floor(column(y) / y_step) * y_step).alias("y_from")
    return (
        finite_rows(rows, x, y)
        .groupBy(x_from, y_from)
        .agg(F.count("*").alias("points"))
    )


def uniform_sample(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly by taking the lowest hashes of the unique ``key``.

    The sample is deterministic for a given input and seed, regardless of partitioning. Joins and
    aggregations are materialized first, so that the coalesce does not limit their parallelism.
    """
    key_hash = F.xxhash64(F.lit(seed), *key)
    return (
        materialize_if_shuffled(rows)
        .coalesce(MAX_SAMPLING_TASKS)
        .orderBy(key_hash, *key)
        .limit(size)
    )
