"""Additive effects of two crossed factors, such as student ability and paper difficulty.

The effects ``a`` and ``b`` minimise ``sum((value - mean - a - b)^2) + penalty * sum(a^2, b^2)``.
Given ``b``, each ``a`` is a regularised mean, which leaves one linear system ``S b = t`` in the
second factor. The conjugate gradient method solves it in far fewer iterations than alternating
least squares. ``S`` is never materialized: multiplying by it takes one aggregation per factor.
Both factors stay distributed, so neither needs to have low cardinality.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import union_with_source_label
from rollbook.operators.joins import lookup
from rollbook.session import cached, get_shuffle_partitions
from rollbook.sources.scratch import ScratchTable, materialize

MAX_ITERATIONS = 500
ROWS_PER_SLICE = 10_000
MIN_PARTITION_ROWS = 50_000

# Absolute error tolerance, so that values of zero can still converge.
EPSILON = 1e-9


def _slices(rows: str) -> Column:
    return F.coalesce(F.ceil(F.col(rows) / ROWS_PER_SLICE), F.lit(1))


def _partition_cells(cells: DataFrame, count: int) -> DataFrame:
    """Repartition the cells by ``first``, salting large groups with a ``slice`` column."""
    hot_keys = cells.groupBy("first").count().where(F.col("count") > ROWS_PER_SLICE)
    with_counts = lookup(cells, materialize(hot_keys), ["first"])
    salted = with_counts.withColumn(
        "slice", F.pmod(F.xxhash64("second"), _slices("count"))
    ).drop("count")
    num_partitions = min(
        count // MIN_PARTITION_ROWS + 1, get_shuffle_partitions(cells.sparkSession)
    )
    return salted.repartition(num_partitions, "first", "slice").sortWithinPartitions(
        "first", "slice"
    )


def _compute_first_effects(cells: DataFrame, values: str, penalty: float) -> DataFrame:
    """Return the count (``rows``) and regularised mean of ``values`` (``effect``) per ``first``."""
    row_count = F.count("*")
    return cells.groupBy("first").agg(
        row_count.alias("rows"),
        (F.sum(F.expr(values)) / (row_count + penalty)).alias("effect"),
    )


def _join_first_effects(partitioned: DataFrame, first_effects: DataFrame) -> DataFrame:
    """Join the first factor's effects to the partitioned cells without reshuffling the cells."""
    replicated = first_effects.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), _slices("rows") - 1))
    )
    return partitioned.join(replicated.hint("merge"), ["first", "slice"])


def _initial_state(partitioned: DataFrame, penalty: float) -> DataFrame:
    """Return the residual at zero effect and the diagonal and row sum of S for each ``second``."""
    shrinkage = F.sum(1 / (F.col("rows") + penalty))
    return (
        _join_first_effects(
            partitioned, _compute_first_effects(partitioned, "value", penalty)
        )
        .groupBy("second")
        .agg(
            F.count("*").alias("rows"),
            (F.count("*") + penalty - shrinkage).alias("diagonal"),
            (penalty + penalty * shrinkage).alias("row_sum"),
            F.expr("sum(value - effect)").alias("residual"),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS s_direction")
    )


def _with_matrix_product(
    partitioned: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``probe``, the Jacobi-preconditioned residual, and ``s_probe``, its product with S."""
    preconditioned = state.selectExpr("*", "residual / diagonal AS probe")
    with_probe = lookup(
        partitioned, preconditioned.select("second", "probe"), ["second"]
    )
    with_effects = _join_first_effects(
        partitioned, _compute_first_effects(with_probe, "probe", penalty)
    )
    totals = with_effects.groupBy("second").agg(F.sum("effect").alias("absorbed"))
    product = (F.col("rows") + penalty) * F.col("probe") - F.col("absorbed")
    return (
        preconditioned.join(totals, "second")
        .withColumn("s_probe", product)
        .drop("absorbed")
    )


def _iterate_conjugate_gradient(
    partitioned: DataFrame, penalty: float
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successive estimates of the second factor's effects, each with an error bound.

    Uses the Chronopoulos and Gear (1989) variant, whose inner products all come from one table,
    so each iteration needs a single write. S has non-positive off-diagonal entries and positive
    row sums, so the maximum ``|residual| / row_sum`` bounds the error of every effect.
    """
    checkpoint = ScratchTable(_initial_state(partitioned, penalty))
    state = checkpoint.rows
    prev_norm = float("inf")
    prev_alpha = 1.0
    for _ in range(MAX_ITERATIONS):
        yield state, state.selectExpr("max(abs(residual) / row_sum)").first()[0] or 0.0
        prev_checkpoint = checkpoint
        checkpoint = ScratchTable(
            _with_matrix_product(partitioned, state, penalty),
            norm=F.expr("sum(residual * probe)"),
            curvature=F.expr("sum(probe * s_probe)"),
        )
        prev_checkpoint.discard()
        norm = checkpoint.totals["norm"]
        beta = norm / prev_norm
        alpha = norm / (checkpoint.totals["curvature"] - beta * norm / prev_alpha)
        direction = F.col("probe") + beta * F.col("direction")
        s_direction = F.col("s_probe") + beta * F.col("s_direction")
        state = checkpoint.rows.withColumns(
            {
                "direction": direction,
                "s_direction": s_direction,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * s_direction,
            }
        ).drop("probe", "s_probe")
        prev_norm, prev_alpha = norm, alpha


def crossed_effects(
    rows: DataFrame,
    first_col: str,
    second_col: str,
    value_col: str,
    *,
    penalty: float = 5.0,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return ``(factor, id, rows, adjusted)`` for each id of both factors.

    ``adjusted`` is the overall mean plus the id's effect, guaranteed to be within
    ``relative_error`` of the exact solution. Rows with a null in any of the three columns are
    ignored, and id pairs should be unique. Pass the lower-cardinality factor as ``second_col``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the minimum is not unique")
    observations = (
        rows.select(first_col, second_col, value_col)
        .toDF("first", "second", "value")
        .dropna()
    )
    materialized = ScratchTable(observations, mean=F.avg("value"), count=F.count("*"))
    mean = materialized.totals["mean"] or 0.0
    cells = materialized.rows.withColumn("value", F.col("value") - mean)

    def compute_adjusted_means(second_effects: DataFrame) -> DataFrame:
        with_effects = lookup(
            cells, second_effects.selectExpr("second", "effect AS other"), ["second"]
        )
        first_effects = _compute_first_effects(with_effects, "value - other", penalty)
        adjusted = (F.col("effect") + mean).alias("adjusted")
        factors = {
            first_col: first_effects.select(
                F.col("first").cast("string").alias("id"), "rows", adjusted
            ),
            second_col: second_effects.select(
                F.col("second").cast("string").alias("id"), "rows", adjusted
            ),
        }
        return union_with_source_label(factors, "factor")

    # The tolerance depends on the smallest absolute adjusted value, so start from an estimate.
    tolerance = max(relative_error * abs(mean) / 4, EPSILON)
    with cached(_partition_cells(cells, materialized.totals["count"])) as partitioned:
        for second_effects, error_bound in _iterate_conjugate_gradient(
            partitioned, penalty
        ):
            if error_bound <= tolerance:
                result = ScratchTable(
                    compute_adjusted_means(second_effects),
                    smallest=F.min(F.abs("adjusted")),
                )
                min_magnitude = result.totals["smallest"] or 0.0
                tolerance = max(relative_error * (min_magnitude - error_bound), EPSILON)
                if error_bound <= tolerance:
                    return result.rows
    raise RuntimeError(f"the effects did not settle within {MAX_ITERATIONS} passes")
