"""Per-group least-squares linear regression, computed from a single mergeable aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import LINE_ID
from rollbook.operators.joins import lookup
from rollbook.operators.statistics import finite_rows

# Minimum number of observations needed to fit a line.
MIN_HISTORY = 2

_SLOPE = "if(constant_x OR var_x = 0, 0, cov / var_x) AS slope"


def fit_lines(
    rows: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x``, with intercept, over each group's finite pairs. Supports streaming.

    Returns ``group_cols``, the moments, ``history_rows``, ``slope``, ``intercept``,
    ``constant_x``, ``correlation`` (null if either variable is constant) and ``rms_residual``.
    If ``x`` is constant, the line is horizontal at the mean of ``y``. Moments are centred on the
    running means to stay numerically stable for large values with low variance.
    """
    moments = (
        finite_rows(rows, x, y)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("history_rows"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(x).alias("var_x"),
            F.var_pop(y).alias("var_y"),
            F.covar_pop(x, y).alias("cov"),
            F.min(x).alias("min_x"),
            (F.min(x) == F.max(x)).alias("constant_x"),
            (F.min(y) == F.max(y)).alias("constant_y"),
        )
    )
    return moments.selectExpr("*", _SLOPE).selectExpr(
        "*",
        "mean_y - slope * mean_x AS intercept",
        "if(constant_x OR constant_y, null, try_divide(cov, sqrt(var_x * var_y))) AS correlation",
        "sqrt(greatest(var_y - slope * cov, 0)) AS rms_residual",
    )


def line_struct() -> Column:
    """Pack the line parameters of a ``fit_lines`` row into a struct for ``evaluate_line``."""
    return F.struct("mean_x", "mean_y", "slope")


def evaluate_line(line: Column, x: Column | float) -> Column:
    """Return the fitted value of ``line`` at ``x``."""
    return line["mean_y"] + line["slope"] * (x - line["mean_x"])


def fit_global_line(fits: DataFrame) -> Column:
    """Fit one line across all groups and return it as a scalar column usable in any DataFrame.

    Pools the moments in a materialized ``fit_lines`` result without rescanning the observations.
    """

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("history_rows") * value) / F.sum("history_rows")

    global_means = fits.agg(
        weighted_mean(F.col("mean_x")), weighted_mean(F.col("mean_y"))
    ).first()
    mean_x, mean_y = (F.lit(mean).cast("double") for mean in global_means)
    dx = F.col("mean_x") - mean_x
    dy = F.col("mean_y") - mean_y
    pooled = fits.agg(
        weighted_mean(F.col("var_x") + dx * dx).alias("var_x"),
        weighted_mean(F.col("cov") + dx * dy).alias("cov"),
        F.expr("every(constant_x) AND min(min_x) = max(min_x)").alias("constant_x"),
    )
    slope = pooled.selectExpr(_SLOPE).scalar()
    return F.struct(
        mean_x.alias("mean_x"), mean_y.alias("mean_y"), slope.alias("slope")
    )


def predict(fits: DataFrame, x: float) -> DataFrame:
    """Add ``status`` and the unclamped ``prediction`` at ``x`` to the output of ``fit_lines``.

    The prediction is null for rows with insufficient history, or with no fit after an outer join.
    """
    history_rows = F.coalesce("history_rows", F.lit(0))
    has_enough_history = history_rows >= MIN_HISTORY
    return fits.withColumns(
        {
            "history_rows": history_rows,
            "status": F.when(has_enough_history, "ok").otherwise(
                "insufficient history"
            ),
            "prediction": F.when(has_enough_history, evaluate_line(line_struct(), x)),
        }
    )


def residual_outliers(
    rows: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str],
    rms_multiplier: float = 3,
    min_residual: float = 1,
) -> DataFrame:
    """Return the outliers from each group's fit, with their ``expected`` value and ``residual``.

    A row is an outlier if its absolute residual exceeds both ``min_residual`` and
    ``rms_multiplier`` times the group's root mean square residual. The input is scanned twice.
    """
    fits = fit_lines(rows, x, y, group_cols).select(
        *group_cols, line_struct().alias("_line"), "rms_residual"
    )
    expected = evaluate_line(F.col("_line"), F.col(x))
    scored = lookup(finite_rows(rows, x, y), fits, group_cols).withColumns(
        {"expected": expected, "residual": F.col(y) - expected}
    )
    is_outlier = F.abs("residual") > F.greatest(
        F.lit(min_residual), rms_multiplier * F.col("rms_residual")
    )
    return scored.where(is_outlier).drop("_line", "rms_residual")


def hold_out_latest(
    rows: DataFrame, group_cols: Sequence[str], min_rows: int
) -> DataFrame:
    """Add ``held_out``: true for the last row of each group that has at least ``min_rows``."""
    groups = rows.groupBy(*group_cols).agg(
        F.max(LINE_ID).alias("_latest"), F.count("*").alias("_rows")
    )
    latest = groups.where(F.col("_rows") >= min_rows).drop("_rows")
    flagged = lookup(rows, latest, group_cols).withColumn(
        "held_out", F.equal_null(LINE_ID, "_latest")
    )
    return flagged.drop("_latest")


def prediction_errors(
    rows: DataFrame, label_col: str, predictions: dict[str, Column]
) -> DataFrame:
    """Return ``model``, ``test_rows``, ``mae`` and ``rmse`` for each model in ``predictions``."""
    errors = rows.select(
        *[
            (prediction - F.col(label_col)).alias(name)
            for name, prediction in predictions.items()
        ]
    )
    metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            F.avg(F.abs(name)).alias("mae"),
            F.sqrt(F.avg(F.pow(name, 2))).alias("rmse"),
        )
        for name in predictions
    ]
    return errors.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))
