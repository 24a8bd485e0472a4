"""Mark prediction models beyond per-student linear regression, and their evaluation.

``clean_df`` holds the quarantine job's cleaned marks. A holdout split scans it twice, so
materialize it before calling functions that split it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.functions.cells import any_missing
from rollbook.operators import regression
from rollbook.operators.columns import LINE_ID
from rollbook.operators.effects import crossed_effects
from rollbook.operators.joins import lookup
from rollbook.operators.regression import (
    line_struct,
    fit_lines,
    fit_global_line,
    evaluate_line,
)
from rollbook.operators.statistics import finite_rows
from rollbook.plans.records import HIGHEST_MARK, LOWEST_MARK
from rollbook.sources.folders import Folder
from rollbook.sources.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

HOURS = "effort_hours"
MARKS = "marks"
STUDENT = "student_id"

# The pooled model fits its offsets in this order. Each value is a shrinkage strength,
# equivalent to adding that many zero residuals to each group.
OFFSET_SHRINKAGE = {"paper_id": 5.0, STUDENT: 1.0}


def backtest(clean_df: DataFrame) -> DataFrame:
    """Compute holdout errors on the latest mark of each student with at least three marks.

    Compares per-student regression, student mean and global regression, trained on all other rows.
    """
    split_df = regression.hold_out_latest(
        finite_rows(clean_df, HOURS), [STUDENT], min_rows=3
    )
    fits = materialize(fit_lines(split_df, HOURS, MARKS, [STUDENT, "held_out"]))
    train_fits = fits.where("NOT held_out")
    # Each holdout group has a single row, so its means equal that row's values.
    measures = F.col("mean_x").alias(HOURS), F.col("mean_y").alias(MARKS)
    holdout_df = fits.where("held_out").select(STUDENT, *measures)
    test_df = holdout_df.join(
        train_fits.select(STUDENT, line_struct().alias("own")), STUDENT
    )
    models = {
        "student_line": evaluate_line(F.col("own"), F.col(HOURS)),
        "student_mean": F.col("own.mean_y"),
        "global_line": evaluate_line(fit_global_line(train_fits), F.col(HOURS)),
    }
    return regression.prediction_errors(test_df, MARKS, models)


def estimate_missing_marks(performance: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Impute an ``estimate`` for each raw row with valid hours and a missing mark.

    ``basis`` is ``student`` if there is enough history for a per-student fit, otherwise ``global``.
    """
    missing_marks = performance.where(
        any_missing(performance.schema[MARKS]) & (F.col(HOURS) >= 0)
    )
    fits = materialize(fit_lines(clean_df, HOURS, MARKS, [STUDENT]))
    eligible_fits = fits.where(F.col("history_rows") >= regression.MIN_HISTORY)
    student_fits = eligible_fits.select(STUDENT, line_struct().alias("own"))
    selected_fit = F.coalesce("own", fit_global_line(fits))
    joined_df = lookup(
        finite_rows(missing_marks, HOURS), student_fits, [STUDENT]
    ).withColumn("line", selected_fit)
    return joined_df.select(
        LINE_ID,
        STUDENT,
        HOURS,
        F.when(F.isnull("own"), "global").otherwise("student").alias("basis"),
        evaluate_line(F.col("line"), F.col(HOURS)).alias("estimate"),
    )


def adjusted_marks(clean_df: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each student's mark on an average paper and each paper's for an average student.

    Returns ``entity``, ``entity_id``, ``mark_rows`` and ``adjusted_mark``. ``penalty`` shrinks
    each estimate towards the overall mean, equivalent to adding that many average marks.
    """
    effects = crossed_effects(clean_df, STUDENT, "paper_id", MARKS, penalty=penalty)
    labelled_df = effects.replace(
        {STUDENT: "student", "paper_id": "paper"}, subset=["factor"]
    )
    return labelled_df.toDF("entity", "entity_id", "mark_rows", "adjusted_mark")


@dataclass(frozen=True)
class PooledModel:
    """A global regression ``line`` of marks on hours, plus ``offsets`` keyed by ID column.

    Each offset is a mean residual shrunk towards zero, so small groups have little effect on a
    prediction and unseen papers or students have none.
    """

    line: Row
    offsets: dict[str, DataFrame]

    @classmethod
    def train(cls, df: DataFrame, folder: Folder) -> PooledModel:
        """Fit the model on rows with finite measures and save it to ``folder`` as Parquet."""

        def save_and_reload(name: str, component_df: DataFrame) -> DataFrame:
            component_df.write.mode("overwrite").parquet((folder / name).path)
            return folder.spark.read.schema(component_df.schema).parquet(
                (folder / name).path
            )

        global_fit = fit_lines(df, HOURS, MARKS).select("intercept", "slope", "mean_y")
        model = cls(save_and_reload("line", global_fit).first(), {})
        for key, shrinkage in OFFSET_SHRINKAGE.items():
            offset = F.sum(F.col(MARKS) - F.col("_fitted")) / (F.count("*") + shrinkage)
            offsets = model._fit(df).groupBy(key).agg(offset.alias("_offset"))
            model = cls(
                model.line,
                model.offsets | {key: save_and_reload(f"offsets_by_{key}", offsets)},
            )
        return model

    @classmethod
    def load(cls, folder: Folder) -> PooledModel:
        """Load a model saved by ``train``."""

        def read_component(name: str) -> DataFrame:
            return folder.spark.read.parquet((folder / name).path)

        offsets = {key: read_component(f"offsets_by_{key}") for key in OFFSET_SHRINKAGE}
        return cls(read_component("line").first(), offsets)

    def _fit(self, df: DataFrame) -> DataFrame:
        fitted_df = df.withColumn(
            "_fitted", F.col(HOURS) * self.line.slope + self.line.intercept
        )
        for key, offsets in self.offsets.items():
            joined_df = lookup(fitted_df, offsets, [key], key_source=df)
            adjusted_prediction = F.col("_fitted") + F.zeroifnull("_offset")
            fitted_df = joined_df.withColumn("_fitted", adjusted_prediction).drop(
                "_offset"
            )
        return fitted_df

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_marks``, clamped to the valid range and rounded to two decimals."""
        clamped = F.least(
            F.greatest("_fitted", F.lit(LOWEST_MARK)), F.lit(HIGHEST_MARK)
        )
        return (
            self._fit(df)
            .withColumn("predicted_marks", F.round(clamped, 2))
            .drop("_fitted")
        )


@dataclass(frozen=True)
class Evaluation:
    """Scored holdout rows, with mean absolute errors for the model and a training-mean baseline."""

    scored: DataFrame
    model_error: float | None
    baseline_error: float | None


def train_and_evaluate(clean_df: DataFrame, folder: Folder) -> Evaluation:
    """Hold out the latest mark of each student with two or more, train on the rest and score."""
    split = ScratchTable(
        regression.hold_out_latest(finite_rows(clean_df, HOURS), [STUDENT], 2)
    )
    model = PooledModel.train(split.rows.where("NOT held_out"), folder)
    scored = ScratchTable(
        model.score(split.rows.where("held_out").drop("held_out")),
        model_error=F.avg(F.abs(F.col("predicted_marks") - F.col(MARKS))),
        baseline_error=F.avg(F.abs(F.col(MARKS) - model.line.mean_y)),
    )
    split.discard()
    log.info("mean absolute error on held-out marks: %s", scored.totals)
    return Evaluation(scored.rows, **scored.totals)
