"""The analysis job: describe the fact table, chart marks against effort and predict marks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import regression, statistics
from rollbook.operators.coercion import coerce_columns, infer_types
from rollbook.operators.columns import (
    available_columns,
    has_columns,
    create_literal_df,
    numeric_columns,
)
from rollbook.operators.duplicates import keep_first
from rollbook.operators.joins import lookup
from rollbook.operators.ordering import head
from rollbook.plans.quarantine import FACT_LINES, clean_students, get_first_valid_marks
from rollbook.plans.records import (
    MEASURES,
    STUDENT_PAPER_KEY,
    with_source_headers,
    with_internal_names,
)
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import write_csv
from rollbook.sources.inputs import Source, is_csv, read_input
from rollbook.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_HOURS = 10
SAMPLE_POINTS = 2000


def preview_fact(fact: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows in input order, with ``row_index`` and ``total_rows`` columns.

    The row count comes from an ``Observation``, so ``fact`` is computed only once.
    """
    observation = Observation()
    observed_df = fact.observe(observation, F.count("*").alias("rows"))
    head_df = head(observed_df, num_rows, available_columns(fact, FACT_LINES))
    rows = head_df.collect()
    total = F.lit(observation.get["rows"] if rows else 0).cast("bigint")
    return create_literal_df(fact.sparkSession, rows, head_df.schema).withColumn(
        "total_rows", total
    )


def describe_numeric_columns(fact: DataFrame) -> DataFrame:
    """Compute exact statistics for every numeric source column."""
    return statistics.describe(fact, numeric_columns(fact.drop(*FACT_LINES)))


def scatter_density(
    fact: DataFrame, hours_step: float = 1, marks_step: float = 5
) -> DataFrame:
    """Bin the scatter plot into ``(hours_from, marks_from, points)`` to keep it small at scale."""
    bins_df = statistics.grid_counts(
        fact, "effort_hours", "marks", hours_step, marks_step
    )
    return bins_df.toDF("hours_from", "marks_from", "points")


def scatter_sample(
    fact: DataFrame, size: int = SAMPLE_POINTS, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of the scatter plot points."""
    line_id_cols = available_columns(fact, FACT_LINES)
    points_df = fact.select(*line_id_cols, "effort_hours", "marks")
    return statistics.uniform_sample(points_df, line_id_cols, size, seed)


def fit_lines_by_key(df: DataFrame, key: str) -> DataFrame:
    """Fit a linear regression of marks on hours for each non-null ``key`` with enough history."""
    models_df = regression.fit_lines(
        df.where(F.isnotnull(key)), "effort_hours", "marks", [key]
    )
    return models_df.where(F.col("history_rows") >= regression.MIN_HISTORY)


def predict_marks(
    fact: DataFrame,
    candidates: DataFrame | Sequence[str] | None = None,
    hours: float = TARGET_HOURS,
) -> DataFrame:
    """Predict each candidate's mark at ``hours`` of effort using a per-student linear regression.

    ``candidates`` is a list of ids or a DataFrame with ``student_id``, and defaults to all students
    in ``fact``. Columns: ``student_id``, ``history_rows``, ``status``, ``prediction`` and, rounded
    to two decimals, ``predicted_marks_at_<hours>h``. Predictions are not clamped to [0, 100].
    """
    if candidates is None:
        candidates = fact if has_columns(fact, "student_id") else []
    history_df = fact
    if not isinstance(candidates, DataFrame):
        if has_columns(fact, "student_id"):
            history_df = fact.where(F.col("student_id").isin(list(candidates)))
        candidates = create_literal_df(
            fact.sparkSession, zip(candidates), "student_id string"
        )
    ids_df = candidates.select("student_id").dropna().distinct()

    if has_columns(fact, "student_id", *MEASURES):
        models_df = regression.fit_lines(
            history_df, "effort_hours", "marks", ["student_id"]
        )
        predictions_df = regression.predict(
            ids_df.join(models_df, "student_id", "left"), hours
        )
    else:
        predictions_df = ids_df.selectExpr(
            "student_id",
            "0L AS history_rows",
            "'required columns missing' AS status",
            "double(null) AS prediction",
        )
    rounded = F.round("prediction", 2).alias(
        f"predicted_marks_at_{hours:g}h".replace(".", "_")
    )
    return predictions_df.select(
        "student_id", "history_rows", "status", "prediction", rounded
    )


def summarise_by_department(
    performance: DataFrame, students: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute row counts, student counts and means of cleaned marks per department and semester.

    Each student is assigned the department in their first complete row, to avoid double counting.
    Marks are pre-aggregated per student, which shrinks the join and gives the student count.
    """
    marks_df = statistics.finite_rows(
        get_first_valid_marks(performance), "effort_hours"
    )
    per_student_df = (
        marks_df.where("semster_name IS NOT NULL")
        .groupBy("student_id", F.col("semster_name").alias("semester_name"))
        .agg(
            F.count("*").alias("rows"), *[F.sum(name).alias(name) for name in MEASURES]
        )
    )
    student_departments_df = keep_first(
        clean_students(students), ["student_id"]
    ).select("student_id", F.col("department_admission").alias("department_id"))
    summary_df = (
        lookup(
            per_student_df,
            student_departments_df,
            ["student_id"],
            key_source=performance,
        )
        .where("department_id IS NOT NULL")
        .groupBy("department_id", "semester_name")
        .agg(
            F.sum("rows").alias("mark_rows"),
            F.count("*").alias("students"),
            (F.sum("marks") / F.sum("rows")).alias("mean_marks"),
            (F.sum("effort_hours") / F.sum("rows")).alias("mean_hours"),
        )
    )
    names_df = keep_first(departments, ["department_id"]).select(
        "department_id", "department_name"
    )
    joined_df = summary_df.join(names_df, "department_id", "left")
    return joined_df.select(
        "department_id", "semester_name", "department_name", *summary_df.columns[2:]
    )


@dataclass(frozen=True)
class AnalysisRun:
    """The results of an analysis run."""

    row_count: int
    first_rows: DataFrame
    statistics: DataFrame
    predictions: DataFrame


def run_analysis(
    spark: SparkSession,
    fact_source: Source,
    output_folder: str,
    *,
    candidates: DataFrame | Sequence[str] | None = None,
    hours: float = TARGET_HOURS,
) -> AnalysisRun:
    """Analyse the fact table written by the quarantine job, or its CSV export.

    Writes ``statistics`` and ``predictions`` to the output folder, plus the scatter plot data,
    ``marks_by_effort``, if both measure columns are present.
    """
    fact = with_internal_names(
        read_input(spark, fact_source, further_ids=FACT_LINES[1:])
    )
    fact = coerce_columns(fact, numbers=MEASURES)
    if is_csv(fact_source):
        fact = infer_types(
            fact, [name for name in fact.columns if name not in STUDENT_PAPER_KEY]
        )

    def write_output(name: str, df: DataFrame) -> DataFrame:
        write_csv(with_source_headers(df), f"{output_folder}/{name}")
        return df

    def preview_first_rows() -> DataFrame:
        head_df = head(fact, order=available_columns(fact, FACT_LINES))
        rows = head_df.collect()
        log.info("first fact rows:\n%s", "\n".join(map(str, rows)))
        return create_literal_df(spark, rows, head_df.schema)

    predictions_df = predict_marks(fact, candidates, hours)
    steps = {
        "predictions": lambda: write_output("predictions", materialize(predictions_df)),
        "statistics": lambda: write_output(
            "statistics", describe_numeric_columns(fact)
        ),
        "first_rows": preview_first_rows,
        "row_count": fact.count,
    }
    if has_columns(fact, *MEASURES):
        steps["plot"] = lambda: write_output("marks_by_effort", scatter_density(fact))
    results = run_concurrently(spark, steps)
    log.info("analysed %d fact rows", results["row_count"])
    results.pop("plot", None)
    return AnalysisRun(**results)
