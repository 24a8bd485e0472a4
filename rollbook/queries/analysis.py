"""Statistics, plots and models of marks and effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import regression, statistics
from rollbook.operators.columns import LINE_ID
from rollbook.plans import analysis, models
from rollbook.plans.quarantine import FACT_TABLE, clean_performance, fact_rows
from rollbook.plans.records import MEASURES, STUDENT_PAPER_KEY
from rollbook.queries.tables import DataFolder, Workspace
from rollbook.sources.inputs import mark_line_id_trusted
from rollbook.sources.scratch import create_scratch_folder, materialize


def _load_fact(spark: SparkSession, data_folder: str) -> DataFrame:
    return fact_rows(*DataFolder(spark, data_folder).marks_and_students())


def _load_clean_marks(spark: SparkSession, data_folder: str) -> DataFrame:
    clean_df = clean_performance(*DataFolder(spark, data_folder).marks_and_students())
    return clean_df.select(LINE_ID, *STUDENT_PAPER_KEY, *MEASURES)


def analysis_predict_marks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and analyse the fact table, and predict each student's mark at ten hours of effort."""
    workspace = Workspace(spark, "analysis")
    fact = mark_line_id_trusted(
        workspace.database.replace(FACT_TABLE, _load_fact(spark, data_folder))
    )
    students = DataFolder(spark, data_folder)["student_counseling"]
    return analysis.run_analysis(
        spark, fact, workspace.output, candidates=students
    ).predictions


def fact_preview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the first five fact rows in input order, with the total row count."""
    preview_columns = (
        LINE_ID,
        "student_line_id",
        *STUDENT_PAPER_KEY,
        *MEASURES,
        "department_admission",
    )
    return analysis.preview_fact(
        _load_fact(spark, data_folder).select(*preview_columns)
    )


def describe_fact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute exact summary statistics for the fact table's numeric columns."""
    return analysis.describe_numeric_columns(_load_fact(spark, data_folder))


def describe_by_paper(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute exact summary statistics for cleaned marks and hours by paper."""
    marks = _load_clean_marks(spark, data_folder).where("paper_id IS NOT NULL")
    return statistics.describe(marks, MEASURES, by=["paper_id"])


def describe_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate quartiles of marks and hours by department."""
    fact = statistics.finite_rows(_load_fact(spark, data_folder), "effort_hours")
    return statistics.describe_approx(fact, MEASURES, by=["department_admission"])


def scatter_density(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count fact rows in 2D bins of one hour by five marks."""
    return analysis.scatter_density(_load_fact(spark, data_folder))


def scatter_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a deterministic uniform sample of 2,000 fact rows for plotting."""
    return analysis.scatter_sample(_load_fact(spark, data_folder))


def department_semester_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate cleaned marks and effort by department and semester."""
    data = DataFolder(spark, data_folder)
    return analysis.summarise_by_department(
        *data.marks_and_students(), data["department_info"]
    )


def fit_student_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit, store and return a linear regression of marks on effort for each student."""
    fits = analysis.fit_lines_by_key(
        _load_fact(spark, data_folder), "student_id"
    ).selectExpr(
        "student_id",
        "history_rows",
        "slope",
        "intercept",
        "constant_x AS constant_effort",
    )
    return Workspace(spark, "analysis").database.replace("student_lines", fits)


def fit_paper_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress marks on effort per paper, including the correlation and ten-hour prediction."""
    fits = analysis.fit_lines_by_key(_load_clean_marks(spark, data_folder), "paper_id")
    return regression.predict(fits, analysis.TARGET_HOURS).selectExpr(
        "paper_id",
        "history_rows",
        "slope",
        "intercept",
        "correlation",
        "prediction AS marks_at_10h",
    )


def prediction_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backtest per-student regression against two baselines on each student's latest mark."""
    return models.backtest(
        materialize(_load_clean_marks(spark, data_folder).drop("paper_id"))
    )


def estimate_missing_marks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute missing marks from effort hours."""
    performance = DataFolder(spark, data_folder)["student_performance"]
    return models.estimate_missing_marks(
        performance, _load_clean_marks(spark, data_folder)
    )


def residual_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find cleaned marks with large per-student regression residuals, e.g. from a missing digit."""
    clean_df = materialize(_load_clean_marks(spark, data_folder))
    outliers = regression.residual_outliers(
        clean_df, "effort_hours", "marks", ["student_id"]
    )
    return outliers.drop("effort_hours")


def pooled_mark_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the pooled model, and predict each student's held-out latest mark."""
    folder = create_scratch_folder(spark, "pooled_model")
    evaluation = models.train_and_evaluate(
        materialize(_load_clean_marks(spark, data_folder)), folder
    )
    return evaluation.scored.select(LINE_ID, "student_id", "marks", "predicted_marks")


def student_paper_effects(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate adjusted marks for students and papers using a crossed-effects model."""
    return models.adjusted_marks(_load_clean_marks(spark, data_folder))
