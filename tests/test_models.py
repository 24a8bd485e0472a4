"""Test linear regression, crossed effects and the pooled model against NumPy and held-out marks."""

from __future__ import annotations

from math import inf

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators import effects, regression
from rollbook.plans import analysis, models
from rollbook.queries import analysis as queries
from rollbook.queries.analysis_sql import UNROUNDED_PREDICTIONS
from rollbook.queries.shared_sql import MARKS_CTES
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df_with_line_id,
    collect_sorted_rows,
)

HISTORY_SCHEMA = "student_id string, effort_hours double, marks double"


def test_predictions_are_unclamped_and_require_two_points(spark):
    rows = [
        ("steep", 2.0, 40.0),
        ("steep", 4.0, 60.0),
        ("steep", inf, 0.0),
        ("level", 5.0, 60.0),
        ("level", 5.0, 80.0),
        ("new", 5.0, 60.0),
        ("new", 6.0, None),
        ("not asked", 1.0, 1.0),
    ]
    candidate_ids = ["steep", "level", "new", "unknown", "new"]
    assert collect_sorted_rows(
        analysis.predict_marks(
            create_df_with_line_id(spark, rows, HISTORY_SCHEMA), candidate_ids
        )
    ) == [
        ("level", 2, "ok", 70.0, 70.0),
        ("new", 1, "insufficient history", None, None),
        ("steep", 2, "ok", 120.0, 120.0),
        ("unknown", 0, "insufficient history", None, None),
    ]


def test_predict_marks_accepts_custom_hours_and_defaults_to_all_students(spark):
    fact_df = create_df_with_line_id(
        spark, [("a", 0.0, 0.0), ("a", 3.0, 10.0)], HISTORY_SCHEMA
    )
    (row,) = analysis.predict_marks(fact_df, hours=2.5).collect()
    assert (row.student_id, row.predicted_marks_at_2_5h) == ("a", 8.33)


@pytest.mark.parametrize("absent", ["student_id", "marks", "effort_hours"])
def test_missing_column_is_reported_for_each_candidate(spark, absent):
    fact_df = create_df_with_line_id(spark, [("a", 1.0, 1.0)], HISTORY_SCHEMA).drop(
        absent
    )
    predictions_df = analysis.predict_marks(fact_df, ["a"])
    assert collect_sorted_rows(predictions_df) == [
        ("a", 0, "required columns missing", None, None)
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_predictions_match_reference_sql(request, spark, data):
    folder = request.getfixturevalue(data)
    predictions_df = queries.analysis_predict_marks(spark, folder)
    assert_matches_sql(
        predictions_df.drop("predicted_marks_at_10h"), UNROUNDED_PREDICTIONS, folder
    )
    for exact, rounded in collect_sorted_rows(
        predictions_df.dropna(), "prediction", "predicted_marks_at_10h"
    ):
        assert rounded == round(rounded, 2) and abs(rounded - exact) <= 0.005 + 1e-9


def test_linear_fit_is_numerically_stable_for_large_x(spark):
    rows = [("a", 1e9 + step, 50.0 + 2 * step) for step in range(9)]
    fit = regression.fit_lines(
        create_df_with_line_id(spark, rows, HISTORY_SCHEMA), "effort_hours", "marks"
    ).first()
    assert (fit.slope, fit.correlation) == pytest.approx((2, 1), abs=1e-6)


def _solve_normal_equations(observations, penalty: float) -> dict[tuple, float]:
    """Solve the dense normal equations and return adjusted values by ``(factor index, id)``."""
    levels = sorted(
        {(factor, obs[factor]) for obs in observations for factor in (0, 1)}
    )
    design = np.array(
        [[obs[factor] == level for factor, level in levels] for obs in observations],
        dtype=float,
    )
    values = np.array([value for _, _, value in observations])
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    coefficients = np.linalg.solve(normal_matrix, design.T @ (values - values.mean()))
    return dict(zip(levels, values.mean() + coefficients))


def test_crossed_effects_meet_tolerance_on_weakly_connected_groups(spark, monkeypatch):
    monkeypatch.setattr(effects, "ROWS_PER_SLICE", 4)
    rng = np.random.default_rng(0)
    observations = [
        (10 * group + student, 10 * group + paper, float(group_mean + rng.normal()))
        for group, group_mean in enumerate([5, 95, 50])
        for student in range(8)
        for paper in range(6)
    ] + [(0, 10, 40.0), (99, 99, 0.0)]
    df = create_df_with_line_id(
        spark,
        [*observations, (0, None, 1.0), (0, 1, None)],
        "s int, p int, value double",
    )
    effects_df = effects.crossed_effects(
        df, "s", "p", "value", penalty=0.5, relative_error=1e-6
    )
    actual = {
        (int(row.factor == "p"), int(row.id)): row.adjusted
        for row in effects_df.collect()
    }
    assert actual == pytest.approx(_solve_normal_equations(observations, 0.5), rel=1e-6)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_adjusted_marks_match_exact_solution_within_tolerance(request, spark, data):
    folder = request.getfixturevalue(data)
    with connect_duckdb(folder) as connection:
        query = f"WITH {MARKS_CTES} SELECT student_id, paper_id, marks FROM clean WHERE paper_id NOTNULL"
        observations = connection.sql(query).fetchall()
    rows = queries.student_paper_effects(spark, folder).collect()
    actual = {
        (int(row.entity == "paper"), row.entity_id): row.adjusted_mark for row in rows
    }
    assert actual == pytest.approx(
        _solve_normal_equations(observations, 5) if observations else {}, rel=1e-3
    )
    assert sum(row.mark_rows for row in rows) == 2 * len(observations)


def test_pooled_model_beats_mean_baseline_on_held_out_marks(spark, larger_data):
    scored = queries.pooled_mark_model(spark, larger_data).toArrow()
    with connect_duckdb(larger_data) as connection:
        connection.register("scored", scored)
        connection.sql(
            f"WITH {MARKS_CTES} FROM clean WHERE isfinite(effort_hours)"
        ).create("finite")
        latest_ids_sql = (
            "SELECT max(line_id) FROM finite GROUP BY student_id HAVING count(*) >= 2"
        )
        assert_same_rows(
            zip(scored["line_id"].to_pylist()),
            connection.sql(latest_ids_sql).fetchall(),
        )
        model_mae, baseline_mae = connection.sql("""
            SELECT avg(abs(marks - predicted_marks)),
                   avg(abs(marks - (
                       SELECT avg(marks) FROM finite ANTI JOIN scored USING (line_id))))
            FROM scored""").fetchall()[0]
    assert model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_pooled_model_predictions_are_in_valid_range(request, spark, data):
    scored = queries.pooled_mark_model(spark, request.getfixturevalue(data)).collect()
    assert all(0 <= row.predicted_marks <= 100 for row in scored)
    assert bool(scored) == (data == "awkward_data")


def test_held_out_marks_do_not_leak_into_saved_model(spark, folder):
    schema = f"{HISTORY_SCHEMA}, paper_id string"
    rows = [
        (f"S{s}", float(p), 10.0 * p + s, f"P{p}")
        for s in range(6)
        for p in range(s + 1)
    ]
    clean_df = create_df_with_line_id(spark, rows, schema)
    first_run = models.train_and_evaluate(clean_df, folder / "first")
    is_held_out = F.col("line_id").isin(
        [row.line_id for row in first_run.scored.collect()]
    )
    altered_df = clean_df.withColumn(
        "marks", F.when(is_held_out, 0.0).otherwise(F.col("marks"))
    )
    second_run = models.train_and_evaluate(altered_df, folder / "second")
    assert collect_sorted_rows(first_run.scored.drop("marks")) == collect_sorted_rows(
        second_run.scored.drop("marks")
    )
    assert first_run.model_error < first_run.baseline_error

    unseen_df = create_df_with_line_id(spark, [("new", 1000.0, None, None)], schema)
    assert (
        models.PooledModel.load(folder / "first")
        .score(unseen_df)
        .first()
        .predicted_marks
        == 100
    )
