"""DuckDB reference SQL for the analysis queries that have exact results."""

from rollbook.queries.shared_sql import REGRESSION_AGGREGATES, MARKS_CTES

_STATISTICS = """
    column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS maximum"""

_MEASURES = """
    LATERAL (VALUES
        ('marks', marks), ('effort_hours', if(isfinite(effort_hours), effort_hours, NULL))
    ) measures(column_name, x)"""

_FINITE = """
    finite AS (SELECT * FROM clean WHERE isfinite(effort_hours)),
    finite_fact AS (SELECT * FROM fact WHERE isfinite(effort_hours))"""

# Excludes the rounded column because ties may round in either direction.
UNROUNDED_PREDICTIONS = f"""
    WITH {MARKS_CTES}, {_FINITE},
    lines AS (SELECT student_id, {REGRESSION_AGGREGATES} FROM finite_fact GROUP BY student_id)
    SELECT student_id, coalesce(lines.history_rows, 0) AS history_rows,
           if(lines.history_rows >= 2, 'ok', 'insufficient history') AS status,
           if(status = 'ok', intercept + 10 * slope, NULL) AS prediction
    FROM (SELECT DISTINCT student_id FROM student_counseling WHERE student_id IS NOT NULL)
    LEFT JOIN lines USING (student_id)"""

FACT_PREVIEW = f"""
    WITH {MARKS_CTES}
    SELECT row_number() OVER (ORDER BY line_id, student_line_id) - 1 AS row_index, line_id,
           student_line_id, student_id, paper_id, marks, effort_hours, department_admission,
           count(*) OVER () AS total_rows
    FROM fact QUALIFY row_index < 5"""

DESCRIBE_FACT = f"""
    WITH {MARKS_CTES}
    SELECT {_STATISTICS}
    FROM (SELECT column_name, x FROM fact, {_MEASURES}
          UNION ALL VALUES ('marks', NULL), ('effort_hours', NULL))
    GROUP BY column_name"""

DESCRIBE_BY_PAPER = f"""
    WITH {MARKS_CTES}
    SELECT paper_id, {_STATISTICS} FROM clean, {_MEASURES}
    WHERE paper_id IS NOT NULL GROUP BY paper_id, column_name"""

SCATTER_DENSITY = f"""
    WITH {MARKS_CTES}, {_FINITE}
    SELECT floor(effort_hours)::BIGINT AS hours_from, 5 * floor(marks / 5)::BIGINT AS marks_from,
           count(*) AS points
    FROM finite_fact GROUP BY ALL"""

DEPARTMENT_SEMESTER_SUMMARY = f"""
    WITH {MARKS_CTES}, {_FINITE},
    homes AS (
        SELECT student_id, arg_min(department_admission, line_id) AS department_id
        FROM complete_students GROUP BY student_id),
    names AS (
        SELECT department_id, first(department_name ORDER BY line_id) AS department_name
        FROM department_info GROUP BY department_id)
    SELECT department_id, semster_name AS semester_name, department_name, count(*) AS mark_rows,
           count(DISTINCT student_id) AS students, avg(marks) AS mean_marks,
           avg(effort_hours) AS mean_hours
    FROM finite JOIN homes USING (student_id) LEFT JOIN names USING (department_id)
    WHERE semster_name IS NOT NULL GROUP BY ALL"""

FIT_STUDENT_LINES = f"""
    WITH {MARKS_CTES}, {_FINITE}
    SELECT student_id, {REGRESSION_AGGREGATES}, min(effort_hours) = max(effort_hours) AS constant_effort
    FROM finite_fact GROUP BY student_id HAVING count(*) >= 2"""

FIT_PAPER_LINES = f"""
    WITH {MARKS_CTES}, {_FINITE}
    SELECT paper_id, {REGRESSION_AGGREGATES},
           if(min(effort_hours) < max(effort_hours) AND min(marks) < max(marks),
              corr(marks, effort_hours), NULL) AS correlation,
           intercept + 10 * slope AS marks_at_10h
    FROM finite WHERE paper_id IS NOT NULL GROUP BY paper_id HAVING count(*) >= 2"""

PREDICTION_BACKTEST = f"""
    WITH {MARKS_CTES}, {_FINITE},
    tests AS (
        SELECT * FROM finite WINDOW student AS (PARTITION BY student_id)
        QUALIFY count(*) OVER student >= 3 AND line_id = max(line_id) OVER student),
    training AS (SELECT * FROM finite ANTI JOIN tests USING (line_id)),
    own AS (SELECT student_id, {REGRESSION_AGGREGATES}, avg(marks) AS mean FROM training GROUP BY student_id),
    overall AS (SELECT {REGRESSION_AGGREGATES} FROM training),
    errors(model, error) AS (
        SELECT 'student_line', intercept + slope * effort_hours - marks
        FROM tests JOIN own USING (student_id)
        UNION ALL SELECT 'student_mean', mean - marks FROM tests JOIN own USING (student_id)
        UNION ALL SELECT 'global_line',
            (SELECT intercept + slope * tests.effort_hours FROM overall) - marks FROM tests
        UNION ALL VALUES ('student_line', NULL), ('student_mean', NULL), ('global_line', NULL))
    SELECT model, count(error) AS test_rows, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
    FROM errors GROUP BY model"""

ESTIMATE_MISSING_MARKS = f"""
    WITH {MARKS_CTES}, {_FINITE},
    own AS (SELECT student_id, {REGRESSION_AGGREGATES} FROM finite GROUP BY student_id HAVING count(*) >= 2),
    overall AS (SELECT {REGRESSION_AGGREGATES} FROM finite)
    SELECT line_id, student_id, effort_hours, if(slope IS NULL, 'global', 'student') AS basis,
           coalesce(intercept, (SELECT intercept FROM overall))
           + coalesce(slope, (SELECT slope FROM overall)) * effort_hours AS estimate
    FROM performance LEFT JOIN own USING (student_id)
    WHERE marks IS NULL AND effort_hours >= 0 AND isfinite(effort_hours)"""

RESIDUAL_OUTLIERS = f"""
    WITH {MARKS_CTES}, {_FINITE},
    own AS (SELECT student_id, {REGRESSION_AGGREGATES} FROM finite GROUP BY student_id)
    SELECT line_id, student_id, paper_id, marks, intercept + slope * effort_hours AS expected,
           marks - expected AS residual
    FROM finite JOIN own USING (student_id)
    QUALIFY abs(residual) > 1
        AND abs(residual) > 3 * sqrt(avg(residual ** 2) OVER (PARTITION BY student_id))"""
