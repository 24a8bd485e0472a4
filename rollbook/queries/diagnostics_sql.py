"""DuckDB reference SQL for the diagnostic queries that have exact results."""

from rollbook.queries.shared_sql import (
    MARK_SOURCE_COLUMNS,
    MARKS_CTES,
    STUDENT_SOURCE_COLUMNS,
    strip_whitespace,
)

RULE_SET_DISAGREEMENT = f"""
    WITH {MARKS_CTES},
    causes AS (
        SELECT *,
               CASE WHEN line_id > min(line_id) OVER (PARTITION BY student_id, paper_id)
                    THEN 'repeated pair' WHEN orphan THEN 'unknown student' END AS by_quarantine,
               CASE WHEN incomplete THEN 'missing value'
                    WHEN isinf(effort_hours) OR effort_hours != floor(effort_hours)
                    THEN 'hours not whole' END AS by_audit
        FROM valid)
    SELECT line_id, student_id, paper_id, if(by_audit IS NULL, 'audit', 'quarantine') AS kept_by,
           coalesce(by_audit, by_quarantine) AS cause
    FROM causes WHERE (by_audit IS NULL) != (by_quarantine IS NULL)"""

CLEANING_FUNNEL = f"""
    WITH {MARKS_CTES},
    stages(stage_no, stage, row_count, students) AS (
        SELECT 0, 'raw', count(*), count(DISTINCT student_id) FROM performance
        UNION ALL SELECT 1, 'marks in range', count(*), count(DISTINCT student_id)
            FROM judged WHERE NOT bad_marks
        UNION ALL SELECT 2, 'hours not negative', count(*), count(DISTINCT student_id) FROM valid
        UNION ALL SELECT 3, 'first per pair', count(*), count(DISTINCT student_id) FROM first_valid
        UNION ALL SELECT 4, 'known student', count(*), count(DISTINCT student_id) FROM clean
        UNION ALL SELECT 5, 'joined', count(*), count(DISTINCT student_id) FROM fact)
    SELECT stage_no, stage, row_count,
           row_count - lag(row_count, 1, row_count) OVER (ORDER BY stage_no) AS row_change, students
    FROM stages"""

ORPHAN_CAUSES = f"""
    WITH {MARKS_CTES},
    orphans AS (
        SELECT student_id, count(*) AS mark_rows, min(line_id) AS first_line_id
        FROM judged WHERE orphan AND student_id IS NOT NULL GROUP BY student_id),
    spellings AS (
        SELECT upper({strip_whitespace("student_id")}) AS tidy_id, arg_min(student_id, line_id) AS known_id
        FROM complete_students GROUP BY tidy_id)
    SELECT orphans.*,
           CASE WHEN student_id IN (SELECT student_id FROM student_counseling)
                THEN 'incomplete student' WHEN known_id IS NOT NULL THEN 'spelling'
                ELSE 'unknown' END AS cause,
           if(student_id IN (SELECT student_id FROM student_counseling), NULL, known_id)
               AS suggested_id
    FROM orphans LEFT JOIN spellings ON tidy_id = upper({strip_whitespace("student_id")})"""

JOIN_FANOUT = f"""
    WITH {MARKS_CTES},
    factors AS (
        SELECT student_id, count(DISTINCT line_id) AS counseling_rows, count(*) AS factor
        FROM complete_students
        LEFT JOIN (SELECT DISTINCT department_id, department_name FROM department_info)
            ON department_id = department_admission
        GROUP BY student_id)
    SELECT student_id, count(*) AS clean_rows, counseling_rows, factor,
           count(*) * (factor - 1) AS surplus_rows
    FROM clean JOIN factors USING (student_id) WHERE factor > 1
    GROUP BY student_id, counseling_rows, factor"""

DUPLICATE_PAIR_CONFLICTS = f"""
    WITH {MARKS_CTES}
    SELECT min(line_id) AS first_line_id, student_id, paper_id, count(*) AS row_count,
           count(DISTINCT (marks, effort_hours)) AS versions,
           if(versions = 1, 'copy', 'conflict') AS kind, count(*) FILTER (sound) AS valid_rows,
           min(line_id) FILTER (sound) AS first_valid_line_id,
           max(marks) FILTER (sound) - min(marks) FILTER (sound) AS mark_spread
    FROM (SELECT *, NOT bad_marks AND NOT bad_hours AS sound FROM judged WHERE repeated)
    GROUP BY student_id, paper_id"""

EXCEPTION_RATES_BY_DEPARTMENT = f"""
    WITH {MARKS_CTES},
    homes AS (
        SELECT student_id, first(department_admission ORDER BY line_id) AS admission
        FROM student_counseling GROUP BY student_id)
    SELECT coalesce(admission, '(none)') AS department_id, count(*) AS mark_rows,
           count(*) FILTER (judged.bad_marks) AS bad_marks,
           count(*) FILTER (judged.bad_hours) AS bad_hours,
           count(*) FILTER (repeated) AS repeated_rows, count(*) FILTER (orphan) AS orphan_rows,
           count(*) FILTER (judged.bad_marks OR judged.bad_hours OR repeated OR orphan)
               AS failing_rows,
           failing_rows / mark_rows AS failing_share
    FROM judged LEFT JOIN homes USING (student_id) GROUP BY department_id"""

NORMALISATION_LOSSES = """
    WITH spellings AS (
        SELECT paper_id, column_name, spelling, line_id,
               first_value(spelling) OVER (PARTITION BY paper_id, column_name ORDER BY line_id)
                   AS kept_value,
               count(spelling) OVER (PARTITION BY paper_id, column_name, spelling) AS uses
        FROM student_performance, LATERAL (VALUES
            ('paper_name', paper_name), ('semster_name', semster_name)) cells(column_name, spelling)
        WHERE paper_id IS NOT NULL)
    SELECT paper_id, column_name, kept_value,
           first(spelling ORDER BY uses DESC, line_id) AS commonest_value, count(*) AS row_count,
           count(*) FILTER (spelling IS DISTINCT FROM kept_value) AS changed_rows,
           count(DISTINCT spelling) AS distinct_values
    FROM spellings GROUP BY paper_id, column_name, kept_value HAVING changed_rows > 0"""

_PROFILED_TABLES = {
    "department_info": ("department_info", "department_id, department_name, doe"),
    "employee_info": (
        "employee_info",
        "employee_id, employee_name, email, department_id",
    ),
    "student_counseling": ("student_counseling", STUDENT_SOURCE_COLUMNS),
    "student_performance": ("performance", MARK_SOURCE_COLUMNS),
}


def _column_profile_sql(table: str, relation: str, column: str) -> str:
    blank_expr = "NULL"
    padded_expr = "NULL"
    max_length_expr = "NULL"
    if column not in ("marks", "effort_hours"):
        blank_expr = f"count(*) FILTER ({strip_whitespace(column)} = '')"
        padded_expr = (
            f"count(*) FILTER ({strip_whitespace(column)} NOT IN ('', {column}))"
        )
        max_length_expr = f"max(length({column}))"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           coalesce(max(uses), 0) AS top_count, {blank_expr} AS blank_count, {padded_expr} AS padded_count,
           {max_length_expr} AS max_length
    FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS uses FROM {relation})"""


COLUMN_PROFILE = f"WITH {MARKS_CTES} " + " UNION ALL ".join(
    _column_profile_sql(table, relation, column)
    for table, (relation, columns) in _PROFILED_TABLES.items()
    for column in columns.split(", ")
)

COLLATION_DUPLICATES = """
    WITH checked(table_name, column_name, spelling, line_id) AS (
        SELECT 'reg_departments', 'department_name', department_name, line_id FROM reg_departments
        UNION ALL SELECT 'employee_info', 'employee_id', employee_id, line_id FROM employee_info
        UNION ALL SELECT 'employee_info', 'employee_name', employee_name, line_id FROM employee_info
        UNION ALL
        SELECT 'student_counseling', 'student_id', student_id, line_id FROM student_counseling)
    SELECT table_name, column_name, min(line_id) AS first_line_id,
           arg_min(spelling, line_id) AS first_spelling, count(*) AS row_count,
           count(DISTINCT spelling) AS spellings
    FROM checked
    GROUP BY table_name, column_name, rtrim(lower(strip_accents(spelling)), ' ')
    HAVING spellings > 1"""

DUPLICATE_CLUSTERS = """
    WITH RECURSIVE ties AS (
        SELECT line_id, min(line_id) OVER (PARTITION BY employee_id) AS other
        FROM employee_info WHERE employee_id IS NOT NULL
        UNION
        SELECT line_id, min(line_id) OVER (PARTITION BY email)
        FROM employee_info WHERE email IS NOT NULL),
    links AS (SELECT line_id, other FROM ties UNION SELECT other, line_id FROM ties),
    reached AS (
        SELECT line_id, line_id AS origin FROM ties GROUP BY line_id HAVING min(other) = line_id
        UNION
        SELECT other, origin FROM reached JOIN links USING (line_id) WHERE other > origin)
    SELECT line_id, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_rows
    FROM reached GROUP BY line_id QUALIFY cluster_rows > 1"""
