"""DuckDB reference SQL for the normalisation queries."""

from rollbook.queries.audit_sql import (
    AUDIT_COUNSELING,
    AUDIT_DEPARTMENTS,
    performance_ledger_sql,
)
from rollbook.queries.shared_sql import MARKS_CTES, parse_date

NORM_DEPARTMENTS = f"SELECT * REPLACE ({parse_date('doe')} AS doe) FROM department_info"

NORM_STUDENTS = f"""
    SELECT line_id, student_id, {parse_date("doa")} AS doa FROM student_counseling
    QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id)"""

NORM_ADMISSIONS = """
    SELECT line_id, student_id, department_admission AS department_id FROM student_counseling"""

NORM_PAPERS = """
    SELECT line_id, paper_id, paper_name, semster_name AS semester_name FROM student_performance
    QUALIFY line_id = min(line_id) OVER (PARTITION BY paper_id)"""

NORM_MARKS = f"""
    WITH {MARKS_CTES}
    SELECT line_id, student_id, paper_id, marks AS mark, effort_hours AS hours FROM performance"""

VIEW_DEPARTMENTS = f"SELECT * REPLACE (year(doe)::INT AS doe) FROM ({NORM_DEPARTMENTS})"

VIEW_EMPLOYEES = "SELECT line_id, employee_id, email, department_id FROM employee_info"

VIEW_COUNSELING = f"""
    SELECT a.line_id, a.student_id, NULL::VARCHAR AS department_choices, doa,
           department_id AS department_admission, NULL::VARCHAR AS notes
    FROM ({NORM_ADMISSIONS}) a LEFT JOIN ({NORM_STUDENTS}) s USING (student_id)"""

VIEW_PERFORMANCE = f"""
    SELECT m.line_id, student_id, semester_name, m.paper_id, paper_name, mark AS marks,
           hours AS effort_hours
    FROM ({NORM_MARKS}) m LEFT JOIN ({NORM_PAPERS}) p USING (paper_id)"""

_ENTITY_COLUMNS = {
    "departments": (NORM_DEPARTMENTS, "department_id department_name doe"),
    "employees": (
        "FROM employee_info",
        "employee_id employee_name email department_id",
    ),
    "students": (NORM_STUDENTS, "student_id doa"),
    "admissions": (NORM_ADMISSIONS, "student_id department_id"),
    "performances": (NORM_PAPERS, "paper_id paper_name semester_name"),
    "student_performances": (NORM_MARKS, "student_id paper_id mark hours"),
}

NORMALISE_ALL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM ({subquery})"""
    for table, (subquery, columns) in _ENTITY_COLUMNS.items()
    for column in columns.split()
)

_FLAT_VIEW = (
    f"(SELECT * RENAME (semester_name AS semster_name) FROM ({VIEW_PERFORMANCE}))"
)

NORMALISE_AND_AUDIT = f"""
    SELECT 'Department_Information' AS dataset, count(*) AS exceptions FROM ({AUDIT_DEPARTMENTS})
    UNION ALL SELECT 'Employee_Information', 0
    UNION ALL SELECT 'Student_Counceling_Information', count(*) FROM ({AUDIT_COUNSELING})
    UNION ALL SELECT 'Student_Performance_Data', count(*) FROM ({performance_ledger_sql(_FLAT_VIEW)})"""

DATABASE_NORMALISE_AND_AUDIT = f"""
    SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_index, * FROM ({VIEW_PERFORMANCE})
    WHERE COLUMNS(*) IS NOT NULL AND marks BETWEEN 0 AND 100
      AND effort_hours >= 0 AND isfinite(effort_hours) AND effort_hours = floor(effort_hours)"""
