"""DuckDB reference SQL for the audit queries."""

from rollbook.queries.shared_sql import (
    MARKS_CTES,
    parse_date,
    is_integer,
    parse_number,
    strip_whitespace,
)

_ROW_INDEX = "row_number() OVER (ORDER BY line_id) - 1 AS row_index"
_ENTRY = "row_index, column_name, issue_type, details"
_FINDINGS = "findings(found, column_name, issue_type, details) WHERE found"


def performance_ledger_sql(relation: str) -> str:
    """Build the exception ledger SQL for a marks relation. NaN must already be replaced by null."""
    return f"""
    SELECT {_ENTRY}
    FROM (SELECT *, {_ROW_INDEX}, count(*) OVER (PARTITION BY student_id, paper_id) AS copies,
                 'Effort_Hours=' || coalesce(effort_hours::VARCHAR, 'nan') AS hours_text
          FROM {relation}),
    LATERAL (VALUES
        ((student_id || semster_name || paper_id || paper_name || marks || effort_hours) IS NULL,
         '(row)', 'Missing', 'Missing values in row'),
        ((marks BETWEEN 0 AND 100) IS NOT TRUE, 'Marks', 'Out-of-Range',
         'Marks=' || coalesce(marks::VARCHAR, 'nan') || ' not in [0,100]'),
        (isfinite(effort_hours) IS NOT TRUE, 'Effort_Hours', 'Invalid Type',
         hours_text || ' not integer'),
        (isfinite(effort_hours) AND (effort_hours < 0 OR effort_hours != floor(effort_hours)),
         'Effort_Hours', 'Out-of-Range', hours_text || ' must be integer >= 0'),
        (copies > 1, 'Student_ID,Paper_ID', 'Duplicate Pair',
         '(' || coalesce('''' || student_id || '''', 'None') || ', '
             || coalesce('''' || paper_id || '''', 'None') || ') appears more than once')
    ) {_FINDINGS}"""


def _department_ledger_sql(year_expr: str, null_label: str) -> str:
    """Build the department ledger SQL, where ``year_expr`` gives the founding year as a string."""
    return f"""
    SELECT {_ENTRY}
    FROM (SELECT department_id AS id, department_name AS name, {year_expr} AS founded, {_ROW_INDEX},
                 count(*) OVER (PARTITION BY department_id) AS id_rows,
                 count(*) OVER (PARTITION BY department_name) AS name_rows
          FROM department_info),
    LATERAL (VALUES
        (id IS NULL, 'Department_ID', 'Missing', 'null value'),
        (name IS NULL, 'Department_Name', 'Missing', 'null value'),
        (founded IS NULL, 'DOE', 'Missing', 'null value'),
        (id_rows > 1, 'Department_ID', 'Duplicate Key', 'Department_ID=' || coalesce(id, 'None')),
        (name_rows > 1, 'Department_Name', 'Duplicate Value',
         'Department_Name=' || coalesce(name, 'None')),
        (NOT {is_integer("founded")}, 'DOE', 'Invalid Type', 'DOE=' || founded || ' (not integer)'),
        (founded IS NULL OR {is_integer("founded")} AND {parse_number("founded")} < 1900, 'DOE',
         'Out-of-Range', 'DOE=' || coalesce(founded, '{null_label}') || ' (must be >=1900)')
    ) {_FINDINGS}"""


AUDIT_ETL = f"""
    WITH {MARKS_CTES}
    SELECT {_ROW_INDEX}, line_id, student_id, semster_name AS semester_name, paper_id, paper_name,
           marks, effort_hours
    FROM valid
    WHERE NOT incomplete AND isfinite(effort_hours) AND effort_hours = floor(effort_hours)"""

AUDIT_PERFORMANCE = f"WITH {MARKS_CTES} {performance_ledger_sql('performance')}"

AUDIT_COUNSELING = f"""
    WITH admissions AS (
        SELECT {_ROW_INDEX}, {strip_whitespace("department_admission")} AS given,
               coalesce(given, 'None') AS shown
        FROM student_counseling)
    SELECT row_index, 'Department_Admission' AS column_name, 'Missing' AS issue_type,
           'Department_Admission is required' AS details
    FROM admissions WHERE coalesce(given, '') = ''
    UNION ALL
    SELECT row_index, 'Department_Admission', 'FK Violation',
           'Department_Admission=' || shown || ' not in Department_Information.Department_ID'
    FROM admissions ANTI JOIN department_info ON shown = department_id
    WHERE shown != '' AND (SELECT count(department_id) FROM department_info) > 0"""

AUDIT_DEPARTMENTS = _department_ledger_sql(f"year({parse_date('doe')})::VARCHAR", "nan")

EXCEPTION_SUMMARY = f"""
    SELECT 'Department_Information' AS dataset, count(*) AS exceptions
    FROM ({_department_ledger_sql("doe", "None")})
    UNION ALL SELECT 'Employee_Information', 0
    UNION ALL SELECT 'Student_Counceling_Information', count(*) FROM ({AUDIT_COUNSELING})
    UNION ALL SELECT 'Student_Performance_Data', count(*) FROM ({AUDIT_PERFORMANCE})"""


def _missing_cells_sql(table: str, relation: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, row_index, column_name, 'Missing' AS issue_type,
           'null value' AS details
    FROM (SELECT {_ROW_INDEX}, COLUMNS(lambda c: c NOT IN ('line_id', 'recorded_at')) IS NULL
          FROM {relation})
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE row_index))) WHERE missing"""


AUDIT_MISSING_CELLS = f"""
    WITH {MARKS_CTES} {_missing_cells_sql("employee_info", "employee_info")}
    UNION ALL {_missing_cells_sql("student_counseling", "student_counseling")}
    UNION ALL {_missing_cells_sql("student_performance", "performance")}"""

AUDIT_TEXT_MEASURES = f"""
    SELECT {_ENTRY}
    FROM (SELECT {_ROW_INDEX}, {parse_number("mark")} AS mark_value,
                 if({is_integer("hours")}, {parse_number("hours")}, NULL) AS hours_value,
                 'Marks=' || coalesce(mark, 'None') AS mark_text,
                 'Effort_Hours=' || coalesce(hours, 'None') AS hours_text
          FROM reg_marks),
    LATERAL (VALUES
        (mark_value IS NULL, 'Marks', 'Invalid Type', mark_text || ' not numeric'),
        (mark_value NOT BETWEEN 0 AND 100, 'Marks', 'Out-of-Range', mark_text || ' not in [0,100]'),
        (hours_value IS NULL, 'Effort_Hours', 'Invalid Type', hours_text || ' not integer'),
        (hours_value < 0, 'Effort_Hours', 'Out-of-Range', hours_text || ' must be integer >= 0')
    ) {_FINDINGS}"""
