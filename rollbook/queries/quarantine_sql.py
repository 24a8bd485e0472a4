"""DuckDB reference SQL defining the expected results of the quarantine queries."""

from rollbook.queries.shared_sql import (
    MARK_SOURCE_COLUMNS,
    MARKS_CTES,
    STUDENT_SOURCE_COLUMNS,
)

_DUPLICATE_PAIR_REASON = "'Duplicate (''Student_ID'', ''Paper_ID'')'"
_UNKNOWN_STUDENT_REASON = "'FK Student_ID->Student_ID missing'"

_DEPARTMENT_VIOLATIONS = """
    departments AS (
        SELECT *, count(*) OVER (PARTITION BY department_id) > 1 AS repeated_id,
               count(*) OVER (PARTITION BY department_name) > 1 AS repeated_name,
               (department_id || department_name || doe) IS NULL AS incomplete,
               line_id = min(line_id) OVER (PARTITION BY department_id, department_name) AS kept
        FROM department_info)"""

QUARANTINE_ETL = f"WITH {MARKS_CTES} SELECT * FROM fact"

FACT_WITH_DEPARTMENTS = f"""
    WITH {MARKS_CTES}, {_DEPARTMENT_VIOLATIONS}
    SELECT fact.*, d.line_id AS department_line_id, department_name, doe
    FROM fact LEFT JOIN departments d ON d.kept AND d.department_id = department_admission"""

FACT_SINGLE_MATCH = f"""
    SELECT * FROM ({FACT_WITH_DEPARTMENTS})
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY student_line_id, department_line_id) = 1"""

QUARANTINE_PERFORMANCE = f"""
    WITH {MARKS_CTES}
    SELECT min(line_id) AS line_id, {MARK_SOURCE_COLUMNS}, reason
    FROM judged, LATERAL (VALUES
        (bad_marks, 'Marks outside range'), (bad_hours, 'Effort_Hours negative or null'),
        (repeated, {_DUPLICATE_PAIR_REASON}), (orphan, {_UNKNOWN_STUDENT_REASON})) checks(fails, reason)
    WHERE fails GROUP BY ALL"""

QUARANTINE_STUDENTS = f"""
    WITH {MARKS_CTES}
    SELECT min(line_id) AS line_id, {STUDENT_SOURCE_COLUMNS}, 'Null values present' AS reason
    FROM student_counseling ANTI JOIN complete_students USING (line_id) GROUP BY ALL
    UNION ALL
    SELECT min(line_id), {STUDENT_SOURCE_COLUMNS}, 'FK Department_Admission->Department_ID missing'
    FROM student_counseling ANTI JOIN department_info ON department_admission = department_id
    GROUP BY ALL"""

QUARANTINE_DEPARTMENTS = f"""
    WITH {_DEPARTMENT_VIOLATIONS}
    SELECT min(line_id) AS line_id, department_id, department_name, doe, reason,
           arg_min(kept, line_id) AS kept
    FROM departments, LATERAL (VALUES
        (repeated_id, 'Duplicate Department_ID'), (repeated_name, 'Duplicate Department_Name'),
        (incomplete, 'Null values present')) checks(fails, reason)
    WHERE fails GROUP BY ALL"""

QUARANTINE_EMPLOYEES = """
    WITH failing AS (
        SELECT *, 1 AS check_no, 'Duplicate Employee_ID' AS reason FROM employee_info
        QUALIFY count(*) OVER (PARTITION BY employee_id) > 1
        UNION ALL
        SELECT *, 2, 'Duplicate Email' FROM employee_info
        QUALIFY count(*) OVER (PARTITION BY email) > 1
        UNION ALL
        SELECT *, 3, 'Null values present' FROM employee_info
        WHERE employee_id IS NULL OR department_id IS NULL
        UNION ALL
        SELECT *, 4, 'FK Department_ID->Department_ID missing'
        FROM employee_info ANTI JOIN department_info USING (department_id))
    SELECT row_number() OVER (ORDER BY check_no, min(line_id)) - 1 AS report_position,
           min(line_id) AS line_id, employee_id, employee_name, email, department_id, reason
    FROM failing GROUP BY employee_id, employee_name, email, department_id, check_no, reason"""

CLEAN_PERFORMANCE = f"WITH {MARKS_CTES} SELECT * FROM clean"

CLEAN_STUDENTS = (
    f"WITH {MARKS_CTES} SELECT line_id, {STUDENT_SOURCE_COLUMNS} FROM complete_students"
)

CHECK_STATUS = f"""
    WITH {MARKS_CTES}, {_DEPARTMENT_VIOLATIONS},
    counts(dataset, check_name, offending_rows) AS (
        SELECT 'departments', 'Duplicate Department_ID', count(*) FROM departments WHERE repeated_id
        UNION ALL SELECT 'departments', 'Duplicate Department_Name', count(*)
            FROM departments WHERE repeated_name
        UNION ALL SELECT 'departments', 'Null values present', count(*)
            FROM departments WHERE incomplete
        UNION ALL SELECT 'students', 'Null values present', count(*)
            FROM student_counseling ANTI JOIN complete_students USING (line_id)
        UNION ALL SELECT 'students', 'FK Department_ID->Department_ID missing', NULL
        UNION ALL SELECT 'performance', 'Marks outside range', count(*) FROM judged WHERE bad_marks
        UNION ALL SELECT 'performance', 'Effort_Hours negative or null', count(*)
            FROM judged WHERE bad_hours
        UNION ALL SELECT 'performance', {_DUPLICATE_PAIR_REASON}, count(*) FROM judged WHERE repeated
        UNION ALL SELECT 'performance', {_UNKNOWN_STUDENT_REASON}, count(*) FROM judged WHERE orphan)
    SELECT dataset, check_name,
           CASE sign(offending_rows) WHEN 0 THEN 'OK' WHEN 1 THEN 'EXC' ELSE 'SKIP' END AS status,
           offending_rows
    FROM counts"""

CHECK_UNIQUE_STUDENTS = f"""
    SELECT line_id, {STUDENT_SOURCE_COLUMNS}, count(*) OVER (PARTITION BY student_id) AS group_rows,
           'Duplicate Student_ID' AS reason
    FROM student_counseling QUALIFY group_rows > 1"""

CHECK_NULLS = f"""
    WITH {MARKS_CTES}
    SELECT line_id, {MARK_SOURCE_COLUMNS}, 'Null values present' AS reason FROM judged WHERE incomplete"""

CHECK_NONNEG = f"""
    WITH {MARKS_CTES}
    SELECT line_id, {MARK_SOURCE_COLUMNS}, 'Effort_Hours negative or null' AS reason
    FROM judged WHERE bad_hours"""

CHECK_UNIQUE_COMPOSITE = f"""
    WITH {MARKS_CTES}
    SELECT line_id, {MARK_SOURCE_COLUMNS}, {_DUPLICATE_PAIR_REASON} AS reason FROM judged WHERE repeated"""

CHECK_FOREIGN_KEY = f"""
    WITH {MARKS_CTES}
    SELECT line_id, {MARK_SOURCE_COLUMNS}, {_UNKNOWN_STUDENT_REASON} AS reason
    FROM performance ANTI JOIN student_counseling USING (student_id)"""

CHECK_RANGE_BOUNDS = f"""
    WITH {MARKS_CTES}
    SELECT line_id, rule_name, if(rule_name = 'lower_only', effort_hours, marks) AS checked_value,
           if(rule_name = 'lower_only', 'Effort_Hours', 'Marks') || ' outside range' AS reason
    FROM performance, LATERAL (VALUES
        ('both', marks >= 0 AND marks <= 100), ('left', marks >= 0 AND marks < 100),
        ('right', marks > 0 AND marks <= 100), ('neither', marks > 0 AND marks < 100),
        ('upper_only', marks <= 100), ('lower_only', effort_hours >= 0),
        ('unbounded', true)) rules(rule_name, passes)
    WHERE passes IS NOT TRUE"""

DUPLICATE_VALUES = """
    WITH checked(table_name, column_name, repeated_value, line_id) AS (
        SELECT 'department_info', 'department_id', department_id, line_id FROM department_info
        UNION ALL
        SELECT 'department_info', 'department_name', department_name, line_id FROM department_info
        UNION ALL SELECT 'employee_info', 'employee_id', employee_id, line_id FROM employee_info
        UNION ALL SELECT 'employee_info', 'email', email, line_id FROM employee_info
        UNION ALL
        SELECT 'student_counseling', 'student_id', student_id, line_id FROM student_counseling)
    SELECT table_name, column_name, repeated_value, count(*) AS occurrences,
           min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM checked GROUP BY ALL HAVING count(*) > 1"""

DISTINCT_ROWS = f"""
    WITH {MARKS_CTES}
    SELECT min(line_id) AS line_id, {MARK_SOURCE_COLUMNS}, count(*) AS copies
    FROM performance GROUP BY ALL"""

LEFT_JOIN_SUFFIXED = """
    SELECT e.*, d.line_id AS line_id_dept, department_name, doe
    FROM employee_info e
    LEFT JOIN department_info d ON e.department_id IS NOT DISTINCT FROM d.department_id"""
