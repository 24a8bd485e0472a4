"""DuckDB reference SQL for the file ingestion, export and incremental load queries."""

from rollbook.queries.shared_sql import (
    MARK_SOURCE_COLUMNS,
    MARKS_CTES,
    UPLOADED_MARKS_CTE,
    UPLOADS_CTES,
    cell_by_header,
    parse_date,
    is_integer,
    parse_number,
)

_DATE_PATTERNS = ("M/d/yyyy", "d/M/yyyy", "yyyy-MM-dd")

CSV_SCAN = f"WITH {UPLOADS_CTES}, {UPLOADED_MARKS_CTE} SELECT * FROM uploaded_marks"

CSV_ENCODING_FALLBACK = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, record_no, file_encoding, {cell_by_header("Employee_ID")} AS employee_id,
           {cell_by_header("Employee_Name")} AS employee_name, {cell_by_header("Email")} AS email,
           {cell_by_header("Department_ID")} AS department_id
    FROM cells WHERE dataset = 'employees' GROUP BY file_id, record_no, file_encoding"""

CSV_SCAN_TYPED = f"""
    SELECT file_id, record_no, student_id, paper_id, {parse_number("u.marks")} AS marks,
           {parse_number("u.effort_hours")} AS effort_hours,
           (u.marks IS NOT NULL AND {parse_number("u.marks")} IS NULL)::INT
           + (u.effort_hours IS NOT NULL AND {parse_number("u.effort_hours")} IS NULL)::INT
               AS unreadable_cells
    FROM ({CSV_SCAN}) u"""

CSV_INFER_SCHEMA = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, column_no, name AS column_name,
           CASE WHEN count(record_no) = 0 OR count(cell) > count({parse_number("cell")}) THEN 'string'
                WHEN count(TRY_CAST(cell AS BIGINT)) FILTER ({is_integer("cell")}) = count(*)
                THEN 'bigint' ELSE 'double' END AS inferred_type,
           count(record_no) AS records, count(record_no) - count(cell) AS null_count
    FROM headers LEFT JOIN cells USING (file_id, column_no, name) GROUP BY ALL"""


def _inferred_date_sql(column: str) -> str:
    """Build SQL that infers a date format from each file's first value and parses the column."""
    first_value = f"arg_min(s.{column}, record_no) OVER (PARTITION BY file_id)"
    format_cases = " ".join(
        f"WHEN {parse_date(first_value, fmt)} IS NOT NULL THEN '{fmt}'"
        for fmt in _DATE_PATTERNS
    )
    parse_cases = " ".join(
        f"WHEN '{fmt}' THEN {parse_date(f's.{column}', fmt)}" for fmt in _DATE_PATTERNS
    )
    return f"CASE {format_cases} END AS {column}_format, CASE {column}_format {parse_cases} END AS {column}"


CSV_DATE_GUESS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, record_no, student_id, {_inferred_date_sql("doa")}, {_inferred_date_sql("dob")}
    FROM (SELECT file_id, record_no, {cell_by_header("Student_ID")} AS student_id, {cell_by_header("DOA")} AS doa,
                 {cell_by_header("DOB")} AS dob
          FROM cells WHERE dataset = 'students' GROUP BY file_id, record_no) s"""

CSV_FOUNDING_YEARS = rf"""
    WITH {UPLOADS_CTES}
    SELECT file_id, record_no, department_id, department_name,
           if(regexp_full_match(founded, '[1-9]\d{{3}}(\.0)?'),
              make_date(TRY_CAST(founded[:4] AS INT), 1, 1), {parse_date("founded")}) AS doe,
           year(doe)::INT AS doe_year
    FROM (SELECT file_id, record_no, {cell_by_header("Department_ID")} AS department_id,
                 {cell_by_header("Department_Name")} AS department_name, trim({cell_by_header("DOE")}, ' ') AS founded
          FROM cells WHERE dataset = 'departments' GROUP BY file_id, record_no)"""

UPLOAD_CHECK_STATUS = f"""
    WITH {UPLOADS_CTES}, {UPLOADED_MARKS_CTE},
    checks(check_no, check_name, needs) AS (VALUES
        (1, 'Marks outside range', ['Marks']),
        (2, 'Effort_Hours negative or null', ['Effort_Hours']),
        (3, 'Duplicate (''Student_ID'', ''Paper_ID'')', ['Student_ID', 'Paper_ID'])),
    faults AS (
        SELECT file_id, [({parse_number("marks")} BETWEEN 0 AND 100) IS NOT TRUE,
                         ({parse_number("effort_hours")} >= 0) IS NOT TRUE,
                         count(*) OVER (PARTITION BY file_id, student_id, paper_id) > 1] AS fails
        FROM uploaded_marks),
    counted AS (
        SELECT file_id, check_name,
               if(list_has_all(any_value(names), any_value(needs)),
                  count(*) FILTER (fails[check_no]), NULL) AS offending_rows
        FROM csv_uploads JOIN checks ON dataset = 'performance'
        LEFT JOIN (SELECT file_id, list(name) AS names FROM headers GROUP BY ALL) USING (file_id)
        LEFT JOIN faults USING (file_id)
        GROUP BY file_id, check_name)
    SELECT file_id, check_name,
           CASE sign(offending_rows) WHEN 0 THEN 'OK' WHEN 1 THEN 'EXC' ELSE 'SKIP' END AS status,
           offending_rows
    FROM counted"""

INGEST_DATASETS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, dataset,
           CASE WHEN (dataset IN ('departments', 'employees', 'students', 'performance'))
                     IS NOT TRUE THEN 'unknown dataset'
                WHEN octet_length(file_bytes) > 0 THEN 'loaded' ELSE 'missing' END AS status,
           if(status = 'loaded', coalesce(record_count, 0), NULL) AS rows_stored,
           if(status = 'loaded', coalesce(field_count, 0), NULL)::INT AS header_fields,
           if(status = 'loaded', coalesce(null_count, 0), NULL) AS null_cells
    FROM csv_uploads
    LEFT JOIN (SELECT file_id, count(*) AS field_count FROM headers GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, max(record_no) + 1 AS record_count,
                      count(*) - count(cell) AS null_count
               FROM (SELECT * FROM cells
                     QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, name))
               GROUP BY ALL) USING (file_id)"""

CSV_EXPORT_ROUND_TRIP = f"""
    WITH {MARKS_CTES}
    SELECT line_id, nullif(student_id, '') AS student_id, nullif(semster_name, '') AS semster_name,
           nullif(paper_id, '') AS paper_id, nullif(paper_name, '') AS paper_name,
           marks, effort_hours
    FROM performance"""

DATABASE_ROUND_TRIP = f"""
    SELECT line_id, student_id, {parse_date("doa")} AS doa, department_admission
    FROM student_counseling"""

TABLE_APPEND_BY_NAME = f"""
    WITH {MARKS_CTES}
    SELECT delivery, count(*) AS rows_appended,
           (sum(count(*)) OVER (ORDER BY delivery))::BIGINT AS rows_after,
           count(*) - count(marks) AS null_marks, count(*) - count(effort_hours) AS null_hours,
           count(DISTINCT student_id) AS distinct_students
    FROM (SELECT *, coalesce(year(recorded_at), 0)::INT AS delivery FROM performance)
    GROUP BY delivery"""

UPSERT_MARKS = f"""
    WITH {MARKS_CTES},
    stored AS (SELECT * FROM first_valid WHERE (student_id || paper_id) IS NOT NULL),
    updates AS (
        SELECT * FROM ({CSV_SCAN_TYPED})
        WHERE (student_id || paper_id) IS NOT NULL AND marks BETWEEN 0 AND 100 AND effort_hours >= 0
        QUALIFY row_number() OVER (
            PARTITION BY student_id, paper_id ORDER BY file_id DESC, record_no DESC) = 1)
    SELECT student_id, paper_id, coalesce(u.marks, s.marks) AS marks,
           coalesce(u.effort_hours, s.effort_hours) AS effort_hours, file_id,
           CASE WHEN file_id IS NULL THEN 'kept' WHEN line_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM stored s FULL JOIN updates u USING (student_id, paper_id)"""

INCREMENTAL_FACT_REFRESH = f"""
    WITH {MARKS_CTES},
    earlier AS (
        SELECT m.line_id, s.line_id AS student_line_id, student_id, paper_id, marks
        FROM (SELECT * FROM valid WHERE recorded_at < '2021-01-01'
              QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id, paper_id)) m
        JOIN complete_students s USING (student_id) WHERE s.recorded_at < '2021-01-01'),
    later AS (SELECT line_id, student_line_id, student_id, paper_id, marks FROM fact)
    SELECT *, 'inserted' AS effect FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'deleted' FROM (FROM earlier EXCEPT FROM later)"""

_WRITTEN_TEXT = ", ".join(
    f"nullif({column}, '') AS {column}"
    for column in "student_id semster_name paper_id paper_name".split()
    + "doa dob department_choices department_admission".split()
)

CSV_OUTPUTS_IN_ORDER = f"""
    WITH {MARKS_CTES}
    SELECT * REPLACE ({_WRITTEN_TEXT}) FROM (
        SELECT 'transformed' AS output_name,
               row_number() OVER (ORDER BY line_id, student_line_id) - 1 AS row_index,
               * EXCLUDE (line_id, student_line_id)
        FROM fact
        UNION ALL BY NAME
        SELECT 'Student_Performance_Data_cleaned' AS output_name,
               row_number() OVER (ORDER BY line_id) - 1 AS row_index, {MARK_SOURCE_COLUMNS}
        FROM valid
        WHERE NOT incomplete AND isfinite(effort_hours) AND effort_hours = floor(effort_hours))"""
