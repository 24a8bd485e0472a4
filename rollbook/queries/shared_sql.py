"""DuckDB SQL fragments shared by the reference queries."""

from rollbook.functions.text import NULL_TOKENS

MARK_SOURCE_COLUMNS = (
    "student_id, semster_name, paper_id, paper_name, marks, effort_hours"
)
STUDENT_SOURCE_COLUMNS = (
    "student_id, doa, dob, department_choices, department_admission"
)


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def is_integer(text: str) -> str:
    """Build a predicate that checks whether ``text`` represents an integer."""
    return rf"regexp_full_match({text}, '[ \t]*[+-]?[0-9]+[ \t]*')"


def parse_number(text: str) -> str:
    """Build an expression that parses ``text`` as a double, or yields null if it is not numeric."""
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DOUBLE), NULL)"
    )


def parse_date(text: str, pattern: str = "M/d/yyyy") -> str:
    """Build an expression that strictly parses a date in one of three formats (null if invalid)."""
    regex, strptime_format = {
        "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
        "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    }[pattern]
    matches_format = (
        f"regexp_full_match({text}, '{regex}') AND NOT contains({text}, '0000')"
    )
    return (
        f"if({matches_format}, try_strptime({text}, '{strptime_format}')::DATE, NULL)"
    )


# CTEs that normalise NaN to null, flag invalid marks, clean them and build the fact table.
MARKS_CTES = f"""
    performance AS (
        SELECT * REPLACE (if(isnan(marks), NULL, marks) AS marks,
                          if(isnan(effort_hours), NULL, effort_hours) AS effort_hours)
        FROM student_performance),
    complete_students AS (
        SELECT * FROM student_counseling WHERE COLUMNS(* EXCLUDE recorded_at) IS NOT NULL),
    judged AS (
        SELECT *, (marks BETWEEN 0 AND 100) IS NOT TRUE AS bad_marks,
               (effort_hours >= 0) IS NOT TRUE AS bad_hours,
               (student_id || semster_name || paper_id || paper_name || marks || effort_hours)
                   IS NULL AS incomplete,
               count(*) OVER (PARTITION BY student_id, paper_id) > 1 AS repeated,
               (student_id IN (SELECT student_id FROM complete_students)) IS NOT TRUE AS orphan
        FROM performance),
    valid AS (SELECT * FROM judged WHERE NOT bad_marks AND NOT bad_hours),
    first_valid AS (
        SELECT * FROM valid
        QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id, paper_id)),
    clean AS (SELECT line_id, {MARK_SOURCE_COLUMNS} FROM first_valid WHERE NOT orphan),
    fact AS (
        SELECT clean.*, s.line_id AS student_line_id,
               doa, dob, department_choices, department_admission
        FROM clean JOIN complete_students s USING (student_id))"""

# Aggregates for the least-squares regression of marks on effort hours.
REGRESSION_AGGREGATES = """
    count(*) AS history_rows,
    if(min(effort_hours) = max(effort_hours), 0, regr_slope(marks, effort_hours)) AS slope,
    avg(marks) - slope * avg(effort_hours) AS intercept"""

# CTEs that decode uploaded CSV files and parse them into headers, records and cell values.
UPLOADS_CTES = rf"""
    files AS (
        SELECT file_id, dataset, try(decode(file_bytes)) AS utf8,
               if(utf8 IS NULL, 'latin-1', 'utf-8') AS file_encoding,
               coalesce(regexp_replace(utf8, '^\x{{FEFF}}', ''), array_to_string(
                   [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')],
                   '')) AS content
        FROM csv_uploads),
    tokens AS (
        SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT file_id, regexp_extract_all(
                  content || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS found FROM files)),
    token_lines AS (
        SELECT *, count(*) FILTER (token LIKE '%' || chr(10)) OVER (
                      PARTITION BY file_id ORDER BY place
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line,
               regexp_replace(token, '(,|\r?\n)$', '') AS raw
        FROM tokens),
    fields AS (
        SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 2 AS record_no,
               row_number() OVER (PARTITION BY file_id, line ORDER BY place)::INT - 1 AS column_no,
               if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS field
        FROM (SELECT * FROM token_lines
              QUALIFY raw != '' OR count(*) OVER (PARTITION BY file_id, line) > 1)),
    headers AS (
        SELECT file_id, column_no, {strip_whitespace("field")} AS name FROM fields WHERE record_no = -1),
    records AS (
        SELECT DISTINCT file_id, dataset, file_encoding, record_no
        FROM fields JOIN files USING (file_id) WHERE record_no >= 0),
    cells AS (
        SELECT records.*, column_no, name, if(field IN {('', *NULL_TOKENS)}, NULL, field) AS cell
        FROM records JOIN headers USING (file_id)
        LEFT JOIN fields USING (file_id, record_no, column_no))"""


def cell_by_header(*headers: str) -> str:
    """Build an aggregate over a record's ``cells`` that gets the first matching header's value."""
    rank = f"list_position({list(headers)}, name)"
    return f"first(cell ORDER BY {rank}, column_no) FILTER ({rank} > 0)"


UPLOADED_MARKS_CTE = f"""
    uploaded_marks AS (
        SELECT file_id, record_no, {cell_by_header("Student_ID")} AS student_id,
               {cell_by_header("Semster_Name", "Semester_Name")} AS semester_name,
               {cell_by_header("Paper_ID")} AS paper_id, {cell_by_header("Paper_Name")} AS paper_name,
               {cell_by_header("Marks")} AS marks, {cell_by_header("Effort_Hours")} AS effort_hours
        FROM cells WHERE dataset = 'performance' GROUP BY file_id, record_no)"""
