"""DuckDB reference SQL defining the expected streaming results once all input is processed."""

from rollbook.queries.shared_sql import (
    REGRESSION_AGGREGATES,
    MARKS_CTES,
    UPLOADED_MARKS_CTE,
    UPLOADS_CTES,
)

STREAM_INGEST_UPLOADS = f"""
    WITH {UPLOADS_CTES}, {UPLOADED_MARKS_CTE},
    loaded AS (
        SELECT file_name, min(file_id) AS file_id, count(*) AS times_sent FROM csv_uploads
        WHERE dataset = 'performance' AND octet_length(file_bytes) > 0 GROUP BY file_name)
    SELECT file_name, file_id, times_sent, count(record_no) AS records,
           count(record_no) - count(student_id || paper_id || marks || effort_hours)
               AS incomplete_records
    FROM loaded LEFT JOIN uploaded_marks USING (file_id) GROUP BY ALL"""

STREAM_QUARANTINE_ROWS = f"""
    WITH {MARKS_CTES}
    SELECT line_id, student_id, paper_id, marks, effort_hours, reason
    FROM judged, LATERAL (VALUES
        (bad_marks, 'Marks outside range'), (bad_hours, 'Effort_Hours negative or null'),
        (orphan, 'FK Student_ID->Student_ID missing')) checks(fails, reason)
    WHERE fails"""

STREAM_CLEAN_PERFORMANCE = f"WITH {MARKS_CTES} SELECT * FROM clean"

STREAM_DAILY_CHECK_STATUS = f"""
    WITH {MARKS_CTES}
    SELECT recorded_at::DATE AS recorded_day, count(*) AS row_count,
           count(*) FILTER (judged.bad_marks) AS bad_marks,
           count(*) FILTER (judged.bad_hours) AS bad_hours,
           count(*) FILTER (incomplete) AS null_rows,
           if(bool_or(judged.bad_marks OR judged.bad_hours OR incomplete), 'EXC', 'OK') AS status
    FROM judged WHERE recorded_at IS NOT NULL GROUP BY recorded_day"""

STREAM_DUPLICATE_PAIRS = f"""
    WITH {MARKS_CTES}
    SELECT student_id, paper_id, count(*) AS row_count, min(line_id) AS first_line_id,
           max(line_id) AS last_line_id, first(marks ORDER BY line_id) AS first_marks,
           last(marks ORDER BY line_id) AS last_marks
    FROM performance GROUP BY student_id, paper_id HAVING count(*) > 1"""

STREAM_ORPHAN_MARKS = f"""
    WITH {MARKS_CTES},
    registered AS (
        SELECT student_id, min(recorded_at) AS registered_at FROM complete_students GROUP BY ALL)
    SELECT line_id, student_id, if(orphan, 'orphan', 'released') AS status,
           (registered_at::DATE - recorded_at::DATE)::INT AS wait_days
    FROM judged LEFT JOIN registered USING (student_id)
    WHERE orphan OR recorded_at < registered_at"""

STREAM_STUDENT_PREDICTIONS = f"""
    WITH {MARKS_CTES}
    SELECT student_id, history_rows, if(history_rows >= 2, 'ok', 'insufficient history') AS status,
           if(history_rows >= 2, intercept + 10 * slope, NULL) AS prediction
    FROM (SELECT student_id, {REGRESSION_AGGREGATES} FROM valid
          WHERE student_id IS NOT NULL AND isfinite(effort_hours) GROUP BY student_id)"""
