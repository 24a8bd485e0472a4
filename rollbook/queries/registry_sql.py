"""DuckDB reference SQL defining the expected results of the registry queries."""

from typing import NamedTuple

from rollbook.queries.shared_sql import MARKS_CTES, parse_date, parse_number


class _TableConstraints(NamedTuple):
    """Constraints on an input table. The first entry in ``keys`` is the primary key."""

    required: list[str]
    keys: list[str]
    foreign_keys: list[str]
    lengths: dict[str, int]


_CONSTRAINTS = {
    "reg_departments": _TableConstraints(
        required=["department_id", "department_name"],
        keys=["department_id", "department_name"],
        foreign_keys=[],
        lengths={"department_name": 150},
    ),
    "reg_students": _TableConstraints(
        ["student_id"], keys=["student_id"], foreign_keys=[], lengths={}
    ),
    "reg_papers": _TableConstraints(
        required=["paper_id", "paper_name", "semester_name"],
        keys=["paper_id", "paper_name,semester_name"],
        foreign_keys=[],
        lengths={"paper_name": 150, "semester_name": 40},
    ),
    "reg_employees": _TableConstraints(
        required=["employee_id", "department_id"],
        keys=["employee_id"],
        foreign_keys=["department_id"],
        lengths={},
    ),
    "reg_admissions": _TableConstraints(
        required=["student_id", "department_id"],
        keys=["student_id,department_id"],
        foreign_keys=["student_id", "department_id"],
        lengths={"choice": 20},
    ),
    "reg_marks": _TableConstraints(
        required=["student_id", "paper_id"],
        keys=["student_id,paper_id"],
        foreign_keys=["student_id", "paper_id"],
        lengths={},
    ),
}
_PARENTS = {
    "department_id": "reg_departments",
    "student_id": "reg_students",
    "paper_id": "reg_papers",
}


def _size_limit_checks(table: str) -> list[tuple[str, str, str]]:
    """Return ``(violation, column, predicate)`` for each length or precision limit of a table."""
    limits = _CONSTRAINTS[table].lengths
    checks = [
        ("length", name, f"length({name}) > {max_len}")
        for name, max_len in limits.items()
    ]
    if table == "reg_marks":
        checks += [
            ("precision", n, f"abs({parse_number(n)}) >= 999.995")
            for n in ("mark", "hours")
        ]
    return checks


def _violations_sql(table: str) -> str:
    required, keys, foreign_keys, _ = _CONSTRAINTS[table]
    checks = [
        ("not_null", name, f"{name} IS NULL") for name in required
    ] + _size_limit_checks(table)
    for violation, key in zip(("primary_key", "unique"), keys):
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(","))
        checks.append(
            (violation, key, f"{not_null} AND count(*) OVER (PARTITION BY {key}) > 1")
        )
    for name in foreign_keys:
        has_parent = f"{name} IN (SELECT {name} FROM {_PARENTS[name]})"
        checks.append(
            ("foreign_key", name, f"{name} IS NOT NULL AND ({has_parent}) IS NOT TRUE")
        )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, line_id, '{violation}' AS violation,
                   '{columns}' AS column_names
            FROM (SELECT line_id, {predicate} AS broken FROM {table}) WHERE broken"""
        for violation, columns, predicate in checks
    )


def _rejection_reason_cte(table: str) -> str:
    """Build the ``<table>_judged`` CTE, which adds each row's rejection reason (null if valid)."""
    required, keys, foreign_keys, _ = _CONSTRAINTS[table]
    null_checks = [f"{name} IS NULL" for name in required]
    size_checks = [predicate for _, _, predicate in _size_limit_checks(table)]
    orphan_checks = [
        f"{name} NOT IN (SELECT {name} FROM {_PARENTS[name]}_judged WHERE reason IS NULL)"
        for name in foreign_keys
    ]
    duplicate_checks = [
        f"line_id > min(line_id) OVER (PARTITION BY fault, {key})" for key in keys
    ]
    return f"""
    {table}_judged AS (
        SELECT *, coalesce(fault, if({" OR ".join(duplicate_checks)}, 'duplicate', NULL)) AS reason
        FROM (SELECT *, CASE WHEN {" OR ".join(null_checks)} THEN 'null'
                             WHEN {" OR ".join(size_checks) or "false"} THEN 'size'
                             WHEN {" OR ".join(orphan_checks) or "false"} THEN 'orphan' END AS fault
              FROM {table}))"""


def _accepted_renumberings_sql(key: str) -> str:
    """Build a query for the accepted ``(old_id, new_id)`` key updates of a parent table."""
    existing_ids = f"SELECT {key} FROM {_PARENTS[key]} WHERE {key} IS NOT NULL"
    return f"""
    SELECT * FROM (
        SELECT {key} AS old_id, arg_min(new_{key}, change_id) AS new_id FROM key_changes
        WHERE kind = 'rekey' AND {key} IS NOT NULL AND new_{key} IS NOT NULL GROUP BY {key})
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
        AND old_id IN ({existing_ids}) AND new_id NOT IN ({existing_ids})"""


def _orphan_check_sql(label: str, table: str) -> str:
    keys = _CONSTRAINTS[table].foreign_keys
    has_parents = " AND ".join(
        f"{key} IN (SELECT {key} FROM {_PARENTS[key]})" for key in keys
    )
    return f"""SELECT 'Orphans in {label} - should be 0', 'orphans', count(*)
               FROM {table} WHERE ({has_parents}) IS NOT TRUE"""


def _duplicate_check_sql(label: str, table: str) -> str:
    return f"""SELECT 'Duplicate {label} (blocked by PK) - should be 0', 'groups', count(*)
               FROM (SELECT 1 FROM {table} GROUP BY {_CONSTRAINTS[table].keys[0]} HAVING count(*) > 1)"""


def _uniqueness_check_sql(label: str, table: str) -> str:
    return f"""SELECT 'PK uniqueness - {label}' AS check_name,
                      unnest(['total', 'distinct_ids']) AS metric,
                      unnest([count(*), count(DISTINCT {_CONSTRAINTS[table].keys[0]})]) AS metric_value
               FROM {table}"""


INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _uniqueness_check_sql("departments", "reg_departments"),
        _uniqueness_check_sql("employees", "reg_employees"),
        _uniqueness_check_sql("students", "reg_students"),
        _uniqueness_check_sql("performances", "reg_papers"),
        _orphan_check_sql("employees (dept missing)", "reg_employees"),
        _orphan_check_sql("admissions (student/department missing)", "reg_admissions"),
        _orphan_check_sql("student_performances (student/paper missing)", "reg_marks"),
        _duplicate_check_sql("admissions", "reg_admissions"),
        _duplicate_check_sql("student_performances", "reg_marks"),
    ]
)

VALIDATE_CONSTRAINTS = " UNION ALL ".join(map(_violations_sql, _CONSTRAINTS))

_ROWS_READ = " UNION ALL ".join(
    f"SELECT '{table}', count(*) FROM {table}" for table in _CONSTRAINTS
)

LOAD_CONSTRAINED = f"""
    SELECT table_name, rows_read, count(DISTINCT line_id) AS bad_rows,
           if(sum(count(line_id)) OVER () = 0, rows_read, 0) AS rows_loaded
    FROM ({_ROWS_READ}) inputs(table_name, rows_read)
    LEFT JOIN ({VALIDATE_CONSTRAINTS}) USING (table_name)
    GROUP BY table_name, rows_read"""

LOAD_WITH_REJECTS = f"WITH {', '.join(map(_rejection_reason_cte, _CONSTRAINTS))} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, line_id, reason FROM {table}_judged WHERE reason IS NOT NULL"
    for table in _CONSTRAINTS
)

COERCION_LOSSES = f"""
    WITH typed(table_name, line_id, column_name, target_type, raw_text) AS (
        SELECT 'reg_departments', line_id, 'doe', 'date', doe FROM reg_departments
        UNION ALL SELECT 'reg_employees', line_id, 'dob', 'date', dob FROM reg_employees
        UNION ALL SELECT 'reg_employees', line_id, 'doj', 'date', doj FROM reg_employees
        UNION ALL SELECT 'reg_students', line_id, 'dob', 'date', dob FROM reg_students
        UNION ALL SELECT 'reg_students', line_id, 'doa', 'date', doa FROM reg_students
        UNION ALL SELECT 'reg_marks', line_id, 'mark', 'number', mark FROM reg_marks
        UNION ALL SELECT 'reg_marks', line_id, 'hours', 'number', hours FROM reg_marks)
    SELECT * FROM typed
    WHERE raw_text IS NOT NULL AND if(target_type = 'date',
        {parse_date("raw_text", "yyyy-MM-dd")} IS NULL, {parse_number("raw_text")} IS NULL)"""

_STUDENT_ROWS = """
    student_rows AS (
        SELECT 'reg_students' AS table_name, line_id, student_id FROM reg_students
        UNION ALL SELECT 'reg_admissions', line_id, student_id FROM reg_admissions
        UNION ALL SELECT 'reg_marks', line_id, student_id FROM reg_marks)"""

_CATALOG_ROWS = """
    catalogue_rows(entity, is_parent, table_name, line_id, entity_id) AS (
        SELECT 'department', true, 'reg_departments', line_id, department_id FROM reg_departments
        UNION ALL SELECT 'department', false, 'reg_employees', line_id, department_id
            FROM reg_employees
        UNION ALL SELECT 'department', false, 'reg_admissions', line_id, department_id
            FROM reg_admissions
        UNION ALL SELECT 'paper', true, 'reg_papers', line_id, paper_id FROM reg_papers
        UNION ALL SELECT 'paper', false, 'reg_marks', line_id, paper_id FROM reg_marks)"""

DELETE_STUDENTS_CASCADE = f"""
    WITH {_STUDENT_ROWS},
    deleted AS (
        SELECT student_id FROM key_changes SEMI JOIN reg_students USING (student_id)
        WHERE kind = 'delete')
    SELECT * FROM student_rows ANTI JOIN deleted USING (student_id)"""

DELETE_RESTRICTED = f"""
    WITH {_CATALOG_ROWS},
    requests(entity, entity_id) AS (
        SELECT 'department', department_id FROM key_changes WHERE kind = 'delete'
        UNION SELECT 'paper', paper_id FROM key_changes WHERE kind = 'delete'),
    counted AS (
        SELECT entity, entity_id, count(*) FILTER (is_parent) AS own_rows,
               count(*) FILTER (NOT is_parent) AS blocking_rows
        FROM requests LEFT JOIN catalogue_rows USING (entity, entity_id)
        WHERE entity_id IS NOT NULL GROUP BY ALL)
    SELECT entity, entity_id,
           CASE WHEN own_rows = 0 THEN 'unknown' WHEN blocking_rows > 0 THEN 'refused'
                ELSE 'deleted' END AS status,
           blocking_rows, if(status = 'deleted', own_rows, 0) AS rows_deleted
    FROM counted"""

UPDATE_STUDENT_KEYS = f"""
    WITH {_STUDENT_ROWS}
    SELECT table_name, line_id, coalesce(new_id, student_id) AS student_id,
           new_id IS NOT NULL AS changed
    FROM student_rows LEFT JOIN ({_accepted_renumberings_sql("student_id")}) ON old_id = student_rows.student_id"""

UPDATE_CATALOG_KEYS = f"""
    WITH {_CATALOG_ROWS},
    granted AS (
        SELECT 'department' AS entity, * FROM ({_accepted_renumberings_sql("department_id")})
        UNION ALL SELECT 'paper', * FROM ({_accepted_renumberings_sql("paper_id")}))
    SELECT table_name, line_id, old_id, new_id
    FROM catalogue_rows c JOIN granted g ON g.entity = c.entity AND old_id = entity_id"""

RESOLVE_KEY_CHAINS = """
    WITH RECURSIVE links AS (
        SELECT student_id, arg_min(new_student_id, change_id) AS next_id FROM key_changes
        WHERE kind = 'rekey' AND student_id != new_student_id GROUP BY student_id),
    resolved AS (
        SELECT student_id, next_id AS final_id, 1::BIGINT AS hops FROM links
        WHERE next_id NOT IN (SELECT student_id FROM links)
        UNION ALL
        SELECT links.student_id, final_id, hops + 1
        FROM links JOIN resolved ON links.next_id = resolved.student_id)
    SELECT student_id, final_id, hops, if(hops IS NULL, 'loop', 'resolved') AS status
    FROM links LEFT JOIN resolved USING (student_id)"""

ASSIGN_INTEGER_KEYS = f"""
    WITH {MARKS_CTES},
    student_keys AS (
        SELECT student_id, row_number() OVER (ORDER BY min(line_id)) AS student_key
        FROM student_counseling WHERE student_id IS NOT NULL GROUP BY student_id),
    paper_keys AS (
        SELECT paper_id, row_number() OVER (ORDER BY min(line_id)) AS paper_key
        FROM performance WHERE paper_id IS NOT NULL GROUP BY paper_id)
    SELECT line_id, student_key, paper_key, marks AS mark, effort_hours AS hours
    FROM performance
    LEFT JOIN student_keys USING (student_id) LEFT JOIN paper_keys USING (paper_id)"""

_DATES = ", ".join(
    f"{parse_date(name, 'yyyy-MM-dd')} AS {name}"
    for name in ("doe", "dob", "doj", "doa")
)
_ACCEPTED = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM {table}_judged WHERE reason IS NULL"
    for table in _CONSTRAINTS
)


def _round_to_two_decimals(name: str) -> str:
    """Round text to two decimals, parsing via DOUBLE if it has too many digits for DECIMAL."""
    decimal_expr = f"coalesce(TRY_CAST({name} AS DECIMAL(38, 30)), {parse_number(name)}::DECIMAL(38, 30))"
    return f"if({parse_number(name)} IS NULL, NULL, round({decimal_expr}, 2))::DECIMAL(5, 2) AS {name}"


DATABASE_KEYED_LOAD = f"""
    WITH {", ".join(map(_rejection_reason_cte, _CONSTRAINTS))}
    SELECT table_name, line_id, department_id, employee_id, student_id, paper_id, department_name,
           paper_name, semester_name, choice,
           {_DATES}, {_round_to_two_decimals("mark")}, {_round_to_two_decimals("hours")}
    FROM ({_ACCEPTED})"""
