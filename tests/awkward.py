"""Generate a small dataset in which nearly every row is an edge case.

All IDs, names, addresses and malformed files are synthetic. Values are sampled from short lists
to produce duplicate keys, skewed so that the first value appears in about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.queries.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

STUDENTS = [
    "S0",
    *(f"S{n}" for n in range(1, 25)),
    "s1",
    " S2",
    "S3\u00a0",
    "O'Hara",
    "",
    None,
]
PAPERS = ["P0", *(f"P{n}" for n in range(1, 30)), "p1", "", None]
DEPARTMENTS = ["D0", "D1", "D2", "D3", "d1", " D2\t", "\u00a0D3", " ", "", "None", None]
NAMES = [
    "Optics",
    "optics ",
    "Óptics",
    "O\u0301ptics",
    " Optics",
    "Øptics",
    "Straße",
    "STRASSE",
    "NA",
    'The "Open", Problem',
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    "光学",
    "\U0001f393" * 150,
    "x" * 151,
    "",
    "\t",
    None,
]
DATES = [
    "7/1/2016",
    "07/01/2016",
    "2/29/2000",
    "2/29/1900",
    "12/31/1899",
    "1/1/1900",
    "14/02/2020",
    "1/2/03",
    "001/2/2003",
    "1/2/0000",
    "1/2/12345",
    " 1/2/2003",
    "1/2/2003\n",
    "2019-08-03",
    "2019-8-3",
    "2019-02-30",
    "1500-03-01",
    "1974",
    " 1850 ",
    "1974.0",
    "0999",
    "?",
    "",
    None,
]
MARKS = [
    70.0,
    0.0,
    -0.0,
    100.0,
    100.5,
    -1.0,
    33.3,
    55.5,
    7.0,
    91.0,
    64.0,
    inf,
    -inf,
    nan,
    None,
]
HOURS = [10.0, 0.0, 1.0, 2.5, 4.0, 7.0, 12.0, 240.0, -0.5, -3.0, inf, -inf, nan, None]
NUMBER_TEXTS = [
    "50",
    "0",
    "-0",
    "007",
    "+6",
    ".5",
    "8.",
    "5.0",
    "2.5E1",
    " 7\t",
    "-4",
    "100.001",
    "999.994",
    "999.995",
    "-999.995",
    "1e3",
    "1e999",
    "1e-999999999",
    "0e99",
    "9223372036854775807",
    "-9223372036854775809",
    "5d",
    "inf",
    "72,5",
    "1 2",
    "7\n",
    "٧",
    ".",
    "-",
    " ",
    "NaN",
    "",
    None,
]
TIMES = [
    datetime(2020, 5, 1, 12),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 5, 1, 9),
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2024, 2, 29),
    None,
]
IDS = [1, *range(2, 30), 0, -7, 2**40, 2**63 - 1, None]
HEADERS = {
    "departments": {
        "Department_ID": DEPARTMENTS,
        "Department_Name": NAMES,
        "DOE": DATES,
    },
    "employees": {"Employee_ID": STUDENTS, "Employee_Name": NAMES, "Email": NAMES},
    "students": {
        "Student_ID": STUDENTS,
        "DOA": DATES,
        "DOB": DATES[6:],
        "Department_ID": PAPERS,
    },
    "performance": {
        "Student_ID": STUDENTS,
        "Semster_Name": NAMES,
        "Semester_Name": NAMES,
        "Paper_ID": PAPERS,
        "Paper_Name": NAMES,
        "Marks": NUMBER_TEXTS,
        "Effort_Hours": NUMBER_TEXTS,
    },
}
EXTRA_HEADERS = ["Remarks", "marks", "Marks", "", "file_id", "a.b`c", "x,y"]


def _generate_csv_file(
    sample_value, rng: random.Random, dataset: str | None
) -> bytes | None:
    if rng.random() < 0.1:
        return rng.choice([None, b"", b"\n\r\n", b"\xef\xbb\xbf"])
    layout = HEADERS.get(dataset, HEADERS["performance"])
    columns = [column for column in layout.items() if rng.random() < 0.9]
    extra_headers = rng.sample(EXTRA_HEADERS, rng.randint(1, 2))
    columns += [(name, NUMBER_TEXTS[:5]) for name in extra_headers]
    rng.shuffle(columns)

    def format_line(fields) -> str:
        texts = [field or "" for field in fields]
        quote_flags = [
            set(text) & set(',"\r\n') or rng.random() < 0.2 for text in texts
        ]
        escaped = [
            '"' + t.replace('"', '""') + '"' if q else t
            for t, q in zip(texts, quote_flags)
        ]
        return ",".join(escaped) + rng.choice(["\n", "\r\n", "\n\n"])

    text = format_line(rng.choice([name, f" {name}\t"]) for name, _ in columns)
    for _ in range(rng.choice([0, 1, 5, 40])):
        fields = [sample_value(values) for _, values in columns] + ["surplus"]
        text += format_line(fields[: rng.choice([2, *[len(columns)] * 8, len(fields)])])
    text = rng.choice([text, text.rstrip("\r\n")])
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table. Line IDs are shuffled and span the full bigint range."""
    rng = random.Random(seed)

    def sample_value(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def generate_rows(count: int, *columns) -> list[tuple]:
        large_ids = [rng.randrange(-(2**63), 2**63) for _ in range(count // 4)]
        line_ids = list(
            {*large_ids, *rng.sample(range(10 * count), count - len(large_ids))}
        )
        rng.shuffle(line_ids)
        return [(line_id, *map(sample_value, columns)) for line_id in line_ids]

    employee_ids = [f"E{n}" for n in range(120)] + ["e1", "E1 ", None]
    emails = [f"{n}@staff.example" for n in range(120)] + [None] * 20
    choices = ["first", "c" * 20, "c" * 21, None]
    extended_ids = [*IDS[1:], *range(30, 70)]
    datasets = ["performance", *HEADERS, "Performance", "timetable", None]
    uploads = generate_rows(70, datasets, [f"file_{n}.csv" for n in range(40)])
    return {
        "department_info": generate_rows(25, DEPARTMENTS[:5] + [None], NAMES, DATES),
        "employee_info": generate_rows(120, employee_ids, NAMES, emails, DEPARTMENTS),
        "student_counseling": generate_rows(
            45, STUDENTS, DATES, DATES, DEPARTMENTS, DEPARTMENTS, TIMES
        ),
        "student_performance": generate_rows(
            1500, STUDENTS, NAMES[-4:], PAPERS, NAMES, MARKS, HOURS, TIMES
        ),
        "reg_departments": generate_rows(30, IDS, NAMES, DATES),
        "reg_students": generate_rows(40, IDS, DATES, DATES),
        "reg_papers": generate_rows(
            50, IDS, NAMES, ["Spring", "Autumn", "s" * 40, "s" * 41, None]
        ),
        "reg_employees": generate_rows(20, IDS, IDS, DATES, DATES),
        "reg_admissions": generate_rows(30, IDS, IDS, choices),
        "reg_marks": generate_rows(
            400, IDS, IDS[:20] + [None], NUMBER_TEXTS, NUMBER_TEXTS
        ),
        "key_changes": generate_rows(
            80, ["rekey", "delete", "rekey", "Delete", None], *[IDS, extended_ids] * 3
        ),
        "csv_uploads": [
            (*row, _generate_csv_file(sample_value, rng, row[1])) for row in uploads
        ],
    }


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the table's declared schema."""
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every declared table, leaving those missing from ``tables`` empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
