"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date
from math import nan

import pytest

from rollbook.queries import analysis, audit, diagnostics, files
from tests.awkward import write_data_folder
from tests.comparing import assert_same_rows, collect_sorted_rows


def add_line_ids(*rows: tuple) -> list[tuple]:
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def make_student_row(
    student_id: str, department_admission: str, dob: str | None = "1/2/1995"
) -> tuple:
    return student_id, "7/1/2013", dob, "D1", department_admission


def make_upload_row(dataset: str, content: str | None) -> tuple:
    return dataset, "file.csv", content and content.encode()


DIRTY_TABLES = {
    "department_info": add_line_ids(
        ("D1", "Optics", "1943"), ("D1", "Light", "1943"), ("D2", " ", None)
    ),
    "reg_departments": add_line_ids(
        (1, "Géo"), (2, "GEO "), (3, " geo"), (4, "Géo"), (5, None)
    ),
    "student_counseling": add_line_ids(
        make_student_row("A", "D1"),
        make_student_row("A", "D2"),
        make_student_row("B", "D2", dob=None),
        make_student_row("C", "D9 "),
    ),
    "student_performance": add_line_ids(
        ("A", "S1", "P1", "Lens", 150.0, 1.0),
        ("A", "S1", "P1", "Lenses", 40.0, 2.0),
        ("A", "S1", "P1", "Lenses", 70.0, 3.0),
        ("A", "S1", "P2", None, 60.0, 4.0),
        ("B", "S1", "P3", "Moss", 55.0, 5.0),
        ("C", "S2", "P3", "Moss", 80.0, 2.5),
        (" c", "S1", "P4", "Fern", 20.0, -1.0),
        ("Z", "S1", "P4", "Fern", nan, 1.0),
        ("Z", "S1", "P4", "Fern", None, 1.0),
    ),
    "csv_uploads": add_line_ids(
        make_upload_row(
            "performance",
            "Student_ID,Paper_ID,Marks,Effort_Hours\nA,P,101,1\nA,P,x,2.5\nB,P,5,0",
        ),
        make_upload_row("performance", " Marks ,Effort_Hours\n7,NA\n8,3"),
        make_upload_row("performance", None),
    ),
}

PAIR_CHECK = "Duplicate ('Student_ID', 'Paper_ID')"
EXPECTED_DIRTY_RESULTS = {
    diagnostics.cleaning_funnel: [
        (0, "raw", 9, 0, 5),
        (1, "marks in range", 6, -3, 4),
        (2, "hours not negative", 5, -1, 3),
        (3, "first per pair", 4, -1, 3),
        (4, "known student", 3, -1, 2),
        (5, "joined", 5, 2, 2),
    ],
    diagnostics.rule_set_disagreement: [
        (3, "A", "P1", "audit", "repeated pair"),
        (4, "A", "P2", "quarantine", "missing value"),
        (5, "B", "P3", "audit", "unknown student"),
        (6, "C", "P3", "quarantine", "hours not whole"),
    ],
    diagnostics.orphan_causes: [
        ("B", 1, 5, "incomplete student", None),
        (" c", 1, 7, "spelling", "C"),
        ("Z", 2, 8, "unknown", None),
    ],
    diagnostics.join_fanout: [("A", 2, 2, 3, 4)],
    diagnostics.duplicate_pair_conflicts: [
        (1, "A", "P1", 3, 3, "conflict", 2, 2, 30.0),
        (8, "Z", "P4", 2, 1, "copy", 0, None, None),
    ],
    diagnostics.exception_rates_by_department: [
        ("D1", 4, 1, 0, 3, 0, 3, 0.75),
        ("D2", 1, 0, 0, 0, 1, 1, 1.0),
        ("D9 ", 1, 0, 0, 0, 0, 0, 0.0),
        ("(none)", 3, 2, 1, 2, 3, 3, 1.0),
    ],
    diagnostics.normalisation_losses: [
        ("P1", "paper_name", "Lens", "Lenses", 3, 2, 2),
        ("P3", "semster_name", "S1", "S1", 2, 1, 2),
    ],
    diagnostics.collation_duplicates: [
        ("reg_departments", "department_name", 1, "Géo", 3, 2)
    ],
    analysis.department_semester_summary: [
        ("D1", "S1", "Optics", 2, 1, 50.0, 3.0),
        ("D9 ", "S2", None, 1, 1, 80.0, 2.5),
    ],
    # Departments: a null value, two rows with the same ID and a null year. Marks: three incomplete
    # rows, three marks out of range, hours of -1 and 2.5, and five rows with duplicate pairs.
    audit.exception_summary: [
        ("Department_Information", 4),
        ("Employee_Information", 0),
        ("Student_Counceling_Information", 1),
        ("Student_Performance_Data", 13),
    ],
    files.upload_check_status: [
        (1, "Marks outside range", "EXC", 2),
        (1, "Effort_Hours negative or null", "OK", 0),
        (1, PAIR_CHECK, "EXC", 2),
        (2, "Marks outside range", "OK", 0),
        (2, "Effort_Hours negative or null", "EXC", 1),
        (2, PAIR_CHECK, "SKIP", None),
        (3, "Marks outside range", "SKIP", None),
        (3, "Effort_Hours negative or null", "SKIP", None),
        (3, PAIR_CHECK, "SKIP", None),
    ],
    files.csv_infer_schema: [
        (1, 0, "Student_ID", "string", 3, 0),
        (1, 1, "Paper_ID", "string", 3, 0),
        (1, 2, "Marks", "string", 3, 0),
        (1, 3, "Effort_Hours", "double", 3, 0),
        (2, 0, "Marks", "bigint", 2, 0),
        (2, 1, "Effort_Hours", "double", 2, 1),
    ],
}


@pytest.fixture(scope="module")
def untidy(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("untidy"), DIRTY_TABLES)


def write_student_histories(folder, **histories: list[tuple]) -> str:
    """Write a data folder in which each student has one paper per ``(hours, mark)`` pair."""
    marks = [
        (student_id, "S1", f"P{paper_index}", "Paper", mark, hours)
        for student_id, history in histories.items()
        for paper_index, (hours, mark) in enumerate(history)
    ]
    students = add_line_ids(
        *[make_student_row(student_id, "D1") for student_id in histories]
    )
    return write_data_folder(
        folder,
        {"student_performance": add_line_ids(*marks), "student_counseling": students},
    )


@pytest.mark.parametrize("query", EXPECTED_DIRTY_RESULTS)
def test_reports_match_expected_results_on_dirty_data(spark, untidy, query):
    assert_same_rows(query(spark, untidy), EXPECTED_DIRTY_RESULTS[query])


def test_column_profiles(spark, untidy):
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(diagnostics.column_profile(spark, untidy))
    }
    assert len(profiles) == 18
    assert profiles["student_performance", "student_id"] == (9, 0, 5, 4, 0, 1, 2)
    assert profiles["student_performance", "marks"] == (9, 2, 7, 1, None, None, None)
    assert profiles["department_info", "department_name"] == (3, 0, 3, 1, 1, 0, 6)
    assert profiles["employee_info", "email"] == (0, 0, 0, 0, 0, 0, None)


def test_backtest_holds_out_latest_mark_per_student(spark, tmp_path):
    # With A's last mark held out, A's fit is 10 + 10h, A's mean is 20 and the global fit is 30 + 5h.
    folder = write_student_histories(
        tmp_path, A=[(0, 10), (2, 30), (6, 67)], B=[(0, 50), (2, 50)]
    )
    errors = {"student_line": 3.0, "student_mean": 47.0, "global_line": 7.0}
    expected = [(model, 1, error, error) for model, error in errors.items()]
    assert_same_rows(analysis.prediction_backtest(spark, folder), expected)


def test_missing_marks_are_imputed_from_student_or_global_fit(spark, tmp_path):
    # A's fit is 10 + 10h. Including B's only mark, the global fit is 20 + 10h.
    folder = write_student_histories(
        tmp_path, A=[(0, 10), (2, 30), (5, None)], B=[(1, 50), (9, nan), (-1, None)]
    )
    expected = [(3, "A", 5.0, "student", 60.0), (5, "B", 9.0, "global", 110.0)]
    assert_same_rows(analysis.estimate_missing_marks(spark, folder), expected)


def test_dropped_digit_is_flagged_as_outlier_only_with_enough_history(spark, tmp_path):
    # A single outlier among n marks has a residual of sqrt(n - 1) * RMSE; the threshold is 3 * RMSE.
    folder = write_student_histories(
        tmp_path, A=[(5, 8)] + [(5, 80)] * 11, B=[(5, 8)] + [(5, 80)] * 8
    )
    assert_same_rows(
        analysis.residual_outliers(spark, folder), [(1, "A", "P0", 8.0, 74.0, -66.0)]
    )


def test_date_order_is_inferred_per_student_file(spark, tmp_path, caplog):
    csv_bodies = [
        "A,3/4/2001,13.1.1990\nB, 5-6-2002 ,1/31/35\nA,25/12/36,",
        'C,3/4/2001,13/1/1990\nD,1/13/1990,"MAY 5, 1999"\nA,,\n,2001-2-3,20010203',
        "E,7 september 2001,1999\nF,2001/2/30,1/2/0999\nG,1/2/36,1-2-99",
        "H,soon,\nI,NA,",
    ]
    uploads = add_line_ids(
        *[
            make_upload_row("students", f"Student_ID,DOA,DOB\n{body}")
            for body in csv_bodies
        ]
    )
    folder = write_data_folder(tmp_path, {"csv_uploads": uploads})
    assert collect_sorted_rows(files.load_student_files(spark, folder)) == [
        (1, 0, "A", date(2001, 4, 3), date(1990, 1, 13)),
        (1, 1, "B", date(2002, 6, 5), date(2035, 1, 31)),
        (2, 0, "C", date(2001, 3, 4), date(1990, 1, 13)),
        (2, 1, "D", date(1990, 1, 13), date(1999, 5, 5)),
        (2, 3, None, date(2001, 2, 3), date(2001, 2, 3)),
        (3, 0, "E", date(2001, 9, 7), date(1999, 1, 1)),
        (3, 1, "F", None, None),
        (3, 2, "G", date(1936, 1, 2), None),
        (4, 0, "H", None, None),
        (4, 1, "I", None, None),
    ]
    warnings = [message for message in caplog.messages if "no value" in message]
    assert warnings == ["no value of DOA in file 4 (file.csv) could be read as a date"]
