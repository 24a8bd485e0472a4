"""End-to-end tests for the quarantine, normalisation, audit and analysis jobs on CSV input.

All people and departments are fictional.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from rollbook import cli
from rollbook.operators.columns import MissingColumnError
from rollbook.plans import quarantine
from rollbook.plans.analysis import run_analysis
from rollbook.plans.quarantine import Quarantine, run_quarantine
from rollbook.plans.records import FILE_NAMES
from rollbook.queries.tables import DataFolder
from tests.comparing import (
    read_csv_rows,
    create_df_with_line_id,
    collect_sorted_rows,
    collect_column,
)

FILES = {
    "departments": """\
 Department_ID ,Department_Name,DOE
D1,Optics,6/28/1943
D1,Botany,
D2,"Law, Trade",2/3/1850
D2,"Law, Trade",2/3/1850
""",
    "employees": """\
Employee_ID,Department_ID
007,D1
""",
    "students": """\
Student_ID,DOA,DOB,Department_Choices,Department_Admission
S1,7/1/2013,1/2/1995,D2,D1
S2,7/1/2014,3/4/1996,,
S3,7/1/2015,5/6/1997,D1,D9
""",
    "performance": """\
Student_ID,Semster_Name,Paper_ID,Paper_Name,Marks,Effort_Hours
S1,Spring,P1,Light,150,1
S1,Spring,P1,Light,40,2
S1,Spring,P1,Light,80,3
S1,Spring,P2,NA,60,4
S2,Spring,P1,Light,55,5
S3,Autumn,P1,Lights,,-1
S3,Spring,P3,Moss,70,2.5
""",
}
PERFORMANCE_HEADER = FILES["performance"].splitlines()[0].split(",")
LEDGER_HEADER = ["row_index", "column", "issue_type", "details"]
FINDINGS = ["10", "0", "3", "9"]


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    (tmp_path / "in").mkdir()
    paths = {dataset: tmp_path / "in" / FILE_NAMES[dataset] for dataset in FILES}
    for dataset, path in paths.items():
        path.write_text(FILES[dataset])
    return {dataset: str(path) for dataset, path in paths.items()}


def test_quarantine_writes_reports_and_fact_table(spark, sources, database, tmp_path):
    run = run_quarantine(spark, sources, str(tmp_path), database.name)

    assert read_csv_rows(tmp_path / "departments_exceptions") == [
        ["Department_ID", "Department_Name", "DOE", "__reason"],
        ["D1", "Optics", "6/28/1943", "Duplicate Department_ID"],
        ["D1", "Botany", "", "Duplicate Department_ID"],
        ["D2", "Law, Trade", "2/3/1850", "Duplicate Department_ID"],
        ["D2", "Law, Trade", "2/3/1850", "Duplicate Department_Name"],
        ["D1", "Botany", "", "Null values present"],
    ]
    assert read_csv_rows(tmp_path / "students_exceptions")[1:] == [
        ["S2", "7/1/2014", "3/4/1996", "", "", "Null values present"]
    ]
    assert [row[4:] for row in read_csv_rows(tmp_path / "performance_exceptions")] == [
        ["Marks", "Effort_Hours", "__reason"],
        ["150.0", "1.0", "Marks outside range"],
        ["", "-1.0", "Marks outside range"],
        ["", "-1.0", "Effort_Hours negative or null"],
        ["150.0", "1.0", "Duplicate ('Student_ID', 'Paper_ID')"],
        ["40.0", "2.0", "Duplicate ('Student_ID', 'Paper_ID')"],
        ["80.0", "3.0", "Duplicate ('Student_ID', 'Paper_ID')"],
        ["55.0", "5.0", "FK Student_ID->Student_ID missing"],
    ]
    assert read_csv_rows(tmp_path / "transformed") == [
        [
            *PERFORMANCE_HEADER,
            "DOA",
            "DOB",
            "Department_Choices",
            "Department_Admission",
        ],
        [
            "S1",
            "Spring",
            "P1",
            "Light",
            "40.0",
            "2.0",
            "7/1/2013",
            "1/2/1995",
            "D2",
            "D1",
        ],
        ["S1", "Spring", "P2", "", "60.0", "4.0", "7/1/2013", "1/2/1995", "D2", "D1"],
        [
            "S3",
            "Spring",
            "P3",
            "Moss",
            "70.0",
            "2.5",
            "7/1/2015",
            "5/6/1997",
            "D1",
            "D9",
        ],
    ]
    assert run.fact_rows == database.read("fact_performance").count() == 3
    assert collect_sorted_rows(database.read("employees")) == [(0, "007", "D1")]
    assert run.skipped == [
        "students: FK Department_ID->Department_ID missing",
        "fact: join to departments",
    ]


def test_csv_input_uses_types_from_explicit_schema(spark, sources, database, tmp_path):
    schemas = {"performance": "Marks decimal(4, 1), Effort_Hours int, Not_There date"}
    inputs = {"performance": sources["performance"]}
    run_quarantine(spark, inputs, str(tmp_path), database.name, schemas=schemas)
    raw_df = database.read("performance")
    assert raw_df.dtypes[-2:] == [("marks", "decimal(4,1)"), ("effort_hours", "int")]
    assert collect_column(raw_df, "effort_hours") == [1, 2, 3, 4, 5, -1, None]


def test_first_fact_rows_match_between_csv_and_table(
    spark, settings, sample_data, database, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    run = run_quarantine(
        spark, DataFolder(spark, sample_data).flat(), str(tmp_path), database.name
    )
    assert len(list((tmp_path / "transformed").glob("part-*"))) > 1
    compared_columns = "row_index", "student_id", "paper_id", "marks", "doa"
    table_rows, csv_rows = (
        collect_sorted_rows(
            run_analysis(spark, fact_source, str(tmp_path)).first_rows,
            *compared_columns,
        )
        for fact_source in (run.fact, f"{tmp_path}/transformed")
    )
    assert csv_rows == table_rows and len(table_rows) == 5


def test_rerun_overwrites_reports_even_with_empty_results(
    spark, sources, database, tmp_path, caplog
):
    run_quarantine(
        spark, {"performance": sources["performance"]}, str(tmp_path), database.name
    )
    valid_df = create_df_with_line_id(
        spark, [("S9", 50)], "Student_ID string, Marks int"
    )
    inputs = {"performance": valid_df, "students": str(tmp_path / "absent.csv")}
    run = run_quarantine(spark, inputs, str(tmp_path), database.name)
    assert read_csv_rows(tmp_path / "performance_exceptions") == [
        ["Student_ID", "Marks", "__reason"]
    ]
    assert collect_sorted_rows(run.fact) == [(0, "S9", 50.0)]
    assert (
        "students: input missing" in run.skipped
        and "absent.csv does not exist" in caplog.text
    )


def test_fact_table_is_skipped_without_performance_input(spark, database, tmp_path):
    run = run_quarantine(spark, {}, str(tmp_path), database.name)
    assert (run.fact, run.fact_rows, run.rules.status().count()) == (None, 0, 0)


def test_non_numeric_mark_is_reported_or_raises_when_strict(spark, database, tmp_path):
    marks_df = create_df_with_line_id(spark, ["absent", "50"], "Marks string")
    run = run_quarantine(spark, {"performance": marks_df}, str(tmp_path), database.name)
    assert read_csv_rows(tmp_path / "performance_exceptions")[1:] == [
        ["absent", "Marks outside range"]
    ]
    assert collect_sorted_rows(run.fact) == [(1, 50.0)]
    with pytest.raises(PySparkException, match="not a number: absent"):
        Quarantine(performance=marks_df, strict=True).report("performance").collect()


def test_fact_joins_departments_when_students_have_department_id(spark):
    shared_schema = "department_id string, note string"
    departments_df = create_df_with_line_id(
        spark, [("D1", "main"), ("D1", "old")], shared_schema
    )
    students_df = create_df_with_line_id(
        spark, [("S1", "D1", "new")], f"student_id string, {shared_schema}"
    )
    marks_df = create_df_with_line_id(
        spark, [("S1", "resit")], "student_id string, note string"
    )
    fact_df = Quarantine(departments_df, students_df, marks_df).fact()
    assert collect_sorted_rows(fact_df, "note", "note_student", "note_dept") == [
        ("resit", "new", "main")
    ]


def test_cli_runs_quarantine_then_analyses_its_csv_output(
    spark, sources, database, tmp_path
):
    cli.main(
        f"quarantine --input {tmp_path}/in --output {tmp_path} --database {database.name} "
        "--department-key Department_Admission --single-match".split()
    )
    assert read_csv_rows(tmp_path / "transformed")[0][-2:] == ["Department_Name", "DOE"]
    cli.main(
        f"analyse --fact {tmp_path}/transformed --output {tmp_path} --students S1 S3".split()
    )
    assert sorted(read_csv_rows(tmp_path / "predictions")[1:]) == [
        ["S1", "2", "ok", "120.0", "120.0"],
        ["S3", "1", "insufficient history", "", ""],
    ]
    counts = sorted(row[:2] for row in read_csv_rows(tmp_path / "statistics")[1:])
    assert counts == [["effort_hours", "3"], ["marks", "3"]]
    assert sorted(read_csv_rows(tmp_path / "marks_by_effort")[1:]) == [
        ["2", "40", "1"],
        ["2", "70", "1"],
        ["4", "60", "1"],
    ]


def test_cli_reports_missing_input_file(spark, database, tmp_path):
    with pytest.raises(SystemExit, match="Department_Information.csv does not exist"):
        cli.main(f"normalise --input {tmp_path} --database {database.name}".split())


def test_extra_columns_pass_through_regardless_of_name(spark, database, tmp_path):
    header = [
        "Student_ID",
        "Paper_ID",
        "Marks",
        "Reason",
        "copies",
        "check_no",
        "no. of `resits`",
    ]
    row = ["S1", "P1", "50", "illness", "2", "7", "1"]
    (tmp_path / "marks.csv").write_text(
        "\n".join(",".join(fields) for fields in (header, row, row))
    )
    run_quarantine(
        spark, {"performance": f"{tmp_path}/marks.csv"}, str(tmp_path), database.name
    )
    assert read_csv_rows(tmp_path / "performance_exceptions") == [
        [*header, "__reason"],
        [*row, "Duplicate ('Student_ID', 'Paper_ID')"],
    ]
    analysis_run = run_analysis(spark, f"{tmp_path}/transformed", str(tmp_path))
    assert analysis_run.statistics.count() == 4


def test_analysis_handles_input_without_numeric_columns(spark, tmp_path):
    run = run_analysis(
        spark, create_df_with_line_id(spark, ["S1"], "Student_ID string"), str(tmp_path)
    )
    assert (run.row_count, run.first_rows.count(), run.statistics.count()) == (1, 1, 0)
    assert collect_sorted_rows(run.predictions, "status") == [
        ("required columns missing",)
    ]
