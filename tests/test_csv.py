"""Tests for reading and writing CSV. The malformed and mixed-encoding files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from itertools import permutations, product
from math import inf, nan
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions.text import NULL_TOKENS
from rollbook.operators.columns import create_literal_df
from rollbook.operators.ordering import LineIdError
from rollbook.plans import ingest
from rollbook.queries.tables import DataFolder
from rollbook.sources import csv_files, uploads
from rollbook.sources.csv_files import read_csv, read_export, write_csv
from rollbook.sources.inputs import MissingInputError, read_input
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    create_df_with_line_id,
    capture_plans,
    collect_sorted_rows,
    collect_column,
)

TEXTS = st.text(alphabet=',"\\\r\n\t a#é光\x00', max_size=6)


def create_uploads_df(
    spark, *file_contents: bytes | None, dataset: str = "performance"
):
    rows = [
        (file_id, dataset, f"{file_id}.csv", content)
        for file_id, content in enumerate(file_contents)
    ]
    return create_literal_df(spark, rows, uploads.UPLOADS_SCHEMA)


def read_test_columns(uploads_df) -> list[tuple]:
    records_df = uploads.read_columns(uploads_df, {"a": "a", "b": ("b", "B")})
    return collect_sorted_rows(records_df, "file_id", "record_no", "a", "b")


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=30, max_size=60))
def test_uploads_round_trip_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *records])
    expected = [
        (0, record_no, a or None, b or None) for record_no, (a, b) in enumerate(records)
    ]
    assert (
        read_test_columns(create_uploads_df(spark, buffer.getvalue().encode()))
        == expected
    )


def test_header_and_encoding_are_detected_per_upload(spark):
    uploads_df = create_uploads_df(
        spark,
        '\ufeff" a\t",b\r\n\r\ncafé,"NA"\n\n1\n1,2,3'.encode(),
        b"B,a,a\ncaf\xe9,caf\xc3\xa9,second\n",
        b'a,b\n5" disk,"x ""y"", z"\n,\n',
        b"a,b\n",
        b"",
        None,
    )
    assert read_test_columns(uploads_df) == [
        (0, 0, "café", None),
        (0, 1, "1", None),
        (0, 2, "1", "2"),
        (1, 0, "cafÃ©", "café"),
        (2, 0, '5" disk', 'x "y", z'),
        (2, 1, None, None),
    ]


def test_long_fields_and_files_are_not_truncated(spark):
    field = 'a""b,\n' * 200_000
    content = f'a,b\n"{field}",end\n' + "1,2\n" * 100_000
    records_df = uploads.read_columns(
        create_uploads_df(spark, content.encode()), {"a": "a"}
    )
    assert tuple(records_df.selectExpr("count(*)", "max(length(a))").first()) == (
        100_001,
        1_000_000,
    )


def test_read_uploads_loads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "2 later.csv").write_bytes(b"Marks,Student_ID\n70,Zo\xeb\n")
    (tmp_path / "1 first.CSV").write_text("Student_ID,Marks\nS1,50\n")
    (tmp_path / "notes.txt").write_text("Student_ID\nnot a CSV file\n")
    uploads_df = uploads.read_uploads(spark, str(tmp_path), "performance")
    records = collect_sorted_rows(
        ingest.read_records(uploads_df, "performance"), "file_id", "student_id", "marks"
    )
    assert [record[1:] for record in records] == [("S1", "50"), ("Zoë", "70")]


def test_staging_preserves_all_values_and_overwrites_existing_tables(
    spark, database, caplog
):
    uploads_df = create_uploads_df(
        spark, b"Marks,a.b\n1,x\n", b"Marks,a.b,marks,rare\n2,,3,4\n", None
    )
    ingest.stage_uploads(
        create_uploads_df(spark, b"Old\n1\n", dataset="students"), database.name
    )
    log_df = ingest.stage_uploads(uploads_df, database.name)
    assert [row[2:] for row in collect_sorted_rows(log_df)] == [
        ("loaded", 1, 2, 0),
        ("loaded", 1, 4, 1),
        ("missing", None, None, None),
    ]
    assert "skipping 1 files" in caplog.text
    raw_df = database.read("performance")
    assert (
        raw_df.columns[:4] == ["file_id", "record_no", "Marks", "a.b"]
        and raw_df.columns[5] == "rare"
    )
    assert collect_sorted_rows(raw_df) == [
        (0, 0, "1", "x", None, None),
        (1, 0, "2", None, "3", "4"),
    ]
    assert database.read("students").count() == 0


def test_staged_column_names_are_independent_of_other_uploads(spark, database):
    def stage_and_read(*file_contents: bytes):
        ingest.stage_uploads(create_uploads_df(spark, *file_contents), database.name)
        return database.read("performance")

    base_csv = b"marks,Student_ID,Marks,,file_id\n1,2,3,4,5\n"
    extra_columns = [f"c{n}" for n in range(250)]
    base_columns = stage_and_read(base_csv).columns[2:]
    assert base_columns[1:3] == ["Student_ID", "Marks"] and base_columns[0].startswith(
        "marks_"
    )
    raw_df = stage_and_read(f"{','.join(extra_columns)}\n".encode() * 2, base_csv)
    assert collect_sorted_rows(raw_df, *base_columns)[1] == tuple(
        "12345"
    ) and collect_sorted_rows(raw_df, *extra_columns)[1] == tuple(extra_columns)


def test_read_csv_handles_null_tokens_padded_headers_and_quotes(spark, tmp_path):
    lines = [
        "\ufeff Name ,Marks,name",
        *(f"{token},1,x" for token in NULL_TOKENS),
        "",
        ",2",
    ]
    lines += ['"x ""y"", z\\", 3 ', '"two\nlines",4,x,surplus']
    path = tmp_path / "marks [1] 50%.csv"
    path.write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["line_id", "Name", "Marks", "name_2"]
    expected_tail = [(None, "2"), ('x "y", z\\', " 3 "), ("two\nlines", "4")]
    assert [row[1:3] for row in collect_sorted_rows(df)] == [(None, "1")] * len(
        NULL_TOKENS
    ) + expected_tail


def test_invalid_utf8_byte_triggers_latin_1_fallback_for_whole_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"name\ncaf\xc3\xa9\ncaf\xe9\n")
    (tmp_path / "b.csv").write_bytes(b"extra,name\n1,caf\xc3\xa9\n")
    (tmp_path / "c.csv").write_bytes(b"")
    assert collect_column(read_csv(spark, str(tmp_path)), "name") == [
        "cafÃ©",
        "café",
        "café",
    ]


def test_upload_and_csv_readers_match_on_realistic_files(spark, larger_data, tmp_path):
    uploads_df = ingest.filter_uploads(
        DataFolder(spark, larger_data)["csv_uploads"], "performance"
    )
    for upload in uploads_df.collect():
        (tmp_path / f"{upload.file_id:020d}.csv").write_bytes(upload.file_bytes or b"")
    shared_columns = ["student_id", "paper_id", "paper_name", "marks", "effort_hours"]
    upload_rows = collect_sorted_rows(
        ingest.read_records(uploads_df, "performance"),
        *ingest.POSITION,
        *shared_columns,
    )
    csv_rows = collect_sorted_rows(
        read_csv(spark, str(tmp_path)), "line_id", *shared_columns
    )
    assert [row[1:] for row in csv_rows] == [row[2:] for row in upload_rows]


def test_read_csv_handles_mixed_line_endings_and_empty_lines_before_header(
    spark, tmp_path
):
    expected = []
    layouts = product(
        ["x", '"two\nlines"'], ["", "\n\r\n"], permutations(["\n", "\r\n"])
    )
    for index, (value, prefix, (first_eol, second_eol)) in enumerate(layouts):
        content = (
            f"{prefix}a,b{first_eol}1,{value}{second_eol}2,y{second_eol}3,z{first_eol}"
        )
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
        expected += [value.strip('"'), "y", "z"]
    assert collect_column(read_csv(spark, str(tmp_path)), "b") == expected


def test_read_csv_is_consistent_across_file_sizes_and_compression(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "3m"})
    edge_case_csv = f'1,"two\r\n\nlines"\n2,y\r\nx\ry,3\n  \n\n5" disk,4\r\n5,{"z" * 4000}\n'.encode()
    records = [
        ("1", "two\r\n\nlines"),
        ("2", "y"),
        ("x\ry", "3"),
        ("  ", None),
        ('5" disk', "4"),
        ("5", "z" * 4000),
    ]
    copies = 33 * 2**20 // len(edge_case_csv)
    (tmp_path / "1 plain.csv").write_bytes(b"a,b\r\n" + edge_case_csv)
    (tmp_path / "2 packed.csv.gz").write_bytes(
        gzip.compress(b"a,b\r\n" + edge_case_csv)
    )
    (tmp_path / "3 large.csv").write_bytes(b"a,b\r\n" + edge_case_csv * copies)
    counts_df = (
        read_csv(spark, str(tmp_path)).groupBy(F.col("line_id") % 6, "a", "b").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (index, *record, copies + 2) for index, record in enumerate(records)
    ]


def test_file_scan_count_is_independent_of_distinct_header_count(spark, tmp_path):
    def count_file_scans(num_files: int) -> int:
        for index in range(num_files):
            (tmp_path / f"{index:02d}.csv").write_text(
                f"{' ' * index}a,own_{index}\n1,2\n"
            )
        with capture_plans() as plans:
            assert len(read_csv(spark, str(tmp_path)).columns) == num_files + 2
        return sum(plan.count("FileScan") for plan in plans)

    assert count_file_scans(2) == count_file_scans(30)


def test_read_csv_handles_multiline_records_in_latin_1_and_compressed_files(
    spark, tmp_path
):
    content = b'caf\xe9\n"Zo\xeb\nB"\n'
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    assert collect_column(read_csv(spark, str(tmp_path)), "café") == ["Zoë\nB"] * 2


def test_export_round_trip(spark, tmp_path):
    texts = [
        " a ",
        "NA",
        '"',
        'x "y", z',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "光",
        "\t",
    ]
    numbers = [0.1 + 0.2, 1e-320, 1e22, -inf] * 3
    df = create_df_with_line_id(
        spark, [*zip(texts, numbers), ("", nan)], "text string, number double"
    )
    write_csv(df, str(tmp_path))
    expected = [
        (line_id, *row)
        for line_id, row in enumerate([*zip(texts, numbers), (None, None)])
    ]
    assert collect_sorted_rows(read_export(spark, str(tmp_path), df.schema)) == expected

    write_csv(df.where("line_id < 0"), str(tmp_path))
    assert read_csv_rows(tmp_path) == [["line_id", "text", "number"]]


@pytest.mark.parametrize("single_file", [False, True])
def test_sorted_export_is_ordered_across_part_files(
    spark, settings, tmp_path, single_file
):
    settings({"spark.sql.adaptive.enabled": "false"})
    input_df = spark.range(500).selectExpr("-id AS place", "id").repartition(5)
    _, count = csv_files.write_sorted_csv(
        input_df,
        str(tmp_path),
        ["place"],
        lambda df: df.select("id"),
        single_file=single_file,
    )
    assert count == 500 and read_csv_rows(tmp_path)[1:] == [
        [str(n)] for n in reversed(range(500))
    ]
    assert (len(list(tmp_path.glob("part-*"))) == 1) == single_file


def test_read_csv_handles_multiline_header(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('"Marks\n(of 100)",a.b\n1,2\n')
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "line_id": 0,
        "Marks\n(of 100)": "1",
        "a.b": "2",
    }


def test_read_input_adds_line_id_for_every_source_type(spark, database, tmp_path):
    df = spark.range(0, 3, 1, 1).selectExpr("string(id) AS ` name `")
    df.write.parquet(str(tmp_path / "rows.parquet"))
    write_csv(df, str(tmp_path / "rows"))
    database.replace("rows", df)
    paths = f"{tmp_path}/rows.parquet", f"{tmp_path}/rows"
    for source in (df, *paths, f"table:{database.name}.rows"):
        assert collect_column(read_input(spark, source), "name") == ["0", "1", "2"]


def test_read_input_preserves_existing_line_id(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("line_id,name\n70,a\n8,b\n")
    assert_same_rows(read_input(spark, f"{tmp_path}/rows.csv"), [(8, "b"), (70, "a")])


def test_read_input_rejects_null_duplicate_or_non_numeric_line_id(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("line_id,name\n1,a\n,b\n")
    invalid_dfs = [
        create_literal_df(spark, [("1",), (invalid_id,)], "Line_ID string")
        for invalid_id in ("01", "x")
    ]
    for source in (f"{tmp_path}/rows.csv", *invalid_dfs):
        with pytest.raises(LineIdError):
            read_input(spark, source)


@pytest.mark.parametrize(
    "source", ["{}/absent.csv", "{}/absent.parquet", "table:absent"]
)
def test_read_input_raises_on_missing_source(spark, tmp_path, source):
    with pytest.raises(MissingInputError):
        read_input(spark, source.format(tmp_path))


def test_large_export_is_split_unless_single_file_is_requested(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 10)
    input_df = spark.range(0, 115, 1, 1)
    split_dir = tmp_path / "cut"
    single_dir = tmp_path / "whole"
    write_csv(input_df, str(split_dir))
    csv_files.write_sorted_csv(
        input_df, str(single_dir), ["id"], lambda df: df, single_file=True
    )
    assert [len(list(folder.glob("part-*"))) for folder in (split_dir, single_dir)] == [
        12,
        1,
    ]
    assert (
        read_csv_rows(split_dir)
        == read_csv_rows(single_dir)
        == [["id"], *([str(n)] for n in range(115))]
    )
    assert (
        read_export(spark, str(split_dir), input_df.schema).rdd.getNumPartitions() > 1
    )
