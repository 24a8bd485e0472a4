"""Test catalog tables, SQL databases, versioned tables and scratch storage."""

from __future__ import annotations

from datetime import date
from math import nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.columns import create_literal_df
from rollbook.session import run_concurrently
from rollbook.sources import catalog, scratch, versioned
from rollbook.sources.folders import Folder
from rollbook.sources.versioned import VersionedTable
from tests.comparing import create_df_with_line_id, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_resolves_columns_by_name(spark, database):
    database.create_if_absent("t", StructType.fromDDL("a string, b double, c date"))
    df = create_df_with_line_id(
        spark, [(nan, "x"), (2.0, "y")], "` B ` double, a string"
    )
    assert database.append("t", df) == 2
    database.create_if_absent("t", StructType.fromDDL("other int"))
    assert database.append("t", df.limit(0)) == 0
    assert collect_sorted_rows(database.read("t")) == [
        ("x", None, None),
        ("y", 2.0, None),
    ]


def test_recreating_dropped_table_overwrites_orphaned_files(spark, database):
    database.replace("t", spark.range(5))
    database.drop("t")
    assert collect_sorted_rows(
        database.replace("t", spark.range(1).selectExpr("'new' AS name"))
    ) == [("new",)]
    database.drop("t")
    database.create_empty("t", StructType.fromDDL("name string"))
    assert database.read("t").count() == 0


def test_appending_partitions_to_ddl_created_table_preserves_existing_files(
    spark, database, tmp_path, monkeypatch
):
    def append_years(*years: int) -> int:
        df = create_df_with_line_id(
            spark, [year for year in years for _ in range(3)], "year int"
        )
        return database.append_new_partitions("t", df, "year")

    def list_data_files() -> set[Path]:
        return set((tmp_path / "else where").rglob("*.parquet"))

    spark.sql(
        f"CREATE TABLE {database.qualified('t')} (line_id bigint, year int) USING parquet "
        f"PARTITIONED BY (year) LOCATION '{tmp_path}/else where'"
    )
    assert append_years(9, 10) == 6
    initial_files = list_data_files()
    assert append_years(10) == 0 and list_data_files() == initial_files

    def move_then_fail(self, target, original_move=Folder.move_to):
        original_move(self, target)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_then_fail)
        append_years(100, 11)
    assert (tmp_path / "else where" / "year=11").exists()
    assert append_years(10, 11, 100) == 3 and list_data_files() > initial_files
    counts_df = database.read("t").groupBy("year").count()
    assert collect_sorted_rows(counts_df) == [(9, 3), (10, 3), (11, 3), (100, 3)]


def test_local_warehouse_is_rejected_on_cluster(spark, database, monkeypatch):
    monkeypatch.setattr(catalog, "is_one_process", lambda spark: False)
    for name in ("default", "not_there_yet"):
        with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
            catalog.Database(spark, name)
    assert catalog.Database(spark, database.name).folder == database.folder


def test_commits_upsert_and_delete_by_key(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    assert (table.version(), table.read().count()) == (-1, 0)
    table.replace(
        0, create_literal_df(spark, [("a", 0), ("b", 0), (None, 0)], KEY_VALUE_SCHEMA)
    )
    deleted_df = create_literal_df(spark, [("b", 0)], KEY_VALUE_SCHEMA)
    table.commit(
        1,
        create_literal_df(spark, [("c", 1), (None, 1)], KEY_VALUE_SCHEMA),
        deleted=deleted_df,
    )
    for _ in range(2):
        table.commit(2, create_literal_df(spark, [("c", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 0), ("c", 2)]
    assert collect_sorted_rows(table.read(0)) == [(None, 0), ("a", 0), ("b", 0)]


def test_incomplete_write_is_not_visible_to_readers(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    table.commit(0, create_literal_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    table.commit(1, create_literal_df(spark, [("half", 1)], KEY_VALUE_SCHEMA))
    max(Path(folder.path).glob("*/_SUCCESS")).unlink()
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [("a", 0)])
    table.commit(1, create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_compaction_preserves_rows_and_removes_only_its_own_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_COMPACTION", 2)
    VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"]).commit(
        0, create_literal_df(spark, [("old", 0)], KEY_VALUE_SCHEMA)
    )
    table = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    for version in [1, 2, 2, 3, 4, 4, 5]:
        table.commit(
            version,
            create_literal_df(
                spark, [("a", version), (str(version), 0)], KEY_VALUE_SCHEMA
            ),
        )
    assert collect_sorted_rows(table.read()) == [
        *[(str(n), 0) for n in range(1, 6)],
        ("a", 5),
        ("old", 0),
    ]
    retained_folders = [name.lstrip("0") for name in folder.finished_writes()]
    assert retained_folders == [
        "-change",
        "2-whole",
        "3-change",
        "4-change",
        "4-whole",
        "5-change",
    ]


def test_latest_commit_can_be_overwritten_after_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "CHANGES_PER_COMPACTION", 1)
    table = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    for version, key in [(0, "a"), (1, "b"), (2, "abandoned"), (2, "c")]:
        table.commit(
            version,
            create_literal_df(spark, [(key, version)], "key string, value bigint"),
        )
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1), ("c", 2)]


def test_compaction_limits_folder_count_for_table_without_keys(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_COMPACTION", 3)
    VersionedTable(folder, KEY_VALUE_SCHEMA).commit(
        0, create_literal_df(spark, [("a", 0)], KEY_VALUE_SCHEMA)
    )
    table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    for version in [1, 2, 3, 3, *range(4, 14)]:
        table.commit(
            version, create_literal_df(spark, [("a", version)], KEY_VALUE_SCHEMA)
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", version) for version in range(14)
    ]
    assert table.read(12).count() == 13
    retained_folders = [name.lstrip("0") for name in folder.finished_writes()]
    assert retained_folders == [
        "-change",
        "8-since0",
        "11-since9",
        "12-change",
        "13-change",
    ]
    assert table.leftovers() == [(folder / "000000000000-change").path]


def test_keeps_lowest_value_per_key_regardless_of_commit_order(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"], lowest="value")
    for version, rows in enumerate(
        [[("a", 1), (None, 9)], [("a", 2), (None, 3)], [(None, 4)]]
    ):
        table.commit(version, create_literal_df(spark, rows, KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1)]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    table = scratch.ScratchTable(spark.range(4), total=F.sum("id"))
    file_uri, *_ = table.rows.inputFiles()
    assert (
        table.totals == {"total": 6}
        and spark.conf.get("spark.checkpoint.dir") in file_uri
    )
    table.discard()
    assert not Path(file_uri.removeprefix("file://")).exists()


def test_materializes_only_dataframes_that_require_shuffle(spark):
    scan_df = spark.range(9).where("id > 2")
    assert scratch.materialize_if_shuffled(scan_df) is scan_df
    assert scratch.materialize_if_shuffled(
        scan_df.groupBy(F.col("id") % 2).count()
    ).inputFiles()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    steps = {
        "bad": lambda: 1 / 0,
        "slow": lambda: results.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    assert results == [3]
