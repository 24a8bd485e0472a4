"""Shared fixtures for the Spark session, test datasets and temporary storage."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from rollbook.operators import joins, ordering, sieves
from rollbook.session import build_session
from rollbook.sources.catalog import Database
from rollbook.sources.folders import Folder
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.volumes import generate_realistic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session, set to a non-UTC time zone to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to a realistic dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Path to a dataset with nulls, duplicates, infinities and malformed files."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tidy_data(tmp_path_factory) -> str:
    """Path to a dataset with mostly valid marks."""
    return write_data_folder(
        tmp_path_factory.mktemp("tidy"), generate_realistic_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """A new, empty database."""
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """A folder that does not exist yet."""
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def settings(spark):
    """A function that overrides Spark config for the duration of the test."""
    original_config = {}

    def set_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    set_config(dict(original_config))


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable broadcast joins and lower the slicing threshold so that tiny inputs trigger it."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 2)


@pytest.fixture
def all_large(settings, monkeypatch):
    """Make every non-empty table exceed the broadcast and shuffle-avoidance thresholds."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(sieves, "WORTH_SIEVING_BYTES", 1)
    monkeypatch.setattr(ordering, "WORTH_CHAINING_BYTES", 1)
