"""Shared corpus fixtures."""

from __future__ import annotations

import pytest

from rollbook.llm.corpus import read_table
from tests.llm.odd_rows import create_edge_case_documents


@pytest.fixture(scope="session")
def documents(spark, larger_data):
    """A thousand realistic documents."""
    return read_table(spark, larger_data, "documents")


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case documents with nulls, duplicates, extreme lengths and conflicting column names."""
    return create_edge_case_documents(spark)
