"""Load the registry into an SQL database that enforces key constraints.

Spark validates the rows and writes the valid ones to staging tables in parallel. The database then
loads all six target tables from staging in a single transaction, so the load is atomic.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from rollbook.functions.dates import ISO
from rollbook.operators.coercion import warn_on_unparsed_date_columns
from rollbook.operators.columns import LINE_ID, create_literal_df
from rollbook.plans.registry import SCHEMA, TABLE_NAMES
from rollbook.sources.inputs import Source, read_inputs

log = logging.getLogger(__name__)

_STAGING = {name: f"{name}_staging" for name in TABLE_NAMES}
