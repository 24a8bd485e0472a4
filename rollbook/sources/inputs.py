"""Read job inputs from DataFrames, catalog tables, Parquet or CSV."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from weakref import WeakSet

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.coercion import apply_schema
from rollbook.operators.columns import LINE_ID, Schema, has_columns, trim_headers
from rollbook.operators.ordering import with_validated_line_id
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import read_csv
from rollbook.sources.scratch import materialize

log = logging.getLogger(__name__)

# A DataFrame, "table:<name>" for a table or view, or a path. Paths ending in ".parquet" are read
# as Parquet; any other path is read as a CSV file or a folder of CSV files.
Source = DataFrame | str

_TABLE_PREFIX = "table:"
_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")

_trusted_line_id_dfs: WeakSet[DataFrame] = WeakSet()


class MissingInputError(FileNotFoundError):
    """Raised when a required input was not provided or does not exist."""


def mark_line_id_trusted(df: DataFrame) -> DataFrame:
    """Mark this DataFrame instance as having a valid ``line_id`` so that jobs skip validation."""
    _trusted_line_id_dfs.add(df)
    return df


def with_line_id(df: DataFrame, further_ids: Sequence[str] = ()) -> DataFrame:
    """Validate an existing ``line_id``, or generate and materialize one in stored row order."""
    if has_columns(df, LINE_ID):
        return with_validated_line_id(df, further_ids)
    return materialize(df.select(F.monotonically_increasing_id().alias(LINE_ID), "*"))


def is_csv(source: Source) -> bool:
    """Return whether the source is read as CSV, in which case all its columns are strings."""
    if isinstance(source, DataFrame):
        return False
    return not (
        source.startswith(_TABLE_PREFIX) or source.rstrip("/").endswith(".parquet")
    )


def _read_source(
    spark: SparkSession, source: Source, further_ids: Sequence[str]
) -> DataFrame:
    if is_csv(source):
        return read_csv(spark, source, further_ids=further_ids)
    if isinstance(source, DataFrame):
        if source in _trusted_line_id_dfs:
            return trim_headers(source)
        df = source
    elif source.startswith(_TABLE_PREFIX):
        df = spark.table(source.removeprefix(_TABLE_PREFIX))
    else:
        df = spark.read.parquet(source)
    return with_line_id(trim_headers(df), further_ids)


def read_input(
    spark: SparkSession,
    source: Source,
    schema: Schema | None = None,
    *,
    further_ids: Sequence[str] = (),
) -> DataFrame:
    """Read a source, trim its column names, ensure a ``line_id`` and apply ``schema`` if given."""
    try:
        df = _read_source(spark, source, further_ids)
        return df if schema is None else apply_schema(df, schema)
    except AnalysisException as error:
        if error.getCondition() in _NOT_FOUND_ERRORS:
            raise MissingInputError(f"{source} does not exist") from error
        raise


def read_inputs(
    spark: SparkSession,
    sources: Mapping[str, Source | None],
    names: Iterable[str],
    *,
    schemas: Mapping[str, Schema] | None = None,
    skip_missing: bool = False,
) -> dict[str, DataFrame]:
    """Read the named inputs. Missing inputs raise, or log a warning if ``skip_missing`` is set."""

    def read_named_input(name: str) -> DataFrame | None:
        try:
            if sources.get(name) is None:
                raise MissingInputError(f"no source was given for {name}")
            return read_input(spark, sources[name], (schemas or {}).get(name))
        except MissingInputError as error:
            if not skip_missing:
                raise
            log.warning("skipping %s: %s", name, error)
            return None

    input_dfs = run_concurrently(
        spark, {name: partial(read_named_input, name) for name in names}
    )
    return {name: df for name, df in input_dfs.items() if df is not None}
