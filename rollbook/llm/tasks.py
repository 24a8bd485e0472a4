"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.cells import column
from rollbook.sources.scratch import create_scratch_folder

Part = TypeVar("Part")

# Applied only if not already set on the session. These settings do not affect results.
DEFAULT_SPARK_CONF = {
    # Tasks use tens of bytes of memory per character, so Spark's 64 MB default is far too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Use a shuffled hash join to avoid sorting texts when every build-side partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [("rollbook", resources.files("rollbook"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and apply ``DEFAULT_SPARK_CONF`` to any unset keys."""
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.sparkContext not in _prepared_contexts:
        folder = create_scratch_folder(spark, "library")
        folder.remove_on_exit()
        archive = folder / f"rollbook_{uuid.uuid4().hex}.zip"
        archive.write_bytes(_zip_library())
        spark.sparkContext.addPyFile(archive.uri())
        _prepared_contexts.add(spark.sparkContext)


def sanitise_text(name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one Arrow array, NumPy array or list per field of ``schema``."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def with_arrow_columns(
    df: DataFrame, ddl: str, func: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add or replace the ``ddl`` columns by applying ``func`` to ``inputs`` as Arrow arrays."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        return to_record_batch(func(*arrays), schema).to_struct_array()

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on its output.
    udf = F.arrow_udf(compute_struct, StructType.fromDDL(ddl)).asNondeterministic()
    temp_column = f"results_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_column, udf(*inputs)).drop(*schema.names)
    return computed.select("*", f"{temp_column}.*").drop(temp_column)


def map_batches(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists matching ``ddl``."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(process_partition, ddl)


def batch_by_size(
    items: Iterable[Part], get_size: Callable[[Part], int], limit: int
) -> Iterator[list[Part]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += get_size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
