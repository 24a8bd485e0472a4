"""Helpers for reading a table as a stream and merging micro-batches into tables.

These jobs do not use watermarks: corrections to marks arrive months late, and no row may be
dropped. State is stored on disk, in RocksDB or Parquet, rather than on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import is_one_process
from rollbook.sources.folders import Folder, escape_glob

# Defaults for streaming queries; values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, or a single file as one micro-batch."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        path = f"{parent or '.'}/{{{escape_glob(name)}}}"
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


@contextmanager
def _apply_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query copies them when it starts."""
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    folder: Folder,
    on_batch: Callable[[int, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch(batch_id, batch_df)`` with new or updated rows.

    By default the query processes the available data and stops. If ``every`` is a trigger interval
    such as ``"1 minute"``, it keeps running. On restart it resumes from the checkpoint under
    ``folder``, replaying any unfinished batch with the same batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    spark = stream_df.sparkSession
    config = dict(STATE_STORE_CONFIG)
    if is_one_process(spark):
        # Each partition has its own state store, and Spark does not coalesce stateful partitions.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _apply_default_config(spark, config):
        return writer.foreachBatch(
            lambda batch_df, batch_id: on_batch(batch_id, batch_df)
        ).start()
