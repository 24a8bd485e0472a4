"""Materialize intermediate tables in the shared ``spark.checkpoint.dir`` folder.

Results that are read several times or feed the next iteration are written there as Parquet.
They then survive executor loss, support column pruning, and give the optimizer accurate sizes
for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.session import is_one_process
from rollbook.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_one_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty, uniquely named folder under the shared checkpoint folder."""
    folder = get_shared_folder(spark) / f"{prefix}_{uuid.uuid4().hex}"
    folder.create()
    return folder


class ScratchTable:
    """A DataFrame materialized in a temporary folder that is deleted on application exit.

    The ``rows`` attribute reads the data back. ``totals`` holds the results of the aggregates
    passed as keyword arguments, which are observed during the write without an extra scan.
    ``codec`` overrides the session's compression codec.
    """

    def __init__(self, rows: DataFrame, codec: str | None = None, /, **metrics: Column):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "scratch")
        self._folder.remove_on_exit()
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            )
        rows.write.mode("append").parquet(self._folder.path, compression=codec)
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(self._folder.path)
        self.totals: dict[str, Any] = observation.get if metrics else {}

    def discard(self) -> None:
        """Delete the files immediately. ``rows`` must not be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return ScratchTable(rows, codec).rows


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a hash-partitioned shuffle."""
    return (
        "Exchange hashpartitioning"
        in rows._jdf.queryExecution().executedPlan().toString()
    )


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if it requires a shuffle, so that reuse does not repeat the shuffle."""
    return materialize(rows) if requires_shuffle(rows) else rows
