"""Spark session setup and helpers for partitioning, caching and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an external session.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100 and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MIN_REPARTITION_BYTES = 200 * 2**10
SPLIT_BYTES = 64 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    ).getOrCreate()


def is_one_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Joins greatly inflate it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_deterministic(df: DataFrame) -> bool:
    """Return whether the plan is deterministic, e.g. has no random values or generated IDs."""
    return df._jdf.queryExecution().optimizedPlan().deterministic()


def repartition_small_input(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a unique key if the input is too small to give every core a file split.

    Use this before work that costs much more per byte than a shuffle, such as parsing text.
    Large inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not df.isStreaming
        and MIN_REPARTITION_BYTES < estimate_size_in_bytes(df) < cores * SPLIT_BYTES
    ):
        return df.repartition(cores, *key_cols)
    return df


@contextmanager
def override_config(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit.

    Unlike a scratch table, caching preserves partitioning. It also preserves lineage, so
    partitions on a lost executor are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so that a small write does not leave the cluster idle.

    Returns the results keyed by step name. Exceptions are raised only after every step has
    finished, so no write is still in progress when the caller cleans up or retries.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
