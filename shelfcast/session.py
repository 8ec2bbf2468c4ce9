"""Helpers for creating Spark sessions and temporarily changing their configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_CLUSTER_TASKS = 200
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 250_000

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints that no DataFrame references. Long-running streams require this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count, with a minimum on clusters as they may still be scaling up."""
    sc = spark.sparkContext
    min_tasks = 1 if sc.master.startswith("local") else MIN_CLUSTER_TASKS
    return max(sc.defaultParallelism, min_tasks)


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for a step that holds its rows in memory.

    Spark sizes partitions by compressed bytes, which does not reflect the step's memory usage.
    """
    parallelism = min(get_parallelism(spark), rows // MIN_TASK_ROWS)
    return max(math.ceil(rows / MAX_TASK_ROWS), parallelism, 1)


def create_isolated_session(
    spark: SparkSession, options: Mapping[str, str]
) -> SparkSession:
    """Clone the session with config overrides that do not affect jobs in other threads."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **options}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def fallback_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the options that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(options[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
