"""Helpers for collecting Spark task metrics from a block of test code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from shelfcast.sources.schemas import MOVEMENT, TABLE_COLUMNS
from tests.bakery import make_sale


@dataclass
class TaskMetrics:
    """Shuffle bytes written and input rows read, summed across all tasks."""

    shuffled_bytes: int = 0
    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Aggregate metrics for jobs this thread starts in the block. Totals are populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_bytes += attempt.shuffleWriteBytes()
        metrics.rows_read += attempt.inputRecords()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by one full shuffle of the DataFrame."""
    with measured(df.sparkSession) as metrics:
        df.repartition(8).write.format("noop").mode("overwrite").save()
    return metrics.shuffled_bytes


def create_incompressible_sales_df(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate distinct sales records with incompressible synthetic descriptions."""
    column_exprs = {
        name: lit(value) for name, value in make_sale("06/01/2020", None, 1.0).items()
    }
    column_exprs["movement_id"] = col("id")
    column_exprs["item_description"] = sha2(col("id").cast("string"), 512)
    schema = TABLE_COLUMNS[MOVEMENT]
    columns = [
        column_exprs.get(name, lit(None)).cast(schema[name]).alias(name)
        for name in schema
    ]
    return spark.range(row_count).select(columns)
