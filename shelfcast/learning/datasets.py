"""MLlib training data preparation that makes seeded fits reproducible on any cluster."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.columns import LABEL
from shelfcast.sources.scratch import materialize

MIN_PARTITIONS = 4
MAX_ROWS_PER_PARTITION = 1_000_000
MAX_PARALLEL_FITS = 8

# Declaring both classes saves a pass over the data and works even if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Task = TypeVar("Task")
Result = TypeVar("Result")


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame with partitioning and row order that depend only on its keys.

    MLlib seeds its sampling per partition, so a different layout would produce a different model.
    """
    row_count = df.count()
    # The square root term adds parallelism for mid-sized tables without depending on cluster size.
    num_partitions = max(
        MIN_PARTITIONS,
        math.isqrt(row_count) // 80,
        row_count // MAX_ROWS_PER_PARTITION + 1,
    )
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))


def class_weight(success_weight: float, failure_weight: float = 1) -> Column:
    """Return the class weight for each row's label."""
    return when(col(LABEL) == 1, float(success_weight)).otherwise(float(failure_weight))


def build_input_assembler(inputs: Sequence[str]) -> VectorAssembler:
    """Build an assembler that combines the input columns, in order, into a ``features`` vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features")


def build_weighted_examples(
    df: DataFrame, inputs: Sequence[str], success_weight: float
) -> DataFrame:
    """Build the ``features``, ``label`` and ``weight`` columns for training a classifier.

    Weights are scaled to integers, e.g. 8.3:1 becomes 83:10. Trees depend only on the ratio, and
    integer sums are exact regardless of the order in which tasks finish.
    """
    ratio = Fraction(success_weight).limit_denominator(1000)
    assembled = build_input_assembler(inputs).transform(df)
    return assembled.select(
        "features",
        col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        class_weight(ratio.numerator, ratio.denominator).alias("weight"),
    )


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Task], Result], tasks: Iterable[Task]
) -> list[Result]:
    """Run distributed fits concurrently from a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), task) for task in tasks
        ]
        return [future.result() for future in futures]
