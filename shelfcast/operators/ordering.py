"""Row numbers and running totals for data too large to sort in a single task.

A window function sends a whole group to one task. These operators range-partition the data
instead, process each partition independently, and add an offset from the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_dataframe


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers from 1. The order of ties is unspecified."""
    # Break ties by source partition, so a skewed value is spread over many range partitions.
    order_by = [*order_by, "_origin"]
    # Range bounds are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_id")).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=1)
    offsets = create_small_dataframe(
        df.sparkSession,
        [
            {"_range": partition_id, "_shift": start - min_id}
            for (partition_id, _, min_id), start in zip(partition_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<amount>``, including the current row, and the group's ``total_<amount>``.

    ``order_by`` must be unique within a group, as it is after aggregating by that column.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            count("*").alias("_length"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
        .select(
            *keys,
            "_range",
            "_length",
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amount_cols
            ],
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in amount_cols
            ],
        )
    )
    partition_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(partition_window)
        for name in amount_cols
    }
    joined = join_lookup(partitioned, offsets, [*keys, "_range"], "_length")
    return joined.withColumns(running_totals).drop("_range", "_length")


def with_row_number_by_value(
    df: DataFrame, order_by: str, output_col: str
) -> DataFrame:
    """Like `with_row_number` for a non-null, low-cardinality column, without materializing ``df``.

    Each value's rows are hashed into buckets. Cumulative bucket sizes give each bucket's offset.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn(
        "_lot", pmod(xxhash64(*df.columns), lit(isqrt(4 * num_partitions)))
    )
    bucket_sizes = bucketed.groupBy(
        lit(0).alias("all"), struct(order_by, "_lot").alias("lot")
    ).count()
    offset = col("running_count") - col("count")
    bucket_offsets = with_running_totals(
        materialize(bucket_sizes), ["all"], "lot", ["count"]
    ).select(
        "lot.*",
        col("count").alias("_size"),
        offset.alias("_before"),
        (offset / col("total_count") * num_partitions).cast("int").alias("_range"),
    )
    partitioned = join_lookup(
        bucketed, bucket_offsets, [order_by, "_lot"], "_size"
    ).repartitionById(num_partitions, "_range")
    bucket_row_number = row_number().over(
        Window.partitionBy("_range", "_before").orderBy(order_by)
    )
    return partitioned.select(
        *df.columns, (col("_before") + bucket_row_number).alias(output_col)
    )
