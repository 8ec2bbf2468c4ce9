"""Approximate aggregations using mergeable sketches with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfcast.columns import CATEGORY, ITEM, STORE, WEEK
from shelfcast.operators.labels import aggregate_launch_totals
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

# Each distinct-count sketch retains 2 ** 13 hashes, for a standard error of about 1.1 percent.
DISTINCT_SKETCH_BITS = 13


def _rank_error_to_accuracy(rank_error: float) -> int:
    return round(2 / rank_error)


def estimate_thresholds(
    sales: DataFrame, percentile: float, rank_error: float
) -> DataFrame:
    """Estimate each category's success threshold, with an exact count of launches that meet it."""
    launch_totals = materialize(
        aggregate_launch_totals(sales).select(CATEGORY, "average_sales")
    )
    approx_threshold = percentile_approx(
        "average_sales", percentile / 100, _rank_error_to_accuracy(rank_error)
    )
    thresholds = launch_totals.groupBy(CATEGORY).agg(
        count("*").alias("launch_count"), approx_threshold.alias("threshold")
    )
    return (
        join_lookup(launch_totals, thresholds, [CATEGORY], "launch_count")
        .groupBy(thresholds.columns)
        .agg(count_if(col("average_sales") >= col("threshold")).alias("success_count"))
    )


def estimate_percentile_ranges(
    features: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate each column's p1, p50 and p99, ignoring zeros as missing weeks are zero-filled."""
    summaries = []
    for name in columns:
        nonzero_value = nullifzero(name)
        percentiles = percentile_approx(
            nonzero_value, [0.01, 0.5, 0.99], _rank_error_to_accuracy(rank_error)
        )
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(nonzero_value).alias("value_count"),
                *[
                    percentiles[i].alias(label)
                    for i, label in enumerate(("p01", "p50", "p99"))
                ],
            )
        )
    return features.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def estimate_weekly_assortment(sales: DataFrame) -> DataFrame:
    """Estimate distinct items, store listings and cumulative distinct items per category and week.

    A theta sketch retains the smallest hashes, so the estimates are unaffected by duplicates or
    row order.
    """
    listing_hash = when(col(STORE).isNotNull(), xxhash64(ITEM, STORE))
    cumulative_window = (
        Window.partitionBy(CATEGORY)
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sketch = theta_union_agg("items", DISTINCT_SKETCH_BITS).over(
        cumulative_window
    )
    return (
        sales.filter(col(CATEGORY).isNotNull())
        .select(
            CATEGORY, WEEK, xxhash64(ITEM).alias("item"), listing_hash.alias("listing")
        )
        .groupBy(CATEGORY, WEEK)
        .agg(
            count("*").alias("record_count"),
            theta_sketch_agg("item", DISTINCT_SKETCH_BITS).alias("items"),
            theta_sketch_agg("listing", DISTINCT_SKETCH_BITS).alias("listings"),
        )
        .select(
            CATEGORY,
            WEEK,
            "record_count",
            theta_sketch_estimate("items").alias("item_count"),
            theta_sketch_estimate("listings").alias("listing_count"),
            theta_sketch_estimate(cumulative_sketch).alias("items_to_date"),
        )
    )


def find_frequent_items(sales: DataFrame, min_share: float) -> DataFrame:
    """Find each week's heavy hitters: all items with at least ``min_share`` of its records.

    Items below half that share are never returned. The frequent-items sketch is sized to keep the
    count error below ``min_share / 4`` of the week's records.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    top_items = call_function(
        "approx_top_k", col(ITEM), lit(top_k), lit(max_items_tracked)
    )
    return (
        sales.groupBy(WEEK)
        .agg(count("*").alias("week_records"), top_items.alias("leaders"))
        .select(WEEK, "week_records", inline("leaders"))
        .filter(col("count") >= 0.75 * min_share * col("week_records"))
        .select(
            WEEK,
            col("item").alias(ITEM),
            "week_records",
            col("count").alias("record_count"),
        )
    )
