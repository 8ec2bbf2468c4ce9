"""Success labels: whether a launch's average weekly sales reach a percentile of its category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.columns import CATEGORY, ITEM, LABEL, LAUNCH_KEY
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.percentiles import exact_percentiles
from shelfcast.sources.scratch import materialize


def aggregate_launch_totals(
    sales: DataFrame, scope: Sequence[str] = (), *extras: Column
) -> DataFrame:
    """Sum weekly sales per item and hierarchy. The average covers only weeks that had sales."""
    aggregations = F.sum("quantity_sold").alias("total_quantity"), count("*").alias(
        "weeks_count"
    )
    totals = sales.groupBy(*scope, *LAUNCH_KEY).agg(*aggregations, *extras)
    return totals.withColumn(
        "average_sales", col("total_quantity") / col("weeks_count")
    )


def label_launches(
    sales: DataFrame,
    percentile: float,
    scope: Sequence[str] = (),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return `aggregate_launch_totals` with the category's ``threshold`` and the success label.

    A launch exactly at the threshold counts as a success. ``extras`` are additional per-launch
    aggregations, computed in the same pass.
    """
    totals = materialize(aggregate_launch_totals(sales, scope, *extras))
    keys = [*scope, CATEGORY]
    thresholds = exact_percentiles(totals, keys, "average_sales", [percentile])
    return join_lookup(totals, thresholds, keys, "value_count").select(
        *totals.columns,
        col("interpolated").alias("threshold"),
        (col("average_sales") >= col("ceiling")).cast("int").alias(LABEL),
    )


def aggregate_max_labels(labels: DataFrame, keys: Sequence[str] = (ITEM,)) -> DataFrame:
    """Return one label per key, which is positive if the launch succeeded under any hierarchy."""
    return labels.groupBy(*keys).agg(F.max(LABEL).alias(LABEL))
