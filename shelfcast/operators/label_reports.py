"""Reports on the success labels: by category, by store, by percentile and over time."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    desc,
    explode,
    inline,
    last_day,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.columns import CATEGORY, HIERARCHY, ITEM, LABEL, LAUNCH_KEY, STORE
from shelfcast.functions.dates import utc_date
from shelfcast.operators import cohort, weekly
from shelfcast.operators.labels import label_launches, aggregate_launch_totals
from shelfcast.operators.lookup import MAX_HOT_KEYS, join_lookup
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.percentiles import exact_percentiles
from shelfcast.session import estimate_partition_count
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import materialize

ROLLUP_ALL_LABEL = "(all)"
# Lower than the usual rows per task: each row is duplicated (store and chain), merged and sorted.
STORE_WEEKS_PER_TASK = 50_000


def summarize_categories(labels: DataFrame) -> DataFrame:
    """Return each category's launch count, success count and threshold, ranked by launch count."""
    categories = labels.groupBy(CATEGORY).agg(
        F.count("*").alias("launch_count"),
        F.sum(LABEL).alias("success_count"),
        F.max("threshold").alias("threshold"),
    )
    ranked = with_row_number(categories, [desc("launch_count"), CATEGORY], "size_rank")
    return ranked.withColumn("size_rank", col("size_rank").cast("int"))


def sweep_percentiles(sales: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute each category's threshold and successes for all percentiles in the same passes."""
    totals = materialize(
        aggregate_launch_totals(sales).select(
            CATEGORY, "average_sales", "total_quantity"
        )
    )
    thresholds = (
        exact_percentiles(totals, [CATEGORY], "average_sales", percentiles)
        .groupBy(CATEGORY, col("value_count").alias("launch_count"))
        .agg(collect_list(struct("percent", "interpolated", "ceiling")).alias("cuts"))
    )
    return (
        join_lookup(totals, thresholds, [CATEGORY], "launch_count")
        .select("*", inline("cuts"))
        .filter(col("average_sales") >= col("ceiling"))
        .groupBy(
            CATEGORY,
            col("percent").cast("int").alias("success_percentile"),
            "launch_count",
            col("interpolated").alias("threshold"),
        )
        .agg(
            F.count("*").alias("success_count"),
            F.sum("total_quantity").alias("success_quantity"),
        )
    )


def compute_month_end_labels(
    movement: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute each item's point-in-time label at the end of every month that had a data delivery.

    Raw sales are aggregated once, by delivery month. Only those weekly totals are exploded across
    later months, and only after repartitioning by item. The partition count is based on the
    exploded row count, so partition size does not grow with the number of items or months.
    """
    month_end = last_day(utc_date(col("delivered_at")))
    records = cohort.with_sale_dates(movement).withColumn("load", month_end)
    weeks_by_load = materialize(weekly.aggregate_item_weeks(records, ["load"]))
    load_stats = sorted(
        weeks_by_load.groupBy("load")
        .agg(cohort.history_start_date(), F.count("*"))
        .collect()
    )
    history = cohort.History()
    months = []
    exploded_row_count = 0
    for i, (load_date, start_date, row_count) in enumerate(load_stats):
        history = history.extended(start_date)
        exploded_row_count += row_count * (len(load_stats) - i)
        months.append(struct(lit(load_date), lit(history.start).cast("date")))
    calendar = array(*months).cast("array<struct<as_of_date:date,history_start:date>>")
    exploded = (
        weeks_by_load.filter(cohort.is_valid_sale())
        .repartition(
            estimate_partition_count(movement.sparkSession, exploded_row_count), ITEM
        )
        .select("*", inline(calendar))
        .filter(col("as_of_date") >= col("load"))
    )

    scope = ["as_of_date"]
    weeks = weekly.merge_item_weeks(exploded, [*scope, "history_start"])
    sales = weekly.keep_new_item_weeks(weeks, settings, scope)
    final_label = when(
        col("as_of_date") == array_max(calendar["as_of_date"]), col(LABEL)
    )
    return (
        label_launches(sales, settings.percentile, scope)
        .groupBy("as_of_date", ITEM)
        .agg(F.sum("weeks_count").alias("weeks_count"), F.max(LABEL).alias(LABEL))
        .withColumn("final_success", F.max(final_label).over(Window.partitionBy(ITEM)))
    )


def compute_store_labels(movement: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Label launches within each store and add their chain-wide label. Scans the sales once.

    Sales are aggregated by store and week, then repartitioned by item. Only after that shuffle is
    each week duplicated into a store-level and a chain-level row. Skewed items are shuffled by
    store and by week instead.
    """
    scope = [STORE, "chain_wide"]
    chain_wide = col("chain_wide")

    def merge_weeks(weeks: DataFrame) -> DataFrame:
        return weekly.merge_item_weeks(weeks, [*scope, "history_start"])

    weeks = cohort.with_history_start(
        weekly.aggregate_item_weeks(cohort.get_valid_sales(movement), [STORE])
    )
    store_starts = weeks.groupBy(STORE).agg(
        cohort.history_start_date().alias("store_start"), F.count("*").alias("weeks")
    )
    weeks = join_lookup(weeks, store_starts, [STORE], "weeks", "left")
    non_skewed, skewed = map(
        _expand_store_and_chain_scopes, _partition_and_split_skewed_items(weeks)
    )
    parts = (
        merge_weeks(non_skewed),
        merge_weeks(skewed.filter(chain_wide)),
        skewed.filter(~chain_wide),
    )
    new_item_parts = [
        weekly.keep_new_item_weeks(part, settings, scope) for part in parts
    ]
    # Materialize so the task that merges and sorts the weeks need not also hold their totals.
    labels = label_launches(
        materialize(reduce(DataFrame.union, new_item_parts)), settings.percentile, scope
    )
    chain_labels = labels.filter(chain_wide).select(
        *LAUNCH_KEY, col(LABEL).alias("chain_success")
    )
    return (
        labels.filter(~chain_wide)
        .join(chain_labels, list(LAUNCH_KEY), "left")
        .select(
            STORE,
            *LAUNCH_KEY,
            "weeks_count",
            "average_sales",
            "threshold",
            LABEL,
            "chain_success",
        )
    )


def _partition_and_split_skewed_items(weeks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-skewed rows, repartitioned by item, and the skewed rows separately.

    Rows are counted per item hash bucket, which bounds the collected counts for any catalogue
    size. A bucket is skewed if it exceeds both half a partition and twice the mean bucket size.
    """
    bucket = pmod(xxhash64(ITEM), lit(MAX_HOT_KEYS))
    bucket_sizes = dict(weeks.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    shuffle_partitions = int(
        weeks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil(row_count / STORE_WEEKS_PER_TASK)
    )
    skew_threshold = max(row_count / num_partitions / 2, 2 * row_count / MAX_HOT_KEYS)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return weeks.filter(~is_skewed).repartition(num_partitions, ITEM), weeks.filter(
        is_skewed
    )


def _expand_store_and_chain_scopes(weeks: DataFrame) -> DataFrame:
    """Explode each week into a ``chain_wide`` row and, if it has a store, a store-level row.

    Store-level rows use the store's own history start. Chain-wide rows get store number 0, since
    a null join key would never match.
    """
    chain_wide = col("chain_wide")
    scoped_columns = {
        STORE: when(chain_wide, 0).otherwise(col(STORE)),
        "history_start": when(chain_wide, col("history_start")).otherwise(
            col("store_start")
        ),
    }
    return (
        weeks.withColumn("chain_wide", explode(lit([True, False])))
        .filter(chain_wide | col(STORE).isNotNull())
        .withColumns(scoped_columns)
    )


def get_top_launches(labels: DataFrame, count: int) -> DataFrame:
    """Return each category's best sellers. Each task applies the top-N limit before the shuffle."""
    sales_window = Window.partitionBy(CATEGORY).orderBy(
        desc("average_sales"), *LAUNCH_KEY
    )
    category_totals = labels.groupBy(CATEGORY).agg(
        F.sum("total_quantity").alias("category_quantity")
    )
    return (
        labels.withColumn("sales_rank", row_number().over(sales_window))
        .filter(col("sales_rank") <= count)
        .join(category_totals, CATEGORY)
        .select(
            CATEGORY,
            "sales_rank",
            ITEM,
            "family_name",
            "class_name",
            "average_sales",
            LABEL,
            try_divide("total_quantity", "category_quantity").alias("quantity_share"),
        )
    )


def roll_up_hierarchy(labels: DataFrame) -> DataFrame:
    """Aggregate distinct items, successes and units at class, category, family and chain level."""
    grouping_sets = [[ITEM, *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)]
    item_totals = labels.groupingSets(grouping_sets, *LAUNCH_KEY).agg(
        F.max(LABEL).alias(LABEL), F.sum("total_quantity").alias("total_quantity")
    )
    rollup = item_totals.groupBy(*HIERARCHY).agg(
        F.count("*").alias("item_count"),
        F.sum(LABEL).alias("success_count"),
        avg(LABEL).alias("success_rate"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    depth = sum(col(name).isNotNull().cast("int") for name in HIERARCHY)
    return rollup.select(depth.alias("depth"), "*").fillna(
        ROLLUP_ALL_LABEL, list(HIERARCHY)
    )
