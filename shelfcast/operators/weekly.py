"""Weekly sales and waste aggregations.

Every cohort filter can be evaluated on an item's weekly totals. Raw sales are therefore rolled up
first, in one pass with map-side aggregation, and all later steps use that much smaller table.

``scope`` lists extra grouping columns, such as the store. The filters apply separately per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    row_number,
    struct,
)

from shelfcast.columns import HIERARCHY, ITEM, LAUNCH_KEY, WEEK
from shelfcast.functions.combine import all_of, with_pushdown_barrier
from shelfcast.functions.dates import parse_dayfirst_date, week_start
from shelfcast.functions.numbers import nan_to_null, total
from shelfcast.functions.text import week_label
from shelfcast.operators import cohort
from shelfcast.settings import FeatureSettings

WEEKLY_SALES_COLUMNS = (*LAUNCH_KEY, WEEK, "quantity_sold", "on_promotion")


def _sales_aggregates() -> list[Column]:
    return [total(name).alias(name) for name in ("quantity_sold", "on_promotion")]


def aggregate_item_weeks(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate dated sales of all items to one date span per item, hierarchy and week."""
    return cohort.aggregate_sale_spans(
        sales, [*scope, *LAUNCH_KEY, WEEK], *_sales_aggregates()
    )


def merge_item_weeks(parts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Merge partial results of `aggregate_item_weeks`, such as those of several loads or stores."""
    return cohort.merge_spans(parts, [*scope, *LAUNCH_KEY, WEEK], *_sales_aggregates())


def is_new_item_week(settings: FeatureSettings) -> Column:
    """Return a predicate for weeks that pass all cohort filters and have a complete hierarchy."""
    return (
        all_of(cohort.build_cohort_filters(settings).values())
        & cohort.has_full_hierarchy()
    )


def keep_new_item_weeks(
    weeks: DataFrame, settings: FeatureSettings, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter `aggregate_item_weeks` rows with a ``history_start`` by `is_new_item_week`."""
    new_item_weeks = cohort.with_lifespan(weeks, scope).filter(
        is_new_item_week(settings)
    )
    return new_item_weeks.select(*scope, *WEEKLY_SALES_COLUMNS)


def weekly_sales(movement: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Sum new items' units and promoted records per hierarchy and week, across all stores."""
    weeks = cohort.with_history_start(
        aggregate_item_weeks(cohort.get_valid_sales(movement))
    )
    return keep_new_item_weeks(weeks, settings)


def selling_week_window() -> WindowSpec:
    """Return the per-item window that numbers selling weeks, ordered by hierarchy, then week."""
    return Window.partitionBy(ITEM).orderBy(*HIERARCHY, WEEK)


def with_cumulative_sales(sales: DataFrame) -> DataFrame:
    """Add each item's running total of units. It does not reset when the hierarchy changes."""
    cumulative_window = selling_week_window().rowsBetween(Window.unboundedPreceding, 0)
    return sales.withColumn(
        "cumulative_quantity", F.sum("quantity_sold").over(cumulative_window)
    )


def with_week_number(sales: DataFrame) -> DataFrame:
    """Add ``week_no``, which counts an item's weeks with sales rather than calendar weeks."""
    return sales.withColumn("week_no", row_number().over(selling_week_window()))


def get_valid_adjustments(adjustments: DataFrame) -> DataFrame:
    """Return valid adjustments with their week. Zero amounts are dropped; null amounts are kept."""
    week = with_pushdown_barrier(week_start(parse_dayfirst_date(col("adjusted_at"))))
    return (
        adjustments.filter(
            col(ITEM).isNotNull() & ~col("adjustment_amount").eqNullSafe(0)
        )
        .withColumn("adjustment_amount", nan_to_null("adjustment_amount"))
        .withColumn(WEEK, week)
        .filter(col(WEEK).isNotNull())
    )


def aggregate_weekly_waste(adjustments: DataFrame) -> DataFrame:
    """Sum the signed adjustment amounts per item and week."""
    return (
        get_valid_adjustments(adjustments)
        .groupBy(ITEM, WEEK)
        .agg(total("adjustment_amount").alias("adjustment_amount"))
    )


def with_cumulative_waste(waste: DataFrame) -> DataFrame:
    """Add each item's running total of waste."""
    cumulative_window = (
        Window.partitionBy(ITEM).orderBy(WEEK).rowsBetween(Window.unboundedPreceding, 0)
    )
    return waste.withColumn(
        "cumulative_adjustment", F.sum("adjustment_amount").over(cumulative_window)
    )


def join_waste(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Left join waste to sales by item and week. Waste without a matching sales row is dropped.

    Waste is collected into one map per item, so sales partitioned by item are not shuffled again.
    """
    value_columns = [name for name in waste.columns if name not in (ITEM, WEEK)]
    waste_by_week = map_from_entries(collect_list(struct(WEEK, struct(*value_columns))))
    joined = sales.join(
        waste.groupBy(ITEM).agg(waste_by_week.alias("waste")), ITEM, "left"
    )
    matched_waste = col("waste")[col(WEEK)]
    return joined.withColumns(
        {name: matched_waste[name] for name in value_columns}
    ).drop("waste")


def build_weekly_master(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Join weekly sales and waste, adding both running totals and the selling week number."""
    numbered_sales = with_week_number(with_cumulative_sales(sales))
    return join_waste(numbered_sales, with_cumulative_waste(waste)).select(
        *WEEKLY_SALES_COLUMNS,
        "cumulative_quantity",
        "adjustment_amount",
        "cumulative_adjustment",
        "week_no",
        week_label(col("week_no")).alias("sale_week"),
    )
