"""Weekly sales and waste reports for product launches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    floor,
    lead,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from shelfcast.columns import CATEGORY, ITEM, LABEL, LAUNCH_KEY, WEEK
from shelfcast.functions.numbers import total
from shelfcast.operators import cohort, weekly
from shelfcast.operators.percentiles import exact_median
from shelfcast.sources.scratch import materialize

MOVING_WINDOW_WEEKS = 4


def _full_weeks_between(start: Column, end: Column) -> Column:
    return floor(datediff(end, start) / 7).cast("int")


def compute_survival_by_launch_month(lifespans: DataFrame) -> DataFrame:
    """Compute survival rates by launch month and age, among launches observed for that long."""
    history_end = lifespans.agg(F.max("last_date")).scalar()
    first_date = col("first_date")
    # Pre-aggregate items with the same launch month and ages before exploding by age.
    launch_counts = (
        lifespans.filter(cohort.is_new_launch())
        .select(
            trunc(first_date, "month").alias("launch_month"),
            _full_weeks_between(first_date, history_end).alias("observed_age"),
            _full_weeks_between(first_date, col("last_date")).alias("reached_age"),
        )
        .groupBy("launch_month", "observed_age", "reached_age")
        .count()
    )
    survivors = when(col("age_weeks") <= col("reached_age"), col("count"))
    return (
        launch_counts.withColumn("age_weeks", explode(sequence(lit(0), "observed_age")))
        .groupBy("launch_month", "age_weeks")
        .agg(
            F.sum("count").alias("observed_count"),
            total(survivors).alias("surviving_count"),
        )
        .withColumn("survival_rate", col("surviving_count") / col("observed_count"))
    )


def compute_sales_curves(master: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute mean and median sales and mean waste per category, label and selling week."""
    keys = [CATEGORY, LABEL, "week_no"]
    labelled_sales = materialize(
        master.join(labels, list(LAUNCH_KEY)).select(
            *keys, "quantity_sold", "cumulative_quantity", "adjustment_amount"
        )
    )
    means = labelled_sales.groupBy(keys).agg(
        count("*").alias("item_count"),
        avg("quantity_sold").alias("mean_quantity"),
        avg("cumulative_quantity").alias("mean_cumulative_quantity"),
        avg(zeroifnull("adjustment_amount")).alias("mean_adjustment"),
    )
    return means.join(
        exact_median(labelled_sales, keys, "quantity_sold", "median_quantity"), keys
    ).select(
        *keys,
        "item_count",
        "mean_quantity",
        "median_quantity",
        "mean_cumulative_quantity",
        "mean_adjustment",
    )


def build_gap_filled_series(
    sales: DataFrame, waste: DataFrame, excluded_weeks: Sequence[date]
) -> DataFrame:
    """Build each item's sales and waste series from its first to last week, filling gaps with 0."""
    item_window = Window.partitionBy(ITEM).orderBy(WEEK)
    week, sold_week = col(WEEK), col("sold_week")
    # Explode each week with sales to also cover the missing weeks before the item's next sale.
    gap_weeks = coalesce(
        _full_weeks_between(week, lead(WEEK).over(item_window)) - 1, lit(0)
    )
    filled = (
        sales.groupBy(ITEM, WEEK)
        .agg(F.sum("quantity_sold").alias("quantity_sold"))
        .withColumns({"sold_week": week, "empty_weeks": gap_weeks})
        .withColumn("step", explode(sequence(lit(0), "empty_weeks")))
        .withColumn(WEEK, date_add(sold_week, col("step") * 7))
        .filter(~cohort.is_excluded_week(excluded_weeks))
    )
    quantity = when(week == sold_week, col("quantity_sold")).otherwise(0.0)
    series = filled.select(
        ITEM,
        WEEK,
        (_full_weeks_between(first(WEEK).over(item_window), week) + 1).alias(
            "calendar_week"
        ),
        (week == sold_week).alias("has_sales"),
        quantity.alias("quantity_sold"),
        avg(quantity)
        .over(item_window.rowsBetween(1 - MOVING_WINDOW_WEEKS, 0))
        .alias("moving_quantity"),
    )
    return weekly.join_waste(series, waste).select(
        *series.columns[:-1],
        zeroifnull("adjustment_amount").alias("adjustment_amount"),
        "moving_quantity",
    )


def compute_waste_ratio(sales: DataFrame, waste: DataFrame) -> DataFrame:
    """Compute waste per unit sold by category and week. An item's waste counts once per category."""
    item_sales = sales.groupBy(ITEM, CATEGORY, WEEK).agg(
        F.sum("quantity_sold").alias("quantity_sold")
    )
    quantity = col("quantity_sold")
    return (
        weekly.join_waste(item_sales, waste)
        .groupBy(CATEGORY, WEEK)
        .agg(
            count("*").alias("item_count"),
            F.sum(quantity).alias("quantity_sold"),
            total("adjustment_amount").alias("adjustment_amount"),
        )
        .withColumn(
            "waste_ratio", when(quantity > 0, col("adjustment_amount") / quantity)
        )
    )


def compute_promotion_lift(sales: DataFrame) -> DataFrame:
    """Compute each category's mean and median per-launch ratio of promoted to baseline sales."""
    is_promoted = col("on_promotion") > 0
    promoted_mean = avg(when(is_promoted, col("quantity_sold")))
    baseline_mean = avg(when(~is_promoted, col("quantity_sold")))
    lifts = materialize(
        sales.groupBy(*LAUNCH_KEY)
        .agg(when(baseline_mean > 0, promoted_mean / baseline_mean).alias("lift"))
        .select(CATEGORY, "lift")
    )
    means = lifts.groupBy(CATEGORY).agg(
        count("*").alias("launch_count"),
        count("lift").alias("comparable_count"),
        avg("lift").alias("mean_lift"),
    )
    return means.join(
        exact_median(lifts, [CATEGORY], "lift", "median_lift"), CATEGORY, "left"
    )
