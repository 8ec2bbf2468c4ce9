"""Build the feature table: each new item's first selling weeks pivoted to columns, plus a label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfcast.columns import (
    ITEM,
    LABEL,
    MEASURES,
    is_week_column,
    week_column,
    week_columns,
)
from shelfcast.functions.combine import any_of
from shelfcast.functions.numbers import total
from shelfcast.operators import weekly
from shelfcast.operators.labels import label_launches
from shelfcast.settings import FeatureSettings

# Differences up to this tolerance are treated as floating-point error from summation order.
CHANGE_TOLERANCE = 1e-6


def select_first_weeks(sales: DataFrame, waste: DataFrame, num_weeks: int) -> DataFrame:
    """Return each item's first ``num_weeks`` selling weeks, numbered and joined with waste."""
    return weekly.join_waste(
        weekly.with_week_number(sales).filter(col("week_no") <= num_weeks), waste
    )


def _week_pivot_aggregates(num_weeks: int) -> list[Column]:
    return [
        total(when(col("week_no") == week_no, col(measure)))
        .cast("double")
        .alias(week_column(measure, week_no))
        for measure in MEASURES
        for week_no in range(1, num_weeks + 1)
    ]


def pivot_weeks(
    numbered_weeks: DataFrame, num_weeks: int, *extra_aggs: Column
) -> DataFrame:
    """Pivot numbered weeks to one row per item, filling missing weeks and missing waste with 0."""
    return numbered_weeks.groupBy(ITEM).agg(
        *_week_pivot_aggregates(num_weeks), *extra_aggs
    )


def build_unlabelled_features(
    sales: DataFrame, waste: DataFrame, num_weeks: int
) -> DataFrame:
    """Build the feature table for scoring, which does not need the label column."""
    return pivot_weeks(select_first_weeks(sales, waste, num_weeks), num_weeks)


def launch_features(
    movement: DataFrame,
    adjustments: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build the labelled feature table from raw sales and waste, scanning each input once.

    A single pass partitioned by item computes each launch's totals and its partial sums for the
    item's weekly feature columns.
    """
    numbered_weeks = weekly.with_week_number(weekly.weekly_sales(movement, settings))
    weeks_with_waste = weekly.join_waste(
        numbered_weeks, weekly.aggregate_weekly_waste(adjustments)
    )
    launches = label_launches(
        weeks_with_waste,
        settings.percentile,
        extras=_week_pivot_aggregates(settings.weeks),
    )
    feature_sums = [F.sum(name).alias(name) for name in week_columns(settings.weeks)]
    return launches.groupBy(ITEM).agg(*feature_sums, F.max(LABEL).alias(LABEL))


def diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two feature tables, returning each item's ``change_type``, old label and new values."""
    if old_df.columns != new_df.columns:
        raise ValueError("feature tables with different columns cannot be compared")
    feature_cols = [name for name in new_df.columns if is_week_column(name)]
    old_values = old_df.select(
        ITEM, col(LABEL).alias("old_success"), struct(*feature_cols).alias("old")
    )
    value_pairs = [(col(name), col("old")[name]) for name in feature_cols]
    features_changed = any_of(
        (new != old) & (F.abs(new - old) > CHANGE_TOLERANCE) for new, old in value_pairs
    )
    change_type = (
        when(col("old_success").isNull(), "insert")
        .when(col(LABEL).isNull(), "delete")
        .when((col(LABEL) != col("old_success")) | features_changed, "update")
        .otherwise("unchanged")
    )
    return new_df.join(old_values, ITEM, "full").select(
        ITEM, change_type.alias("change_type"), "old_success", *feature_cols, LABEL
    )
