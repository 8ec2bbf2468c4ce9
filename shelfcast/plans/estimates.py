"""Approximate aggregations in bounded memory, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import MODEL_INPUTS
from shelfcast.operators import cohort, estimates
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings


def approx_category_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_error: float = 0.01,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Estimate each category's success threshold, with ``rank_error`` as the relative error."""
    sales = inputs.load_weekly_sales(spark, data_dir, settings)
    return estimates.estimate_thresholds(sales, settings.percentile, rank_error)


def approx_input_ranges(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each model input's percentile range, to suggest bounds that exclude outliers."""
    return estimates.estimate_percentile_ranges(
        inputs.load_history(spark, data_dir), MODEL_INPUTS, rank_error
    )


def approx_weekly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items, store listings and cumulative items per category and week."""
    return estimates.estimate_weekly_assortment(
        cohort.get_valid_sales(inputs.movement(spark, data_dir))
    )


def approx_busiest_items(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the frequent items that account for at least ``share`` of a week's sales records."""
    return estimates.find_frequent_items(
        cohort.get_valid_sales(inputs.movement(spark, data_dir)), share
    )
