"""Reports on the current season's launches for category managers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cohort, label_reports, sales_reports, weekly
from shelfcast.operators.labels import label_launches
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings


def category_thresholds(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Rank categories by launch count and report each one's top-seller weekly sales threshold."""
    return label_reports.summarize_categories(
        inputs.load_labels(spark, data_dir, settings)
    )


def label_percentile_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (50, 75, 80, 90, 95, 99),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute each category's threshold and top-seller totals at each of the given percentiles."""
    return label_reports.sweep_percentiles(
        inputs.load_weekly_sales(spark, data_dir, settings), percentiles
    )


def labels_as_of_month_ends(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute point-in-time labels at each month end to show how early they stabilise."""
    return label_reports.compute_month_end_labels(
        inputs.movement(spark, data_dir), settings
    )


def store_success_labels(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Identify and label launches per store, and include the chain-wide label for comparison."""
    return label_reports.compute_store_labels(
        inputs.movement(spark, data_dir), settings
    )


def top_launches_per_category(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return each category's best-selling launches with their share of its units sold."""
    return label_reports.get_top_launches(
        inputs.load_labels(spark, data_dir, settings), count
    )


def hierarchy_launch_rollup(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Roll up new items, successes and units sold to class, category, family and chain level."""
    return label_reports.roll_up_hierarchy(
        inputs.load_labels(spark, data_dir, settings)
    )


def launch_survival(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the share of each monthly launch cohort still on sale, by weeks since launch."""
    lifespans_df = cohort.compute_item_lifespans(
        inputs.movement(spark, data_dir), settings.min_months
    )
    return sales_reports.compute_survival_by_launch_month(lifespans_df)


def launch_curves(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compare sales and waste of top sellers and other launches by category and selling week."""
    sales_df = inputs.load_weekly_sales(spark, data_dir, settings)
    master_df = weekly.build_weekly_master(
        sales_df, inputs.load_weekly_waste(spark, data_dir)
    )
    return sales_reports.compute_sales_curves(
        master_df, label_launches(sales_df, settings.percentile)
    )


def calendar_week_series(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build a gap-filled weekly sales and waste series for each new item, with a moving average."""
    sales_df = inputs.load_weekly_sales(spark, data_dir, settings)
    waste_df = inputs.load_weekly_waste(spark, data_dir)
    return sales_reports.build_gap_filled_series(
        sales_df, waste_df, settings.excluded_weeks
    )


def category_waste_ratio(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute waste per unit sold for new items, by category and week."""
    sales_df = inputs.load_weekly_sales(spark, data_dir, settings)
    return sales_reports.compute_waste_ratio(
        sales_df, inputs.load_weekly_waste(spark, data_dir)
    )


def promotion_lift(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the sales lift of launches in promoted versus non-promoted weeks, by category."""
    return sales_reports.compute_promotion_lift(
        inputs.load_weekly_sales(spark, data_dir, settings)
    )
