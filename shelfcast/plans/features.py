"""Plans for each stage of the pipeline from raw sales and waste to the labelled feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import HIERARCHY, ITEM, MEASURES, WEEK
from shelfcast.functions.dates import build_utc_timestamp
from shelfcast.jobs.incremental import PublishedFeatures, WeeklySalesTable
from shelfcast.operators import cohort, weekly
from shelfcast.operators.features import select_first_weeks, launch_features
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.scratch import resolve_output_folder

# A longer observation window with more lenient thresholds. Also excludes Christmas week.
EIGHT_WEEK_SETTINGS = FeatureSettings(
    weeks=8,
    percentile=80,
    min_months=2,
    excluded_weeks=(date(2019, 12, 23), date(2020, 4, 27)),
)
FIRST_PUBLICATION_DATE = date(2020, 4, 1)


def item_lifespans(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each item's first and last sale date and its cohort: established, new or too short."""
    lifespans = cohort.compute_item_lifespans(
        inputs.movement(spark, data_dir), settings.min_months
    )
    return lifespans.drop("record_count")


def new_item_movement(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the sales records of new items, without their launch week and the excluded weeks."""
    return cohort.filter_new_item_sales(inputs.movement(spark, data_dir), settings)


def weekly_sales(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Sum new items' weekly units and promoted records across all stores, with a running total."""
    return weekly.with_cumulative_sales(
        inputs.load_weekly_sales(spark, data_dir, settings)
    )


def weekly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's weekly waste with a running total, ordered by item and week."""
    # Range partition by item so that the window and the final sort share a single shuffle.
    partitioned_waste = inputs.load_weekly_waste(spark, data_dir).repartitionByRange(
        ITEM
    )
    return weekly.with_cumulative_waste(partitioned_waste).orderBy(ITEM, WEEK)


def weekly_master(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Join new items' weekly sales with their waste, and number their selling weeks."""
    sales = inputs.load_weekly_sales(spark, data_dir, settings)
    return weekly.build_weekly_master(sales, inputs.load_weekly_waste(spark, data_dir))


def first_selling_weeks(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the source week and hierarchy of each feature column, to trace unexpected values."""
    sales = inputs.load_weekly_sales(spark, data_dir, settings)
    waste = inputs.load_weekly_waste(spark, data_dir)
    first_weeks = select_first_weeks(sales, waste, settings.weeks)
    return first_weeks.select(ITEM, "week_no", WEEK, *HIERARCHY, *MEASURES)


def item_success_labels(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Label each launch a success if its weekly average reaches its category's percentile."""
    return inputs.load_labels(spark, data_dir, settings)


def build_launch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the feature table as CSV: each new item's first selling weeks, and its label."""
    path = f"{resolve_output_folder(spark, output_dir)}/features"
    movement = inputs.movement(spark, data_dir)
    adjustments = inputs.adjustments(spark, data_dir)
    write_feature_csv(launch_features(movement, adjustments, settings), path)
    return read_feature_csv(spark, path)


def launch_features_eight_weeks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for eight weeks, the 80th percentile and a two-month min lifespan."""
    return build_launch_features(
        spark, data_dir, settings=EIGHT_WEEK_SETTINGS, output_dir=output_dir
    )


def merge_weekly_sales_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the weekly sales table with each month's unprocessed deliveries."""
    table = WeeklySalesTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/weekly_sales", settings
    )
    table.apply_monthly_loads(inputs.movement(spark, data_dir))
    return table.read()


def refresh_launch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    first_publication: date = FIRST_PUBLICATION_DATE,
    settings: FeatureSettings = FeatureSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the published feature table and return the changes for each item.

    If the table does not exist yet, it is initialized from deliveries before ``first_publication``.
    """
    published = PublishedFeatures(
        spark, f"{resolve_output_folder(spark, output_dir)}/published_features"
    )
    movement = inputs.movement(spark, data_dir)
    adjustments = inputs.adjustments(spark, data_dir)
    if not published.table.exists:
        before_cutoff = col("delivered_at") < build_utc_timestamp(
            lit(first_publication)
        )
        initial_features = launch_features(
            movement.filter(before_cutoff), adjustments.filter(before_cutoff), settings
        )
        published.table.replace(initial_features)
    return published.refresh(launch_features(movement, adjustments, settings))
