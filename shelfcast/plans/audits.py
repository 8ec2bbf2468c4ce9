"""Audits of input data quality and of the records excluded from the feature table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits, cohort
from shelfcast.operators.labels import label_launches
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings


def movement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad timestamps, nulls, duplicates, late rows and calendar errors per daily load."""
    return audits.summarize_delivery_quality(inputs.movement(spark, data_dir))


def cohort_funnel(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Count the records, items and units remaining after each weekly sales filter."""
    return audits.build_filter_funnel(inputs.movement(spark, data_dir), settings)


def unmatched_waste(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the weekly waste excluded from the weekly master table, with the reason."""
    movement = inputs.movement(spark, data_dir)
    adjustments = inputs.adjustments(spark, data_dir)
    return audits.find_unmatched_waste(movement, adjustments, settings)


def item_hierarchy_conflicts(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Find new items in multiple hierarchies, flagging label conflicts and out-of-order weeks."""
    sales = inputs.load_weekly_sales(spark, data_dir, settings)
    return audits.find_hierarchy_conflicts(
        sales, label_launches(sales, settings.percentile)
    )


def misspelled_launches(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Find apparent launches that are spelling variants of an item sold earlier."""
    lifespans = cohort.compute_item_lifespans(
        inputs.movement(spark, data_dir), settings.min_months
    )
    return audits.find_spelling_variants(lifespans)


def link_renamed_items(
    spark: SparkSession, data_dir: str, *, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Group items by shared item numbers to detect renamed items misclassified as launches."""
    return audits.group_linked_products(
        inputs.movement(spark, data_dir), settings.min_months
    )
