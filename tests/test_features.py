"""Tests for cohorts, weekly aggregates, labels and features against hand-computed results."""

from datetime import date

import pytest

from shelfcast.operators.features import launch_features
from shelfcast.plans import audits, features
from shelfcast.settings import FeatureSettings
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT
from tests import bakery
from tests.support import create_input_df, to_sorted_rows

EXPECTED_FEATURES = [
    ("ALPHA", 15, 20, 30, 40, 2, 0, 1, 0, 2, 0, 4, 0, 1),
    ("CLAMP", 20, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("LATE", 6, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ("MONDAY", 8, 12, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
    ("SOLO", 0, 4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ("TIE", 6, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
]


def compute_launch_features(spark, sales, settings=FeatureSettings()):
    movement_df = create_input_df(spark, MOVEMENT, sales).repartition(5)
    return launch_features(
        movement_df, create_input_df(spark, ADJUSTMENTS, bakery.WASTE), settings
    )


def test_cohorts(spark, bakery_tables):
    lifespans_df = features.item_lifespans(spark, bakery_tables)
    assert to_sorted_rows(lifespans_df.filter("cohort != 'new'").drop("last_date")) == [
        ("EXACT", date(2020, 1, 31), date(2020, 1, 1), date(2020, 2, 29), "too_short"),
        ("OLD", date(2020, 1, 1), date(2020, 1, 1), date(2020, 2, 1), "established"),
    ]


def test_weekly_master(spark, bakery_tables):
    master_df = features.weekly_master(spark, bakery_tables)
    assert to_sorted_rows(
        master_df.drop("family_name", "category_name", "class_name", "week_no")
    ) == [
        ("ALPHA", date(2020, 1, 13), 15, 2, 15, 2, 9, "Week1"),
        ("ALPHA", date(2020, 1, 20), 20, 0, 35, None, None, "Week2"),
        ("ALPHA", date(2020, 2, 3), 30, 1, 65, 4, 22, "Week3"),
        ("ALPHA", date(2020, 2, 10), 40, 0, 105, None, None, "Week4"),
        ("ALPHA", date(2020, 2, 17), 45, 0, 150, None, None, "Week5"),
        ("CLAMP", date(2020, 2, 24), 20, 0, 20, None, None, "Week1"),
        ("LATE", date(2020, 3, 16), 6, 0, 6, 0, 0, "Week1"),
        ("MONDAY", date(2020, 1, 13), 8, 0, 8, None, None, "Week1"),
        ("MONDAY", date(2020, 2, 10), 12, 1, 20, 0, 0, "Week2"),
        ("SOLO", date(2020, 1, 20), 0, 0, 0, None, None, "Week1"),
        ("SOLO", date(2020, 2, 17), 4, 0, 4, None, None, "Week2"),
        ("TIE", date(2020, 3, 9), 6, 0, 6, None, None, "Week1"),
    ]


def test_weekly_waste_is_sorted_by_item_and_week(spark, tables):
    keys = [row[:2] for row in features.weekly_waste(spark, tables).collect()]
    assert keys == sorted(keys)


def test_labels(spark, bakery_tables):
    labels_df = features.item_success_labels(spark, bakery_tables)
    assert to_sorted_rows(labels_df.drop("family_name", "class_name")) == [
        ("ALPHA", "Bread", 150, 5, 30, 28, 1),
        ("CLAMP", "Bread", 20, 1, 20, 28, 0),
        ("LATE", "Deli", 6, 1, 6, 6, 1),
        ("MONDAY", "Bread", 20, 2, 10, 28, 0),
        ("SOLO", "Soup", 4, 2, 2, 2, 1),
        ("TIE", "Deli", 6, 1, 6, 6, 1),
    ]


def test_feature_table_is_overwritten_as_csv_with_header(
    spark, bakery_tables, tmp_path
):
    for _ in range(2):
        features_df = features.build_launch_features(
            spark, bakery_tables, output_dir=str(tmp_path)
        )
    assert to_sorted_rows(features_df) == EXPECTED_FEATURES
    csv_text = next((tmp_path / "features").glob("*.csv")).read_text()
    assert csv_text.splitlines()[0] == ",".join(features_df.columns)


def test_features_are_independent_of_input_order(spark):
    assert (
        to_sorted_rows(compute_launch_features(spark, bakery.SALES[::-1]))
        == EXPECTED_FEATURES
    )


def test_item_in_two_hierarchies_yields_one_row_with_max_label(spark):
    sales = [*bakery.SALES, bakery.make_sale("24/03/2020 10:00", "TIE", 2)]
    item_df = compute_launch_features(spark, sales).filter("item_description = 'TIE'")
    # Bread sorts before Deli, so the later week comes first.
    assert to_sorted_rows(item_df) == [("TIE", 2, 6, *[0] * 10, 1)]


def test_settings_control_cohort_weeks_and_label(spark):
    settings = FeatureSettings(weeks=2, percentile=50, min_months=0, excluded_weeks=())
    features_df = compute_launch_features(spark, bakery.SALES, settings)
    assert to_sorted_rows(
        features_df.select("item_description", "quantity_sold_week2", "sales_success")
    ) == [
        ("ALPHA", 20, 1),
        ("CLAMP", 0, 0),
        ("EXACT", 0, 1),
        ("LATE", 77, 1),
        ("MONDAY", 12, 0),
        ("SOLO", 4, 1),
        ("TIE", 0, 0),
    ]
    assert len(features_df.columns) == 8


def test_empty_sales_produce_no_features(spark):
    assert to_sorted_rows(compute_launch_features(spark, [])) == []


def test_funnel(spark, bakery_tables):
    assert to_sorted_rows(
        audits.cohort_funnel(spark, bakery_tables).drop("quantity_sold")
    ) == [
        (1, "all", 30, 9),
        (2, "dated", 29, 9),
        (3, "named", 28, 9),
        (4, "launched", 26, 8),
        (5, "matured", 24, 7),
        (6, "after_launch_week", 17, 7),
        (7, "outside_excluded_week", 15, 7),
        (8, "classified", 14, 6),
    ]


def test_unmatched_waste(spark, bakery_tables):
    assert to_sorted_rows(audits.unmatched_waste(spark, bakery_tables)) == [
        ("ALPHA", date(2020, 1, 6), 7, "launch_or_earlier"),
        ("ALPHA", date(2020, 1, 27), 9, "no_sales"),
        ("GHOST", date(2020, 1, 13), 1, "never_sold"),
    ]


def test_rejects_table_missing_required_column(spark, tmp_path):
    sales_df = create_input_df(spark, MOVEMENT, bakery.SALES).drop("class_name")
    sales_df.write.parquet(f"{tmp_path}/{MOVEMENT}.parquet")
    with pytest.raises(ValueError, match="lacks the columns class_name"):
        features.weekly_sales(spark, str(tmp_path))


@pytest.mark.parametrize(
    "setting",
    [{"weeks": 0}, {"percentile": 101}, {"excluded_weeks": (date(2020, 4, 28),)}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        FeatureSettings(**setting)
