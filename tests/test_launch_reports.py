"""Tests for launch reports and audits against hand-calculated results."""

from datetime import date

import pytest

from shelfcast.plans import audits, features, reports
from shelfcast.sources.schemas import MOVEMENT
from tests import bakery
from tests.bakery import make_sale
from tests.support import append_input_file, assert_rows

HIERARCHY_COLUMNS = "family_name", "category_name", "class_name"
FIRST_DAY_SALE = make_sale("01/01/2020", "OLD", 1, delivered="2020-01-02")


def make_launch_sales(item, units, **overrides):
    """Return sales records for a new item with one qualifying sales week."""
    return [
        make_sale("08/01/2020", item, 1, **overrides),
        make_sale("10/02/2020", item, units, **overrides),
    ]


@pytest.fixture
def on_bakery(spark, bakery_tables):
    return lambda plan: plan(spark, bakery_tables)


@pytest.fixture
def on_sales(spark, tmp_path):
    def run_plan(plan, *sales):
        append_input_file(tmp_path, MOVEMENT, sales)
        return plan(spark, str(tmp_path))

    return run_plan


def test_category_thresholds(on_bakery):
    expected = [("Bread", 3, 1, 28, 1), ("Deli", 2, 2, 6, 2), ("Soup", 1, 1, 2, 3)]
    assert_rows(on_bakery(reports.category_thresholds), expected)


def test_success_percentile_threshold_is_inclusive(on_bakery):
    sweep_df = on_bakery(reports.label_percentile_sweep).filter(
        "success_percentile IN (50, 99)"
    )
    assert_rows(
        sweep_df.filter("category_name != 'Soup'"),
        [
            ("Bread", 50, 3, 20, 2, 170),
            ("Bread", 99, 3, 29.8, 1, 150),
            ("Deli", 50, 2, 6, 2, 12),
            ("Deli", 99, 2, 6, 2, 12),
        ],
    )


def test_month_end_labels_assign_midnight_delivery_to_next_month(on_sales):
    february_delivery = make_launch_sales("RYE", 5, delivered="2020-02-29 23:59")
    march_delivery = make_launch_sales("OAT", 9, delivered="2020-03-01 00:00")
    assert_rows(
        on_sales(
            reports.labels_as_of_month_ends,
            FIRST_DAY_SALE,
            *february_delivery,
            *march_delivery,
        ),
        [
            (date(2020, 2, 29), "RYE", 1, 1, 0),
            (date(2020, 3, 31), "OAT", 1, 1, 1),
            (date(2020, 3, 31), "RYE", 1, 0, 0),
        ],
    )


def test_established_item_can_be_new_in_another_store(on_sales):
    first_day_sales = [
        make_sale("01/01/2020", "RYE", 1, org_unit_number=1),
        FIRST_DAY_SALE | {"org_unit_number": 2},
    ]
    sales = [
        *first_day_sales,
        *make_launch_sales("RYE", 5, org_unit_number=2),
        *make_launch_sales("NO STORE", 9),
    ]
    labels_df = on_sales(reports.store_success_labels, *sales)
    assert_rows(labels_df.drop(*HIERARCHY_COLUMNS), [(2, "RYE", 1, 5, 5, 1, None)])


def test_top_launches_break_ties_by_name(on_bakery):
    assert_rows(
        on_bakery(reports.top_launches_per_category).drop("family_name", "class_name"),
        [
            ("Bread", 1, "ALPHA", 30, 1, 15 / 19),
            ("Bread", 2, "CLAMP", 20, 0, 2 / 19),
            ("Bread", 3, "MONDAY", 10, 0, 2 / 19),
            ("Deli", 1, "LATE", 6, 1, 0.5),
            ("Deli", 2, "TIE", 6, 1, 0.5),
            ("Soup", 1, "SOLO", 2, 1, 1),
        ],
    )


def test_rollup_counts_multi_category_item_once_per_family(on_sales):
    sales = [
        *make_launch_sales("RYE", 5),
        *make_launch_sales("RYE", 2, category="Deli"),
        *make_launch_sales("OAT", 9),
    ]
    assert_rows(
        on_sales(reports.hierarchy_launch_rollup, FIRST_DAY_SALE, *sales).filter(
            "depth < 3"
        ),
        [
            (0, "(all)", "(all)", "(all)", 2, 2, 1, 16),
            (1, "Fresh", "(all)", "(all)", 2, 2, 1, 16),
            (2, "Fresh", "Bread", "(all)", 2, 1, 0.5, 14),
            (2, "Fresh", "Deli", "(all)", 1, 1, 1, 2),
        ],
    )


def test_launch_survival_includes_last_sale_date(on_bakery):
    assert_rows(
        on_bakery(reports.launch_survival).filter("age_weeks IN (5, 6, 13)"),
        [
            (date(2020, 1, 1), 5, 6, 3, 0.5),
            (date(2020, 1, 1), 6, 6, 2, 1 / 3),
            (date(2020, 1, 1), 13, 4, 1, 0.25),
            (date(2020, 2, 1), 5, 1, 1, 1),
            (date(2020, 2, 1), 6, 1, 0, 0),
            (date(2020, 3, 1), 5, 1, 1, 1),
            (date(2020, 3, 1), 6, 1, 1, 1),
        ],
    )


def test_launch_curves_exclude_items_with_no_data_for_the_week(on_bakery):
    assert_rows(
        on_bakery(reports.launch_curves).filter(
            "category_name = 'Bread' AND week_no <= 2"
        ),
        [
            ("Bread", 0, 1, 2, 14, 14, 14, 0),
            ("Bread", 0, 2, 1, 12, 12, 20, 0),
            ("Bread", 1, 1, 1, 15, 15, 15, 2),
            ("Bread", 1, 2, 1, 20, 20, 35, 0),
        ],
    )


def test_calendar_week_series_zero_fills_weeks_without_sales(on_bakery):
    series_df = on_bakery(reports.calendar_week_series).filter(
        "item_description = 'ALPHA'"
    )
    assert_rows(
        series_df.drop("item_description"),
        [
            (date(2020, 1, 13), 1, True, 15, 2, 15),
            (date(2020, 1, 20), 2, True, 20, 0, 17.5),
            (date(2020, 1, 27), 3, False, 0, 9, 35 / 3),
            (date(2020, 2, 3), 4, True, 30, 4, 16.25),
            (date(2020, 2, 10), 5, True, 40, 0, 22.5),
            (date(2020, 2, 17), 6, True, 45, 0, 28.75),
        ],
    )


def test_waste_ratio_is_null_when_no_units_are_sold(on_bakery):
    assert_rows(
        on_bakery(reports.category_waste_ratio).filter("week_date < '2020-02-01'"),
        [
            ("Bread", date(2020, 1, 13), 2, 23, 2, 2 / 23),
            ("Bread", date(2020, 1, 20), 1, 20, 0, 0),
            ("Soup", date(2020, 1, 20), 1, 0, 0, None),
        ],
    )


def test_promotion_lift_requires_promoted_and_non_promoted_weeks(on_bakery):
    lift = (22.5 / 35 + 12 / 8) / 2
    expected = [
        ("Bread", 3, 2, lift, lift),
        ("Deli", 2, 0, None, None),
        ("Soup", 1, 0, None, None),
    ]
    assert_rows(on_bakery(reports.promotion_lift), expected)


def test_new_item_movement_starts_on_monday_after_launch(on_bakery):
    sales_df = on_bakery(features.new_item_movement).select(
        "item_description", "quantity_sold"
    )
    assert_rows(
        sales_df.filter(
            "item_description IN ('MONDAY', 'EXACT', 'LATE', 'NOCAT', 'SOLO')"
        ),
        [("LATE", 6), ("MONDAY", 8), ("MONDAY", 12), ("NOCAT", 60), ("SOLO", 4)]
        + [("SOLO", None)] * 2,
    )


def test_first_selling_weeks_skip_gaps_and_are_limited_to_four(on_bakery):
    weeks_df = on_bakery(features.first_selling_weeks).filter(
        "item_description = 'ALPHA'"
    )
    assert_rows(
        weeks_df.drop("item_description", *HIERARCHY_COLUMNS),
        [
            (1, date(2020, 1, 13), 15, 2, 2),
            (2, date(2020, 1, 20), 20, 0, None),
            (3, date(2020, 2, 3), 30, 1, 4),
            (4, date(2020, 2, 10), 40, 0, None),
        ],
    )


def test_quality_report_counts_issues_per_delivery(on_sales):
    report_df = on_sales(
        audits.movement_quality_report,
        make_sale("30/04/2020", "RYE", 0, day_of_week=3, sale_month=4),
        make_sale("29/04/2020 23:59", "RYE", -1, day_of_week=3),
        *[make_sale("soon", None, float("nan"), category=None, sale_year=1999)] * 2,
        make_sale(None, "RYE", None),
    )
    assert_rows(report_df, [(date(2020, 5, 1), 5, 3, 2, 2, 3, 1, 1, 1, 1)])


def test_item_in_multiple_hierarchies_is_reported_as_conflict(on_sales):
    conflicting_sales = make_sale("24/03/2020", "TIE", 2), make_sale(
        "19/02/2020", "ALPHA", 9, category="Soup"
    )
    assert_rows(
        on_sales(audits.item_hierarchy_conflicts, *bakery.SALES, *conflicting_sales),
        [("ALPHA", 2, 2, False, 1, False), ("TIE", 2, 2, True, 0, True)],
    )


def test_only_later_variants_of_same_normalized_name_are_misspellings(on_sales):
    decomposed_name = " cre\N{COMBINING CIRCUMFLEX ACCENT}pe  mix"
    first_day_sales = [
        make_sale("01/01/2020", item, 1) for item in ("crêpe mix", "CRÊPE MIX")
    ]
    later_sales = [
        *make_launch_sales(decomposed_name, 1),
        *make_launch_sales("CREPE MIX", 1),
    ]
    assert_rows(
        on_sales(audits.misspelled_launches, *first_day_sales, *later_sales),
        [(decomposed_name, date(2020, 1, 8), "new", "CRÊPE MIX", date(2020, 1, 1))],
    )


def test_renamed_items_are_linked_transitively_by_non_null_item_number(on_sales):
    linked_sales = [
        FIRST_DAY_SALE | {"item_number": 1},
        *make_launch_sales("NEWEST", 1, item_number=2),
    ]
    linked_sales += [
        make_sale("05/01/2020", "NEWER", 1, item_number=number)
        for number in (1, 2, None)
    ]
    assert_rows(
        on_sales(
            audits.link_renamed_items, *linked_sales, *make_launch_sales("RYE", 1)
        ),
        [
            ("NEWER", "NEWER", 3, date(2020, 1, 1), False),
            ("NEWEST", "NEWER", 3, date(2020, 1, 1), True),
            ("OLD", "NEWER", 3, date(2020, 1, 1), False),
            ("RYE", "RYE", 1, date(2020, 1, 8), False),
        ],
    )
