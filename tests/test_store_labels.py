"""Tests that store and chain labels share one shuffle by item without skew from hot items."""

from datetime import date, timedelta
from hashlib import sha512

import pytest

from shelfcast.columns import STORE
from shelfcast.operators import cohort, label_reports, weekly
from shelfcast.plans import inputs, reports, reports_sql
from shelfcast.session import fallback_options
from shelfcast.sources.schemas import MOVEMENT
from tests import bakery
from tests.bakery import make_sale
from tests.support import append_input_file, assert_same_rows, largest_task, run_sql
from tests.work import measured, measure_shuffle_bytes


def weekly_sales(item, store, weeks):
    days = (date(2020, 1, 1) + timedelta(weeks=week) for week in weeks)
    return [
        make_sale(day.isoformat(), item, 1 + store % 7, org_unit_number=store)
        for day in days
    ]


def test_store_weeks_are_shuffled_only_twice(spark, tmp_path):
    # Use many long, synthetic item names so the shuffle data does not compress.
    item_names = [
        "".join(sha512(f"{i} {part}".encode()).hexdigest() for part in range(8))
        for i in range(600)
    ]
    sales = [
        row
        for week in range(1, 41)
        for name in item_names
        for row in weekly_sales(name, 1, [week])
    ]
    append_input_file(tmp_path, MOVEMENT, [*weekly_sales("OLD", 1, [0]), *sales])
    with measured(spark) as metrics:
        assert len(reports.store_success_labels(spark, str(tmp_path)).collect()) == len(
            item_names
        )
    store_weeks_df = weekly.aggregate_item_weeks(
        cohort.get_valid_sales(inputs.movement(spark, str(tmp_path))), [STORE]
    )
    assert metrics.shuffled_bytes < 3 * measure_shuffle_bytes(
        store_weeks_df.checkpoint()
    )


@pytest.mark.parametrize(
    "limit",
    ["MAX_HOT_KEYS", "STORE_WEEKS_PER_TASK"],
    ids=["all gathered", "all crowded"],
)
def test_labels_match_sql_with_null_store_store_zero_and_duplicates(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(label_reports, limit, 1, raising=False)
    sales_by_store = {
        0: bakery.SALES * 2,
        -1: bakery.SALES[::2],
        None: [
            make_sale("01/12/2019", "OLDEST", 1),
            make_sale("11/02/2020", "MONDAY", 900),
            make_sale("20/03/2020", "EXACT", 1),
        ],
    }
    sales = [
        row | {STORE: store} for store, rows in sales_by_store.items() for row in rows
    ]
    append_input_file(tmp_path, MOVEMENT, sales)
    labels_df = reports.store_success_labels(spark, str(tmp_path))
    assert labels_df.filter("sales_success != chain_success").count()
    assert_same_rows(labels_df, run_sql(tmp_path, reports_sql.STORE_LABELS))


@pytest.mark.parametrize("sales", [[], bakery.SALES])
def test_labels_are_empty_without_store_sales(spark, tmp_path, sales):
    append_input_file(tmp_path, MOVEMENT, sales)
    assert reports.store_success_labels(spark, str(tmp_path)).collect() == []


def test_hot_item_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(label_reports, "STORE_WEEKS_PER_TASK", 200, raising=False)
    original_filter = weekly.keep_new_item_weeks
    captured_dfs = []
    monkeypatch.setattr(
        weekly,
        "keep_new_item_weeks",
        lambda *args: captured_dfs.append(original_filter(*args)) or captured_dfs[-1],
    )
    sales = []
    for store in range(100):
        sales += weekly_sales("OLD", store, [0]) + weekly_sales(
            f"OWN {store}", store, [1, 7]
        )
        sales += weekly_sales("BAG", store, range(1, 12))
    append_input_file(tmp_path, MOVEMENT, sales)
    with fallback_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels_df = reports.store_success_labels(spark, str(tmp_path))
        assert max(map(largest_task, captured_dfs)) < 300
    assert_same_rows(labels_df, run_sql(tmp_path, reports_sql.STORE_LABELS))
