"""Tests that the label backfill limits rows per task after replicating weeks for each month end."""

from shelfcast import session
from shelfcast.operators import label_reports, weekly
from shelfcast.settings import FeatureSettings
from shelfcast.sources.schemas import MOVEMENT
from tests.bakery import make_sale
from tests.support import create_input_df, largest_task


def test_partition_count_scales_with_replicated_week_count(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 300, raising=False)
    original_merge = weekly.merge_item_weeks
    captured_dfs = []
    monkeypatch.setattr(
        weekly,
        "merge_item_weeks",
        lambda df, scope: captured_dfs.append(df) or original_merge(df, scope),
    )
    sales = [
        make_sale(
            f"10/{month}/2020", f"ITEM {item_no}", 1, delivered=f"2020-0{month}-11"
        )
        for item_no in range(200)
        for month in range(1, 7)
    ]
    label_reports.compute_month_end_labels(
        create_input_df(spark, MOVEMENT, sales), FeatureSettings()
    )
    (replicated_weeks_df,) = captured_dfs
    assert replicated_weeks_df.count() == 200 * 21
    assert largest_task(replicated_weeks_df) <= 600
