"""Tests that a materialized item view limits the number of lifespan rows per task."""

from shelfcast import session
from shelfcast.jobs.item_view import MaterializedItemView
from tests.support import largest_task


def test_partition_count_scales_with_lifespan_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 300, raising=False)
    max_task_sizes = []

    class PassthroughView(MaterializedItemView):
        def combine(self, lifespans_df):
            return lifespans_df

        def derive(self, lifespans_df):
            max_task_sizes.append(largest_task(lifespans_df))
            return lifespans_df

    view = PassthroughView(spark, str(tmp_path), rules=None)
    lifespans_df = spark.range(3000).selectExpr(
        "string(id) AS item_description",
        "date'2020-01-06' AS first_sold",
        "date'2020-01-07' AS last_sold",
    )
    for batch_id in range(2):
        view.apply(lifespans_df, batch_id)
    assert view.read().count() == 6000
    assert len(max_task_sizes) == 2 and max(max_task_sizes) <= 450
