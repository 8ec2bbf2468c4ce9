"""Tests that the key pre-filter loses no rows and upserts avoid shuffling unchanged rows."""

import pytest

from shelfcast.functions import key_filter
from shelfcast.jobs.loading import MovementSnapshot
from shelfcast.session import fallback_options
from tests.support import create_df, to_sorted_rows
from tests.work import measured, measure_shuffle_bytes, create_incompressible_sales_df


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_key_filter_has_no_false_negatives_regardless_of_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    duplicate_keys = [*range(20), None]
    df = create_df(
        spark, "key int", zip([*duplicate_keys, *duplicate_keys, *range(20, 500)])
    )
    lookup_keys_df = create_df(spark, "key int", zip(duplicate_keys))
    for candidates_df, excluded_df in (
        key_filter.split_candidate_duplicates(df, ["key"]),
        key_filter.split_by_candidate_keys(df, lookup_keys_df, ["key"]),
    ):
        assert to_sorted_rows(candidates_df.union(excluded_df)) == to_sorted_rows(df)
        excluded_keys = {key for (key,) in to_sorted_rows(excluded_df)}
        assert len(excluded_keys) > 240 and excluded_keys.isdisjoint(duplicate_keys)


def test_snapshot_is_not_reshuffled_on_upsert_or_read(spark, tmp_path):
    sales_df = create_incompressible_sales_df(spark, 20_000)
    snapshot = MovementSnapshot(spark, f"{tmp_path}/records")
    updates_df = sales_df.filter("movement_id < 100").replace(1.0, 2.0, "quantity_sold")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with fallback_options(spark, no_broadcast_conf), measured(spark) as metrics:
        snapshot.merge_records(sales_df, f"{tmp_path}/aside")
        snapshot.merge_records(updates_df, f"{tmp_path}/aside")
        merged_rows = to_sorted_rows(snapshot.read())
    assert merged_rows == to_sorted_rows(
        sales_df.filter("movement_id >= 100").union(updates_df)
    )
    assert metrics.shuffled_bytes < 1.5 * measure_shuffle_bytes(sales_df)
