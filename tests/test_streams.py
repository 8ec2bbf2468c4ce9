"""Streams give their batch result whatever the arrival order, batch cuts, stops and replays."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import streams, streams_sql
from shelfcast.sources.schemas import (
    ADJUSTMENTS,
    EXPORT_FILES,
    MODEL_LEAVES,
    MOVEMENT,
    REQUESTS,
)
from shelfcast.sources.tables import table_path
from shelfcast.streaming.base import StreamJob, read_stream
from shelfcast.streaming.loading import RecordDeduplicator, ExportLoader
from shelfcast.streaming.weekly import WeeklyWasteAggregator
from tests.bakery import make_sale, make_waste
from tests.support import (
    Stopped,
    append_input_file,
    assert_same_rows,
    get_data_dir,
    to_sorted_rows,
    run_sql,
)

STREAMS_WITH_SQL = {
    streams.stream_ingest_files: streams_sql.FILE_LEDGER,
    streams.stream_drop_resent_records: streams_sql.DISTINCT_RECORDS,
    streams.stream_weekly_sales: streams_sql.ALL_WEEKLY_SALES,
    streams.stream_closed_waste_weeks: streams_sql.WASTE_BY_LATENESS,
    streams.stream_sales_with_waste: streams_sql.SALES_WITH_WASTE,
    streams.stream_new_item_detection: streams_sql.NEW_ITEM_ARRIVALS,
    streams.stream_launch_scores: streams_sql.READY_LAUNCH_SCORES,
    streams.score_request_stream: streams_sql.REQUEST_ANSWERS,
    streams.stream_request_health: streams_sql.REQUEST_HEALTH,
}


def read_small_table(name):
    return pq.read_table(table_path(get_data_dir("sf0.001"), name))


def append_incremental_batch(data_dir, part):
    """Add a random third of each table. Some rows come again, in this third or in another."""
    for name in (MOVEMENT, ADJUSTMENTS, REQUESTS, EXPORT_FILES):
        table = read_small_table(name)
        size = len(table) if name == EXPORT_FILES else len(table) * 6 // 5
        order = np.random.default_rng(4).permutation(size) % len(table)
        append_input_file(data_dir, name, table.take(order[part::3]))


def inject_failure_before_commit(patch):
    """Make jobs die between writing a batch and noting that they did, so that it is replayed."""
    start = StreamJob._start

    def start_doomed(job, name, rows, write):
        def write_and_stop(batch, batch_id):
            write(batch, batch_id)
            raise Stopped

        start(job, name, rows, write_and_stop)

    patch.setattr(StreamJob, "_start", start_doomed)


@pytest.mark.parametrize("plan", STREAMS_WITH_SQL, ids=lambda plan: plan.__name__)
def test_shuffled_arrivals_restarts_and_a_replay(spark, tmp_path, monkeypatch, plan):
    def catch_up():
        return plan(spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    append_input_file(tmp_path, MODEL_LEAVES, read_small_table(MODEL_LEAVES))
    append_incremental_batch(tmp_path, 0)
    assert_same_rows(catch_up(), run_sql(tmp_path, STREAMS_WITH_SQL[plan]))

    append_incremental_batch(tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure_before_commit(patch)
        catch_up()

    append_incremental_batch(tmp_path, 2)
    assert_same_rows(catch_up(), run_sql(tmp_path, STREAMS_WITH_SQL[plan]))


def test_files_in_a_landing_folder_load_once(spark, tmp_path):
    job = ExportLoader(spark, f"{tmp_path}/out")

    def land(source, name, text):
        (tmp_path / "landing" / source).mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / source / name).write_text(text)
        job.watch(f"{tmp_path}/landing")
        job.wait()

    land(MOVEMENT, "a.csv", "ID,QuantitySold\n1,2.5\n2,lots\n3,\n")
    land(ADJUSTMENTS, "b.csv", "AdjustmentAmount\n")
    land(MOVEMENT, "c.csv", "QuantitySold,ID\n4,4")
    assert to_sorted_rows(job.ledger()) == [
        ("a.csv", MOVEMENT, 2, 1, 2.5),
        ("b.csv", ADJUSTMENTS, 0, 0, 0),
        ("c.csv", MOVEMENT, 1, 0, 4),
    ]
    assert to_sorted_rows(job.records(MOVEMENT).select("movement_id")) == [
        (1,),
        (3,),
        (4,),
    ]
    assert to_sorted_rows(job.quarantine()) == [
        ("a.csv", "2,lots", "bad number in QuantitySold")
    ]


def test_records_that_differ_only_in_how_they_are_missing_or_zero_are_copies(
    spark, tmp_path
):
    for quantities in ([None, 0.0], [float("nan"), -0.0, 1.0]):
        append_input_file(
            tmp_path,
            MOVEMENT,
            [make_sale(None, None, quantity) for quantity in quantities],
        )
        records = streams.stream_drop_resent_records(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
    assert to_sorted_rows(records.select("quantity_sold")) == [(0,), (1,), (None,)]


def test_waste_is_late_from_the_tenth_day_after_its_monday(spark, tmp_path):
    append_input_file(
        tmp_path,
        ADJUSTMENTS,
        [make_waste("07/01/2020", "RYE", 2, delivered="2020-01-16 00:00")],
    )
    append_input_file(
        tmp_path,
        ADJUSTMENTS,
        [make_waste("07/01/2020", "RYE", 1, delivered="2020-01-15 23:59")],
    )
    append_input_file(
        tmp_path,
        ADJUSTMENTS,
        [make_waste("14/01/2020", "RYE", 4, delivered="2020-01-15 01:00")],
    )
    job = WeeklyWasteAggregator(spark, f"{tmp_path}/out")
    job.start(
        read_stream(
            spark, table_path(tmp_path, ADJUSTMENTS), ADJUSTMENTS, files_per_batch=1
        )
    )
    job.wait()
    closed = ("RYE", date(2020, 1, 6), 1, 1, 1, 2)
    assert to_sorted_rows(job.weeks()) == [
        closed,
        ("RYE", date(2020, 1, 13), 1, 4, 0, 0),
    ]
    assert to_sorted_rows(job.closed_weeks()) == [closed]
    assert to_sorted_rows(job.late_rows().select("adjustment_amount")) == [(2,)]


def test_a_late_record_withdraws_a_new_item_and_another_restores_it(spark, tmp_path):
    def arrive(*sales):
        append_input_file(tmp_path, MOVEMENT, sales)
        items = streams.stream_new_item_detection(
            spark, str(tmp_path), output_dir=f"{tmp_path}/o"
        )
        return to_sorted_rows(items.select("item_description", "matured_at"))

    new = [("RYE", datetime(2020, 3, 3))]
    assert new == arrive(
        make_sale("01/01/2020", "OLD", 1, delivered="2020-01-02"),
        make_sale("01/02/2020", "RYE", 1, delivered="2020-02-02"),
        make_sale("01/03/2020", "RYE", 1, delivered="2020-03-02"),
        make_sale("02/03/2020", "RYE", 1, delivered="2020-03-03"),
    )
    assert arrive(make_sale("01/01/2020", "RYE", 1)) == []
    assert arrive(make_sale("31/12/2019", "OLD", 1)) == new


def test_an_item_is_scored_when_another_item_s_sale_ends_its_fourth_week(
    spark, tmp_path
):
    def arrive(*sales):
        append_input_file(tmp_path, MOVEMENT, sales)
        scores = streams.stream_launch_scores(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return to_sorted_rows(scores.select("item_description", "ready_date"))

    append_input_file(tmp_path, MODEL_LEAVES, read_small_table(MODEL_LEAVES))
    append_input_file(tmp_path, ADJUSTMENTS, [])
    days = ["02/01/2020", "13/01/2020", "20/01/2020", "27/01/2020", "03/02/2020"]
    assert (
        arrive(
            make_sale("01/01/2020", "OLD", 1),
            *[make_sale(day, "RYE", 1) for day in days],
        )
        == []
    )
    assert arrive(make_sale("10/02/2020", "OLD", 1)) == [("RYE", date(2020, 2, 10))]


def test_copies_are_folded_before_the_shuffle_without_holding_a_task_s_records(
    spark, tmp_path
):
    copies = [make_sale("01/01/2020", "RYE", 1)] * 5000
    append_input_file(tmp_path, MOVEMENT, [*copies, make_sale("01/01/2020", "RYE", 2)])
    job = RecordDeduplicator(spark, f"{tmp_path}/out")
    job.start(read_stream(spark, table_path(tmp_path, MOVEMENT), MOVEMENT))
    (query,) = job.queries
    job.wait()
    assert to_sorted_rows(job.records().select("quantity_sold")) == [(1,), (2,)]
    assert "Aggregate" not in query._jsq.explainInternal(False)
    (state,) = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] == 0
