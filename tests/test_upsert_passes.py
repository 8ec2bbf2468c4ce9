"""Test that the upsert sizes its table without a row count and handles edge-case records."""

from shelfcast.jobs.loading import MovementSnapshot
from shelfcast.plans import loading
from shelfcast.sources.schemas import EXPORT_FILES, MOVEMENT
from tests.bakery import make_sale
from tests.support import append_input_file, to_sorted_rows, parse_utc
from tests.work import measured, create_incompressible_sales_df


def make_sales_export(*lines):
    """Build a synthetic sales export record from the given CSV lines."""
    return {
        "file_name": "sales.csv",
        "source_name": MOVEMENT,
        "delivered_at": parse_utc("2020-06-01"),
        "csv_text": "\n".join(["ID,QuantitySold", *lines]),
    }


def test_chooses_bucket_count_without_extra_scan(spark, tmp_path):
    row_count = 10_000
    append_input_file(
        tmp_path, MOVEMENT, create_incompressible_sales_df(spark, row_count).toArrow()
    )
    append_input_file(tmp_path, EXPORT_FILES, [make_sales_export("1,2")])
    with measured(spark) as metrics:
        merged_df = loading.upsert_movement_snapshot(
            spark, str(tmp_path), output_dir=f"{tmp_path}/o"
        )
    assert merged_df.count() == row_count
    assert metrics.rows_read < 3.5 * row_count
    table = MovementSnapshot(spark, f"{tmp_path}/o/current_movement").table
    assert table.journal.entry["layers"][0]["buckets"] > 1


def test_deduplicates_and_quarantines_missing_ids_across_globbed_directories(
    spark, tmp_path
):
    sales = [
        make_sale("1/1/2020", "RYE", 1, movement_id=1),
        make_sale("1/1/2020", "RYE", 9, movement_id=2, delivered="2020-07-01"),
        make_sale(None, None, float("nan"), movement_id=3),
        make_sale("1/1/2020", "RYE", 4, movement_id=None),
    ]
    exports = {
        "north": [make_sales_export("1,", "2,5", "4,6", "4,7", ",8", "x,1", "")],
        "south": [],
    }
    for region, files in exports.items():
        append_input_file(tmp_path / "in" / region, MOVEMENT, sales)
        append_input_file(tmp_path / "in" / region, EXPORT_FILES, files)
    merged_df = loading.upsert_movement_snapshot(
        spark, f"{tmp_path}/in/*", output_dir=f"{tmp_path}/o"
    )
    expected = [(1, None), (2, 9), (3, None), (4, 7)]
    assert to_sorted_rows(merged_df.select("movement_id", "quantity_sold")) == expected
    quarantine_counts = {
        "start/without_id": 2,
        "exports/without_id": 1,
        "exports/bad_lines": 1,
    }
    for subdir, row_count in quarantine_counts.items():
        assert (
            spark.read.parquet(f"{tmp_path}/o/quarantine/{subdir}").count() == row_count
        )
