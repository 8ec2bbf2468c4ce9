"""Plans for ingesting store exports and maintaining the raw sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.dates import FALLBACK_FORMATS, TimeFormat
from shelfcast.jobs import loading
from shelfcast.jobs.recovery import recover_quarantined_rows
from shelfcast.plans import inputs
from shelfcast.sources import csv_exports, files
from shelfcast.sources.schemas import ADJUSTMENTS, EXPORT_FILES, MOVEMENT
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import load_table, table_path


def _load_archive(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return load_table(spark, data_dir, EXPORT_FILES).filter(
        col("source_name") == source
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    source: str,
    csv_dir: str | None,
    output_dir: str | None,
) -> DataFrame:
    output_root = resolve_output_folder(spark, output_dir)
    if csv_dir:
        lines_df = csv_exports.attach_headers(
            csv_exports.read_lines(spark.read, csv_dir)
        )
    else:
        archive_df = _load_archive(spark, data_dir, source).select(
            "file_name", "csv_text"
        )
        lines_df = csv_exports.explode_archived_files(archive_df)
    return loading.load_exports(
        lines_df,
        source,
        f"{output_root}/raw/{source}",
        f"{output_root}/quarantine/{source}",
    )


def ingest_movement_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the sales CSV files into a typed raw snapshot and quarantine malformed lines.

    Files are read from ``csv_dir`` if given, otherwise from the archived exports table.
    """
    return _ingest(spark, data_dir, MOVEMENT, csv_dir, output_dir)


def ingest_adjustment_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the waste CSV files into a typed raw snapshot and quarantine malformed lines.

    Files are read from ``csv_dir`` if given, otherwise from the archived exports table.
    """
    return _ingest(spark, data_dir, ADJUSTMENTS, csv_dir, output_dir)


def snapshot_dated_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot sales with their parsed timestamp, date and week to avoid reparsing downstream."""
    output_root = resolve_output_folder(spark, output_dir)
    return loading.snapshot_dated_sales(
        inputs.movement(spark, data_dir),
        f"{output_root}/dated",
        f"{output_root}/quarantine/undated",
        strict,
    )


def recover_quarantined_times(
    spark: SparkSession,
    data_dir: str,
    *,
    time_formats: Sequence[TimeFormat] = FALLBACK_FORMATS,
    output_dir: str | None = None,
) -> DataFrame:
    """Retry sales and waste rows quarantined for unparseable timestamps with fallback formats."""
    source_dfs = {
        name: load_table(spark, data_dir, name) for name in (MOVEMENT, ADJUSTMENTS)
    }
    return recover_quarantined_rows(
        source_dfs,
        f"{resolve_output_folder(spark, output_dir)}/dated_sources",
        time_formats,
    )


def export_movement_by_date(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the sales sorted by date and return an index of each date's row range."""
    output_root = resolve_output_folder(spark, output_dir)
    return loading.export_in_date_order(
        inputs.movement(spark, data_dir),
        f"{output_root}/by_date",
        f"{output_root}/by_date_index",
    )


def upsert_movement_snapshot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new sales exports into the raw sales by record ID, so corrections replace old rows."""
    output_root = resolve_output_folder(spark, output_dir)
    snapshot = loading.MovementSnapshot(spark, f"{output_root}/current_movement")
    if not snapshot.table.exists:
        size_bytes = files.glob_size_in_bytes(spark, table_path(data_dir, MOVEMENT))
        snapshot.merge_records(
            inputs.movement(spark, data_dir),
            f"{output_root}/quarantine/start",
            size_bytes,
        )
    lines_df = csv_exports.explode_archived_files(
        _load_archive(spark, data_dir, MOVEMENT)
    )
    size_bytes = files.glob_size_in_bytes(spark, table_path(data_dir, EXPORT_FILES))
    snapshot.merge_exports(lines_df, f"{output_root}/quarantine/exports", size_bytes)
    return snapshot.read()
