"""Plans that run the streaming jobs over the currently available input files.

Each plan reads its tables as file streams, stops once all available data is processed, and returns
its output table. A rerun with the same ``output_dir`` processes only new files. To run a job
continuously, start its class from `shelfcast.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings
from shelfcast.sources.schemas import ADJUSTMENTS, EXPORT_FILES, MOVEMENT, REQUESTS
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import table_path
from shelfcast.streaming.base import read_stream
from shelfcast.streaming.launches import LaunchScorer, NewItemTracker
from shelfcast.streaming.loading import RecordDeduplicator, ExportLoader
from shelfcast.streaming.requests import RequestHealthMonitor, RequestScorer
from shelfcast.streaming.weekly import (
    SalesWithWasteAggregator,
    WeeklySalesAggregator,
    WeeklyWasteAggregator,
)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each incoming sales or waste CSV file once and return the ingestion ledger.

    Files are read from one subfolder of ``landing_dir`` per source, or by default from the exports table.
    """
    job = ExportLoader(
        spark, f"{resolve_output_folder(spark, output_dir)}/loaded_exports"
    )
    if landing_dir:
        job.watch(landing_dir)
    else:
        job.start(_read_table_stream(spark, data_dir, EXPORT_FILES))
    job.wait()
    return job.ledger()


def stream_drop_resent_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the sales stream by dropping records that stores resend."""
    job = RecordDeduplicator(
        spark, f"{resolve_output_folder(spark, output_dir)}/distinct_records"
    )
    job.start(_read_table_stream(spark, data_dir, MOVEMENT))
    job.wait()
    return job.records()


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly sales per item, updating past weeks when late records arrive."""
    job = WeeklySalesAggregator(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_weekly_sales"
    )
    job.start(_read_table_stream(spark, data_dir, MOVEMENT))
    job.wait()
    return job.weeks()


def stream_closed_waste_weeks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly waste per item, with separate totals for records arriving after week close."""
    job = WeeklyWasteAggregator(
        spark, f"{resolve_output_folder(spark, output_dir)}/waste_weeks"
    )
    job.start(_read_table_stream(spark, data_dir, ADJUSTMENTS))
    job.wait()
    return job.weeks()


def stream_sales_with_waste(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Combine the sales and waste streams into one table keyed by item and week."""
    job = SalesWithWasteAggregator(
        spark, f"{resolve_output_folder(spark, output_dir)}/sales_with_waste"
    )
    job.start(
        _read_table_stream(spark, data_dir, MOVEMENT),
        _read_table_stream(spark, data_dir, ADJUSTMENTS),
    )
    job.wait()
    return job.weeks()


def stream_new_item_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Detect new items in the sales stream and record when each reaches the minimum history."""
    job = NewItemTracker(spark, f"{resolve_output_folder(spark, output_dir)}/new_items")
    job.start(_read_table_stream(spark, data_dir, MOVEMENT), settings)
    job.wait()
    return job.items()


def stream_launch_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each new item from the sales and waste streams once its feature weeks are complete."""
    job = LaunchScorer(
        spark, f"{resolve_output_folder(spark, output_dir)}/launch_scores"
    )
    streams = _read_table_stream(spark, data_dir, MOVEMENT), _read_table_stream(
        spark, data_dir, ADJUSTMENTS
    )
    job.start(*streams, inputs.forest(spark, data_dir, model_path), settings)
    job.wait()
    return job.items()


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score incoming API and form requests exactly once."""
    job = RequestScorer(
        spark, f"{resolve_output_folder(spark, output_dir)}/request_answers"
    )
    model_and_contract = inputs.load_scoring_model(
        spark, data_dir, job.folder, model_path, contract_path
    )
    job.start(_read_table_stream(spark, data_dir, REQUESTS), *model_and_contract)
    job.wait()
    return job.answers()


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count requests, rejections and predicted successes over sliding six-hour windows."""
    job = RequestHealthMonitor(
        spark, f"{resolve_output_folder(spark, output_dir)}/request_health"
    )
    model_and_contract = inputs.load_scoring_model(
        spark, data_dir, job.folder, model_path, contract_path
    )
    job.start(_read_table_stream(spark, data_dir, REQUESTS), *model_and_contract)
    job.wait()
    return job.windows()
