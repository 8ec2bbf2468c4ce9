"""Jobs that ingest and store raw sales and waste data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from shelfcast.columns import ITEM, WEEK
from shelfcast.functions.combine import with_pushdown_barrier
from shelfcast.functions.dates import parse_dayfirst, parse_dayfirst_date
from shelfcast.functions.key_filter import split_candidate_duplicates
from shelfcast.functions.numbers import nan_to_null_all_columns
from shelfcast.operators import cohort
from shelfcast.operators.ordering import with_row_number_by_value
from shelfcast.sources.csv_exports import (
    get_invalid_lines,
    get_valid_records,
    parse_lines,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import MOVEMENT, TABLE_COLUMNS, get_source_columns
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_snapshot

# Approximate size of a sales record in Parquet. Only affects a table's bucket count.
RECORD_BYTES = 32


def load_exports(
    lines_df: DataFrame, source: str, path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite a source's typed snapshot from CSV lines with headers, quarantining invalid lines."""
    parsed_df = materialize(parse_lines(lines_df, source))
    write_snapshot(get_invalid_lines(parsed_df), quarantine_path)
    return write_snapshot(get_valid_records(parsed_df), path)


def snapshot_dated_sales(
    movement_df: DataFrame, path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Overwrite the sales snapshot with parsed time, date and week, quarantining undated rows.

    In ``strict`` mode, a non-null but unparseable timestamp fails the job before the existing
    snapshot is modified. The quarantine then contains all such rows.
    """
    dated_df = cohort.with_sale_dates(movement_df)
    has_date = col("sale_date").isNotNull()
    undated_df = write_snapshot(
        dated_df.filter(~has_date).select(movement_df.columns), quarantine_path
    )
    if strict and (invalid_row := undated_df.select("sold_at").dropna().first()):
        raise ValueError(
            f"unreadable sale time {invalid_row.sold_at!r}, see {quarantine_path}"
        )
    sold_time = parse_dayfirst(col("sold_at"), col("sale_date")).alias("sold_time")
    columns = [*cohort.TRANSACTION_COLUMNS, sold_time, "sale_date", WEEK]
    return write_snapshot(dated_df.filter(has_date).select(columns), path)


def export_in_date_order(
    movement_df: DataFrame, path: str, index_path: str
) -> DataFrame:
    """Write the dated sales unchanged, numbered in date order, and return an index by date."""
    sale_date = with_pushdown_barrier(parse_dayfirst_date(col("sold_at")))
    dated_df = movement_df.withColumn("sale_date", sale_date).dropna(
        subset=[ITEM, "sale_date"]
    )
    exported_df = write_snapshot(
        with_row_number_by_value(dated_df, "sale_date", "position"), path
    )
    index_df = exported_df.groupBy("sale_date").agg(
        count("*").alias("row_count"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return write_snapshot(index_df, index_path)


class MovementSnapshot:
    """The latest version of each sales record, keyed by ``movement_id``.

    The latest delivery wins, with ties broken by the source columns in descending order. This is a
    total ordering, so merges are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["movement_id"])

    def merge_records(
        self,
        records_df: DataFrame,
        quarantine_path: str,
        expected_size: int | None = None,
    ) -> None:
        """Upsert typed records that have a ``delivered_at``, quarantining those without an id.

        Pass ``expected_size``, their estimated stored size in bytes, to avoid an extra count.
        """
        has_id = col("movement_id").isNotNull()
        write_snapshot(records_df.filter(~has_id), f"{quarantine_path}/without_id")
        versions_df = nan_to_null_all_columns(
            records_df.filter(has_id).select(*TABLE_COLUMNS[MOVEMENT])
        )
        if self.table.exists:
            versions_df = versions_df.unionByName(
                materialize(self.table.read(only=versions_df))
            )
        candidate_duplicates_df, unique_df = split_candidate_duplicates(
            versions_df, self.table.keys
        )
        latest_first = Window.partitionBy("movement_id").orderBy(
            *map(desc, ("delivered_at", *get_source_columns(MOVEMENT)))
        )
        ranked_df = candidate_duplicates_df.withColumn(
            "rank", row_number().over(latest_first)
        )
        latest_df = unique_df.unionByName(
            ranked_df.filter(col("rank") == 1).drop("rank")
        )
        if expected_size is None:
            expected_size = versions_df.count() * RECORD_BYTES
        self.table.merge(latest_df, expected_size=expected_size)

    def merge_exports(
        self,
        lines_df: DataFrame,
        quarantine_path: str,
        expected_size: int | None = None,
    ) -> None:
        """Upsert CSV lines with headers and a ``delivered_at``, also quarantining invalid lines."""
        parsed_df = materialize(parse_lines(lines_df, MOVEMENT))
        write_snapshot(get_invalid_lines(parsed_df), f"{quarantine_path}/bad_lines")
        self.merge_records(get_valid_records(parsed_df), quarantine_path, expected_size)

    def read(self) -> DataFrame:
        """Return the current records."""
        return self.table.read()
