"""Timestamped snapshots whose quarantined rows can be reprocessed with fallback time formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shelfcast.columns import ITEM, WEEK
from shelfcast.functions import dates
from shelfcast.functions.combine import with_pushdown_barrier
from shelfcast.functions.numbers import nan_to_null_all_columns
from shelfcast.sources.journal import CommitLog
from shelfcast.sources.schemas import AMOUNT_COLUMNS, TIME_COLUMNS

LOADED = "loaded"
RECOVERED = "recovered"
QUARANTINED = "quarantined"


class TimestampedSnapshot:
    """A source's rows with ``record_time``, week and ``outcome``, plus a quarantine of undated rows.

    The snapshot and quarantine are committed atomically, so a row is always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str) -> None:
        self.journal = CommitLog(spark, path)
        self.time_column = time_column

    def load(self, raw_df: DataFrame, formats: Sequence[dates.TimeFormat] = ()) -> None:
        """Overwrite the snapshot and the quarantine from raw rows."""
        self._publish([], self._dated(nan_to_null_all_columns(raw_df), formats, LOADED))

    def recover(self, formats: Sequence[dates.TimeFormat]) -> None:
        """Move rows that parse with ``formats`` into the snapshot. Only the quarantine is read."""
        reparsed_df = self._dated(self.quarantine(), formats, RECOVERED)
        self._publish(self.journal.entry["dated"], reparsed_df)

    def read(self) -> DataFrame:
        """Return the rows with a parsed timestamp."""
        return self._read("dated")

    def quarantine(self) -> DataFrame:
        """Return the rows whose timestamp is still unparseable."""
        return self._read("quarantine")

    def _read(self, dataset: str) -> DataFrame:
        entry = self.journal.entry
        return self.journal.read(entry[dataset], StructType.fromJson(entry["schema"]))

    def _dated(
        self, df: DataFrame, formats: Sequence[dates.TimeFormat], outcome: str
    ) -> DataFrame:
        time_text = col("_text")
        parsed_date = col("_day")
        derived_cols = {
            "record_time": when(
                parsed_date.isNotNull(), dates.parse_dayfirst(time_text, parsed_date)
            ),
            WEEK: dates.week_start(parsed_date),
            "outcome": when(parsed_date.isNotNull(), outcome).otherwise(QUARANTINED),
        }
        return (
            df.withColumn(
                "_text",
                with_pushdown_barrier(
                    dates.normalize_time_format(self.time_column, formats)
                ),
            )
            .withColumn(
                "_day", with_pushdown_barrier(dates.parse_dayfirst_date(time_text))
            )
            .withColumns(derived_cols)
            .drop("_text", "_day")
        )

    def _publish(self, existing_dirs: list[str], df: DataFrame) -> None:
        is_quarantined = col("outcome") == QUARANTINED
        self.journal.publish(
            {
                "dated": [
                    *existing_dirs,
                    self.journal.write(df.filter(~is_quarantined)),
                ],
                "quarantine": [self.journal.write(df.filter(is_quarantined))],
                "schema": df.schema.jsonValue(),
            }
        )


def recover_quarantined_rows(
    sources: Mapping[str, DataFrame], base_dir: str, formats: Sequence[dates.TimeFormat]
) -> DataFrame:
    """Reprocess each source's quarantine in ``base_dir`` and return the outcome of every row.

    A source with no existing snapshot is loaded first, using only the standard formats.
    """
    report_dfs = []
    for source, raw_df in sources.items():
        snapshot = TimestampedSnapshot(
            raw_df.sparkSession, f"{base_dir}/{source}", TIME_COLUMNS[source]
        )
        if not snapshot.journal.entry:
            snapshot.load(raw_df)
        snapshot.recover(formats)
        report_cols = (
            lit(source).alias("source_name"),
            ITEM,
            col(AMOUNT_COLUMNS[source]).alias("amount"),
            col(TIME_COLUMNS[source]).alias("time_text"),
            "outcome",
            "record_time",
            WEEK,
        )
        report_dfs.append(
            snapshot.read().union(snapshot.quarantine()).select(*report_cols)
        )
    return reduce(DataFrame.union, report_dfs)
