"""Streaming jobs that ingest CSV exports and deduplicate raw sales records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, split_part, when

from shelfcast.functions.numbers import total, nan_to_null_all_columns
from shelfcast.sources import csv_exports
from shelfcast.sources.schemas import AMOUNT_COLUMNS, MOVEMENT, get_source_columns
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.base import StreamJob, deduplicate_stream


class ExportLoader(StreamJob):
    """Loads each CSV export exactly once into its source's table and records it in a ledger."""

    def start(self, archive_df: DataFrame) -> None:
        """Load from a stream with one row per file and the file contents in ``csv_text``."""
        self._start("files", csv_exports.explode_archived_files(archive_df), self._load)

    def watch(self, landing_dir: str) -> None:
        """Load new files from a landing folder that has a subfolder named after each source."""
        lines_df = csv_exports.read_lines(self.spark.readStream, f"{landing_dir}/*")
        lines_df = lines_df.withColumn(
            "source_name", split_part("file_path", lit("/"), lit(-2))
        )
        self._start(
            "files",
            lines_df,
            lambda batch_df, batch_id: self._load(
                csv_exports.attach_headers(batch_df), batch_id
            ),
        )

    def ledger(self) -> DataFrame:
        """Return the loaded and invalid line counts and the total amount loaded for each file."""
        return self._appended("ledger")

    def records(self, source: str) -> DataFrame:
        """Return the typed records loaded for a source."""
        return self._appended(source)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines from all files."""
        return self._appended("quarantine")

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        invalid_dfs, ledger_dfs = [], []
        for source, amount_col in AMOUNT_COLUMNS.items():
            source_df = lines_df.filter(col("source_name") == source)
            parsed_df = materialize(csv_exports.parse_lines(source_df, source))
            self._append(
                source,
                csv_exports.get_valid_records(parsed_df).drop("source_name"),
                batch_id,
            )
            invalid_dfs.append(csv_exports.get_invalid_lines(parsed_df))
            ledger_dfs.append(_build_ledger_rows(parsed_df, amount_col))
        self._append("quarantine", reduce(DataFrame.union, invalid_dfs), batch_id)
        self._append("ledger", reduce(DataFrame.union, ledger_dfs), batch_id)


def _build_ledger_rows(parsed_df: DataFrame, amount_col: str) -> DataFrame:
    """Aggregate line counts and the loaded amount per file. A file without records gets zeros."""
    is_valid = col("reason").isNull()
    return parsed_df.groupBy("file_name", "source_name").agg(
        count_if(is_valid).alias("loaded_lines"),
        count("line").alias("bad_lines"),
        total(when(is_valid, col(amount_col))).alias("loaded_amount"),
    )


class RecordDeduplicator(StreamJob):
    """Drops exact duplicate sales records. Corrected records differ in a value, so they are kept."""

    def start(self, movement_df: DataFrame) -> None:
        """Start the job on a stream of raw sales."""
        records_df = nan_to_null_all_columns(
            movement_df.select(*get_source_columns(MOVEMENT))
        )
        self._start_appends(
            "records", deduplicate_stream(records_df, records_df.columns)
        )

    def records(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        return self._appended("records")
