"""Shared streaming utilities: file sources, checkpointing and idempotent sinks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import fallback_options, get_parallelism
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import TABLE_COLUMNS, to_ddl

# Limits the work lost to a failure while a stream catches up on a large backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at a path, using an input table's declared schema."""
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so turn a single file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[table_name]))
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` alone would shuffle all duplicates of a row to one task, so each Arrow batch
    is deduplicated first. An aggregation would also work, but buffers and spills all of a task's
    distinct rows. Duplicates can arrive arbitrarily late, so the state has no watermark.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_no", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_no", "min")]
            )
            yield batch.take(first_indices["_no_min"].to_numpy())

    # The state store compares keys by their bytes, so normalize signed zeros and NaNs.
    normalized_keys = {
        name: nanvl(col(name) + 0.0, lit(math.nan)).cast(dtype)
        for name, dtype in stream_df.dtypes
        if name in keys and dtype in ("float", "double")
    }
    normalized_df = stream_df.withColumns(normalized_keys)
    return normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    ).dropDuplicates(keys)


class StreamJob:
    """A streaming job whose checkpoints and output tables must stay together in one folder.

    Args:
        interval: Trigger interval, such as ``"1 minute"``. If omitted, the job processes all
            available data and stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def wait(self) -> None:
        """Block until the job has stopped, and raise its error if it failed."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same folder resumes from its checkpoints."""
        while self.queries:
            self.queries.pop().stop()

    def _start(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` on each batch of updated rows. A restart may replay a batch."""
        options = {
            # State grows with the data, so keep it on disk in RocksDB with changelog checkpointing.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": get_parallelism(self.spark),
        }
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**self._trigger)
        )
        with fallback_options(self.spark, options):
            self.queries.append(writer.start())

    def _table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def _start_upserts(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert changed rows into a table. Replaying a batch is idempotent."""
        table = self._table(name, keys)
        self._start(name, df, lambda batch_df, _: table.merge(batch_df))

    def _start_appends(self, name: str, df: DataFrame) -> None:
        self._start(
            name, df, lambda batch_df, batch_id: self._append(name, batch_df, batch_id)
        )

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append rows to a plain Parquet table. A replayed batch overwrites its own partition."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").drop("batch_id")
