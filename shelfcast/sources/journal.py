"""Atomic commits on a plain file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import files

# Retain a superseded folder for this many commits so that readers of older snapshots can finish.
KEPT_ENTRIES = 8


class CommitLog:
    """A log of JSON entries in which the latest entry defines a folder's current contents.

    A writer writes data to a folder from `new_folder`, then commits an entry that references it.
    Uncommitted data is not visible to readers. Each instance cleans up the folders that it wrote
    once they are superseded, and never deletes anything else.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._length = self._count_entries()
        self._last_needed: dict[str, int] = {}
        self.entry: dict[str, Any] = (
            files.read_json(spark, self._entry_path(self._length - 1))
            if self._length
            else {}
        )

    def new_folder(self) -> str:
        """Return a unique folder name. Use `locate` to get its full path."""
        return f"data-{self._length:08d}-{uuid.uuid4().hex[:12]}"

    def locate(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.path}/{folder}"

    def write(self, rows: DataFrame, *partition_by: str) -> str:
        """Write rows as Parquet to a new folder, and return its name."""
        folder = self.new_folder()
        rows.write.partitionBy(*partition_by).parquet(self.locate(folder))
        self._last_needed[folder] = self._length
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder written by this instance. Raises ``KeyError`` for any other folder."""
        del self._last_needed[folder]
        files.remove_folder(self.spark, self.locate(folder))

    def read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read folders created by `write`, or their partitions, into one DataFrame."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self.locate, folders))

    def publish(self, entry: dict[str, Any]) -> None:
        """Commit an entry as the latest. Fails if a concurrent writer has committed first."""
        files.write_json(
            self.spark, self._entry_path(self._length), entry, replace=False
        )
        self._length += 1
        self.entry = entry
        entry_json = json.dumps(entry)
        for folder, last_referenced in list(self._last_needed.items()):
            if folder in entry_json:
                self._last_needed[folder] = self._length
            elif self._length - last_referenced > KEPT_ENTRIES:
                self.discard(folder)

    def _entry_path(self, number: int) -> str:
        return f"{self.path}/_journal/{number:08d}.json"

    def _count_entries(self) -> int:
        """Count the consecutively numbered entries by exponential search, to avoid listing them."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._entry_path(number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
