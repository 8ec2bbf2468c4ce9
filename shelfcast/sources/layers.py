"""Layered, hash-bucketed Parquet storage that limits the I/O needed for small batches."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.functions.key_filter import split_by_candidate_keys
from shelfcast.sources import files
from shelfcast.sources.journal import CommitLog

MAX_LAYERS = 12
MIN_COMPACTION_BYTES = 32 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384


class Layer(TypedDict):
    """Layer metadata: the commit log folder, the hash bucket count and the size in bytes."""

    folder: str
    buckets: int
    size: int


def compute_bucket_count(size: int) -> int:
    """Return a power of two that scales with sqrt(size): 16 for 1 MB, 512 for 1 GB."""
    buckets = 1 << max(math.isqrt(size >> 12).bit_length() - 1, 0)
    return min(buckets, MAX_BUCKETS) if buckets >= MIN_BUCKETS else 1


@dataclass(frozen=True)
class LayerStore:
    """Reads, writes and compacts layers, which the caller lists oldest first in its commit log."""

    journal: CommitLog
    keys: Sequence[str]
    schema: StructType

    def read(self, layers: Sequence[Layer], only: DataFrame | None = None) -> DataFrame:
        """Read the layers. If ``only`` is given, filter to its keys and prune the other buckets."""
        max_bucket_count = max(layer["buckets"] for layer in layers)
        bucket_ids = None
        if only is not None and max_bucket_count > 1:
            bucket_ids = [
                bucket_id
                for (bucket_id,) in only.select(self._bucket(max_bucket_count))
                .distinct()
                .collect()
            ]
        folders = [
            folder for layer in layers for folder in self._folders(layer, bucket_ids)
        ]
        df = self.journal.read(folders, self.schema)
        if bucket_ids:
            df, _ = self.split(df, only)
        if only is not None:
            df = df.join(only.select(*self.keys).distinct(), list(self.keys), "semi")
        return df.select(self.schema.names)

    def split(self, rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return rows that may match ``keys_df``, and the rest, which can skip the join shuffle."""
        return split_by_candidate_keys(rows, keys_df, self._typed_keys())

    def write(self, rows: DataFrame, expected_size: int = 0) -> Layer:
        """Write a layer, rewriting it with bucketing if it turns out to be large."""
        buckets = compute_bucket_count(expected_size)
        rows = rows.select(self.schema.names)
        if buckets > 1:
            bucketed_df = rows.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            folder = self.journal.write(bucketed_df, "bucket")
        else:
            folder = self.journal.write(rows)
        size = files.size_in_bytes(self.journal.spark, self.journal.locate(folder))
        layer = Layer(folder=folder, buckets=buckets, size=size)
        if buckets == 1 and compute_bucket_count(size) > 1:
            layer = self.write(self.read([layer]), size)
            self.journal.discard(folder)
        return layer

    def folded(
        self, layers: list[Layer], merge_layers: Callable[[list[Layer]], DataFrame]
    ) -> list[Layer]:
        """Compact the newest layers into one if they exceed the count or size threshold.

        A layer is rewritten only once the newer layers together reach its size. Small batches are
        therefore compacted with each other, and a row is rewritten a logarithmic number of times.
        """
        sizes = [layer["size"] for layer in layers]
        if len(layers) <= MAX_LAYERS and sum(sizes[1:]) <= max(
            sizes[0], MIN_COMPACTION_BYTES
        ):
            return layers
        eligible_indices = (
            i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(eligible_indices, len(layers) - 2)
        return [
            *layers[:start],
            self.write(merge_layers(layers[start:]), sum(sizes[start:])),
        ]

    def _typed_keys(self) -> list[Column]:
        return [col(key).cast(self.schema[key].dataType) for key in self.keys]

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._typed_keys()), lit(buckets))

    def _folders(self, layer: Layer, bucket_ids: list[int] | None) -> list[str]:
        if bucket_ids is None or layer["buckets"] == 1:
            return [layer["folder"]]
        partitions = {
            f"bucket={bucket_id % layer['buckets']}" for bucket_id in bucket_ids
        }
        if len(partitions) == layer["buckets"]:
            return [layer["folder"]]
        spark = self.journal.spark
        folders = (f"{layer['folder']}/{name}" for name in partitions)
        return sorted(
            folder
            for folder in folders
            if files.exists(spark, self.journal.locate(folder))
        )
