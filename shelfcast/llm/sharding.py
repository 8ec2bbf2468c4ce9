"""Assign rows to shards by weighted hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as ``-ln(hash) / weight`` and the lowest score is selected, so
selection probability is proportional to weight. Scores are independent between children, so a row
only moves into a subtree whose weight increased or out of one whose weight decreased. See Weil et
al., "CRUSH" (SC 2006).
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    transform,
    xxhash64,
)

from shelfcast.functions.combine import constant
from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.scratch import materialize

UNIFORM_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack numbers are local to their region."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. A subtree's weight is the sum of its shard weights."""

    shards: tuple[Shard, ...]
    seed: int = 0

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        if min((shard.weight for shard in self.shards), default=0) <= 0:
            raise ValueError("a tree needs shards, each of a positive weight")

    @classmethod
    def regular(
        cls,
        num_shards: int,
        shards_per_rack: int = 2,
        racks_per_region: int = 2,
        seed: int = 0,
    ) -> "ShardTree":
        """Build a tree of equally weighted shards from 0, filling racks and regions in order."""
        shards = (
            Shard(i, *divmod(i // shards_per_rack, racks_per_region))
            for i in range(num_shards)
        )
        return cls(tuple(shards), seed)

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with an extra shard in a new region, so rows only move to the new shard.

        Adding it to an existing region would also move rows from other regions to that region's
        existing shards.
        """
        shard_number = max(shard.number for shard in self.shards) + 1
        region = max(shard.region for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(shard_number, region, 0, weight)), self.seed
        )

    def shard_of(self, key: Column | str) -> Column:
        """Compute a key's shard number without a shuffle. All null keys map to the same shard."""
        key_hash = xxhash64(lit(self.seed), key)

        def score_child(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(key_hash, child["path"]), 64 - UNIFORM_BITS
            )
            score = -log((hash_bits + 0.5) / 2.0**UNIFORM_BITS) / child["weight"]
            return struct(score.alias("wait"), child["path"].alias("path"))

        path = lit("")
        for depth in (1, 2, 3):
            path = array_min(transform(self._children(depth)[path], score_child))[
                "path"
            ]
        return substring_index(path, "/", -1).cast("int")

    def _children(self, depth: int) -> Column:
        """Build a map literal from each parent path to its weighted children at ``depth``."""
        weights_by_parent = defaultdict(Counter)
        for shard in self.shards:
            path_parts = [str(shard.region), str(shard.rack), str(shard.number)][:depth]
            weights_by_parent["/".join(path_parts[:-1])][
                "/".join(path_parts)
            ] += shard.weight
        children = {
            parent: [
                {"path": path, "weight": float(weight)}
                for path, weight in child_weights.items()
            ]
            for parent, child_weights in weights_by_parent.items()
        }
        return constant(
            children, "map<string, array<struct<path: string, weight: double>>>"
        )


def assign_slots(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in key order.

    Slots are numbered by range partition, so no single task has to process a whole shard. Rows with
    duplicate or null keys share a shard but get distinct slots, with ties broken by a hash of the
    row. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    df = df.drop("shard", "slot")
    sharded_df = materialize(
        df.select(tree.shard_of(key).alias("shard"), struct("*").alias("row"))
    )
    sort_keys = ["shard", col("row")[key], xxhash64(to_json("row"))]
    numbered_df = with_row_number(sharded_df, sort_keys, "number")
    shard_offsets = numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered_df.join(broadcast(shard_offsets), "shard").select(
        "row.*", "shard", (col("number") - col("first")).alias("slot")
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Multiple tasks can write each partition."""
    sharded_df = df.withColumn("shard", tree.shard_of(key))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
