"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json

from shelfcast.functions.combine import any_of
from shelfcast.functions.numbers import total
from shelfcast.sources.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 5_000


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate an upper bound on a row's in-memory size: JSON length plus fixed-width slots."""
    return octet_length(to_json(struct(*table.columns))) + 8 * (len(table.columns) + 1)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table that has one row per join key.

    The lookup is materialized and sized first, and is broadcast if it fits in `BROADCAST_BYTES`.
    Otherwise the join is split. Hot keys, which have more than 1 / `MAX_HOT_KEYS` of the total
    weight and so number at most `MAX_HOT_KEYS`, use a broadcast join. Only the remaining rows are
    shuffled for a sort-merge join.

    Args:
        weight: The lookup column holding each key's row count or size in bytes.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    lookup_bytes, total_weight = lookup.agg(
        total(_estimate_row_bytes(lookup)), total(weight)
    ).first()
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys, how)
    hot_lookup = lookup.filter(col(weight) > total_weight / MAX_HOT_KEYS)
    # Null keys never match and would all hash to one partition, so they skip the shuffle too.
    flagged = rows.join(
        broadcast(hot_lookup.withColumn("_hot", lit(True))), keys, "left"
    )
    skips_shuffle = col("_hot").isNotNull() | any_of(col(key).isNull() for key in keys)
    broadcast_joined = flagged.filter(
        skips_shuffle if how == "left" else col("_hot")
    ).drop("_hot")
    merge_joined = (
        flagged.filter(~skips_shuffle)
        .select(rows.columns)
        .join(lookup.hint("merge"), keys, how)
    )
    return broadcast_joined.unionByName(merge_joined)
