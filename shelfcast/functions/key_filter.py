"""Bloom filter pre-filtering, to avoid shuffling rows that need no join or aggregation.

The hashes of the lookup keys are added to a bounded-size Bloom filter, which is broadcast. It has
false positives but no false negatives, so an exact check must follow. More keys send more rows
to that check, but do not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Must be a power of two. At ten million keys, the false positive rate is about 5%.
FILTER_WORDS = 1 << 20


def split_by_candidate_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``lookup_df`` and those whose key is definitely not.

    The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    return _split(rows.select("*", key_hash), lookup_df.select(key_hash))


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and rows with a unique key. Null keys compare equal.

    Only hashes are shuffled. ``rows`` is scanned to compute them, and again for each output.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    return _split(
        hashed_df, hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    )


def _split(hashed_df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``hashed_df`` into matches and non-matches of a Bloom filter built from ``lookup_df``.

    The low bits of ``_hash`` select a filter word, and the high bits select three bits in it.
    """
    word_index = col("_hash").bitwiseAND(FILTER_WORDS - 1)
    bit_positions = [
        shiftright("_hash", shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = hashed_df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    temp_cols = "_hash", "_word", "_bits"
    return joined_df.filter(is_candidate).drop(*temp_cols), joined_df.filter(
        ~is_candidate
    ).drop(*temp_cols)
