"""Stratified train/test splits and cross-validation folds of exact size.

Each label's rows are ordered by a seeded hash of their key, and that ordering is divided into
subsets of the required sizes. Only the subset boundaries are computed, in two passes over the key
and label columns. Rows are then assigned by comparison with the boundaries, so the table itself is
neither sorted nor shuffled, and the result is independent of row order and partitioning.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from shelfcast.columns import LABEL
from shelfcast.settings import SplitSettings
from shelfcast.sources.tables import create_small_dataframe

TRAIN, TEST = "train", "test"

# Among n uniform samples, an order statistic is within BAND_WIDTH * sqrt(n) ranks of its expected
# position, except with probability < 1e-21 (Dvoretzky-Kiefer-Wolfowitz). Only that band is sorted.
BAND_WIDTH = 5

LabelCounts = dict[int, int]
SubsetSizes = dict[int, list[int]]


def compute_split_sizes(counts: LabelCounts, test_share: float) -> SubsetSizes:
    """Compute the number of training and test rows for each label.

    The test set size is rounded up. Training rows are allocated to labels proportionally using
    the largest remainder method, with ties going to the lower label.
    """
    singleton_labels = [label for label, count in counts.items() if count == 1]
    if singleton_labels:
        raise ValueError(
            f"label {singleton_labels[0]} has only one row, which cannot be split"
        )
    row_count = sum(counts.values())
    train_size = row_count - math.ceil(row_count * Fraction(str(test_share)))
    train_counts = {
        label: train_size * count // row_count for label, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda label: (-(train_size * counts[label] % row_count), label)
    )
    for label in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[label] += 1
    return {
        label: [train_counts[label], count - train_counts[label]]
        for label, count in counts.items()
    }


def compute_fold_sizes(counts: LabelCounts, num_folds: int) -> SubsetSizes:
    """Compute each label's rows per fold, assigning remainders round-robin to balance totals."""
    sizes, offset = {}, 0
    for label, count in sorted(counts.items()):
        base_size, remainder = divmod(count, num_folds)
        sizes[label] = [
            base_size + ((fold - offset) % num_folds < remainder)
            for fold in range(num_folds)
        ]
        offset += remainder
    return sizes


def stratified_split(df: DataFrame, key: str, settings: SplitSettings) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), stratified by label. ``key`` must be unique."""
    split_index = _subset_index(
        df,
        key,
        f"split:{settings.seed}",
        lambda counts: compute_split_sizes(counts, settings.test_share),
    )
    return df.withColumn("split", when(split_index == 0, TRAIN).otherwise(TEST))


def is_training_row() -> Column:
    """Return a predicate for rows that `stratified_split` assigned to the training set."""
    return col("split") == TRAIN


def with_folds(df: DataFrame, key: str, num_folds: int, seed: int) -> DataFrame:
    """Add a zero-based ``fold``, stratified by label, to split data. It is null for test rows."""
    train_df = df.filter(is_training_row())
    fold_index = _subset_index(
        train_df,
        key,
        f"folds:{seed}",
        lambda counts: compute_fold_sizes(counts, num_folds),
    )
    return df.withColumn("fold", when(is_training_row(), fold_index))


def hash_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by hash, so the result is independent of partitioning.

    The rows are counted first, so that only about twice ``size`` rows are shuffled.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    candidates = df.filter(row_hash / 2.0**64 + 0.5 <= 2 * size / max(df.count(), 1))
    return candidates.distinct().orderBy(row_hash, *df.columns).limit(size)


def _subset_index(
    df: DataFrame,
    key: str,
    salt: str,
    compute_sizes: Callable[[LabelCounts], SubsetSizes],
) -> Column:
    """Build an expression for the zero-based index of the subset that each row belongs to."""
    sort_key = _random_sort_key(xxhash64(lit(salt), key), col(key))
    is_valid = col(LABEL).isin(0, 1) & col(key).isNotNull()
    label = when(is_valid, col(LABEL)).cast("int")
    sort_keys = df.select(label.alias("label"), sort_key.alias("ticket"))
    counts = dict(sort_keys.groupBy("label").count().collect())
    if None in counts:
        raise ValueError(f"every row needs a {key}, and a {LABEL} of 0 or 1")
    boundaries = [
        (label, rank)
        for label, sizes in compute_sizes(counts).items()
        for rank in accumulate(sizes[:-1])
        if rank < counts[label]
    ]
    boundary_keys = _find_sort_keys_at_ranks(sort_keys, counts, set(boundaries))
    if boundary_keys.keys() != set(boundaries):
        raise ValueError(f"{key} does not identify the rows")
    boundaries_reached = (
        (col(LABEL) == label)
        & (sort_key >= _random_sort_key(*map(lit, boundary_keys[label, rank])))
        for label, rank in boundaries
    )
    return sum((reached.cast("int") for reached in boundaries_reached), lit(0))


def _random_sort_key(key_hash: Column, key: Column) -> Column:
    """Build a pseudo-random sort key. ``key`` is the tiebreaker for rare hash collisions."""
    return struct(key_hash.alias("draw"), key.alias("key"))


def _find_sort_keys_at_ranks(
    sort_keys: DataFrame, counts: LabelCounts, boundaries: set[tuple[int, int]]
) -> dict[tuple[int, int], Row]:
    """Find the sort key at each ``(label, rank)`` boundary, ranking within each label."""
    bands = [
        {
            "label": label,
            "rank": rank,
            "expected": rank / counts[label],
            "slack": BAND_WIDTH / math.sqrt(counts[label]),
        }
        for label, rank in boundaries
    ]
    schema = "label int, rank bigint, expected double, slack double"
    offset = col("ticket.draw") / 2.0**64 + 0.5 - col("expected")
    # Keys below a band only need counting, so group them under one null key that sorts first.
    in_band_key = when(offset >= -col("slack"), col("ticket")).alias("ticket")
    running_count = F.sum("count").over(
        Window.partitionBy("label", "rank").orderBy("ticket")
    )
    boundary_rows = (
        sort_keys.join(
            broadcast(create_small_dataframe(sort_keys.sparkSession, bands, schema)),
            "label",
        )
        .filter(offset <= col("slack"))
        .groupBy("label", "rank", in_band_key)
        .count()
        .withColumn("before", running_count - col("count"))
        .filter((col("before") == col("rank")) & col("ticket").isNotNull())
    )
    return {(row.label, row.rank): row.ticket for row in boundary_rows.collect()}
