"""Exact Hamming-distance self-join of 64-bit values using the generalised pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i >= -1, with sum(t_i) = distance - m + 1.
Two values within the distance then differ by at most t_i bits in at least one part. Any such
allocation finds every pair, so each value uses the one with the lowest estimated cost. See
Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, xxhash64

from shelfcast.llm.batches import slice_by_size, lengths_to_offsets, aggregate_counts
from shelfcast.llm.groups import (
    EDGE_SCHEMA,
    build_edge_table,
    spanning_edges,
    assign_tiles,
)
from shelfcast.operators.lookup import join_lookup

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
ENTRIES_PER_CELL = 100_000
CELLS_PER_PARTITION = 8
PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class HammingSettings:
    """Join settings. Only ``distance`` affects the result; the others tune performance.

    Attributes:
        distance: Maximum Hamming distance between matching values.
        probe_cost: Cost of shuffling one extra row, measured in comparisons.
        slice_rows: Buckets with more rows than this are sliced and spread across tasks.
    """

    distance: int = 2
    probe_cost: float = 100.0
    slice_rows: int = 2048


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _enumerate_masks(bits: Sequence[int], num_set_bits: int) -> np.ndarray:
    """Return every bitmask with exactly ``num_set_bits`` of the given bit positions set."""
    masks = [
        sum(1 << int(bit) for bit in subset)
        for subset in combinations(bits, num_set_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest thresholds with full recall, and their cost, by dynamic programming.

    ``costs[part, t + 1, row]`` is the cost of threshold t, for t from -1 to the distance. Threshold
    t uses t + 1 units of each row's total budget of distance + 1.
    """
    num_parts, num_levels, num_rows = costs.shape
    min_cost = costs[0]
    choice = np.zeros(costs.shape, np.int64)
    choice[0] = np.arange(num_levels)[:, None]
    for part in range(1, num_parts):
        options = [
            costs[part, : budget + 1] + min_cost[budget::-1]
            for budget in range(num_levels)
        ]
        choice[part] = [option.argmin(axis=0) for option in options]
        min_cost = np.array([option.min(axis=0) for option in options])
    thresholds, budget = np.empty((num_parts, num_rows), np.int64), np.full(
        num_rows, num_levels - 1
    )
    for part in reversed(range(num_parts)):
        allocated = choice[part, budget, np.arange(num_rows)]
        thresholds[part], budget = allocated - 1, budget - allocated
    return thresholds, min_cost[-1]


def _probe_counts(width: int, distance: int) -> np.ndarray:
    """Count the keys probed in a ``width``-bit part for each threshold from -1 to ``distance``."""
    return np.cumsum([0.0, *(comb(width, flips) for flips in range(distance + 1))])


def choose_part_count(num_values: int, settings: HammingSettings) -> int:
    """Return the cheapest part count assuming uniform values. Larger inputs favour wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        costs = _probe_counts(width, settings.distance) * (
            settings.probe_cost + num_values / 2**width
        )
        return allocate_thresholds(np.tile(costs[:, None], (num_parts, 1, 1)))[1].item()

    return min(range(1, settings.distance + 2), key=estimate_cost)


def partition_bits(
    cooccurrence: np.ndarray, num_values: int, num_parts: int
) -> list[list[int]]:
    """Partition the bits into evenly sized parts, greedily grouping the most correlated bits.

    Correlated bits have poor selectivity. Grouping them lets values in hot buckets skip that part.
    """
    joint_prob = cooccurrence / max(num_values, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Treat a constant bit as perfectly correlated, since it adds no selectivity either.
    correlation = np.divide(
        np.abs(covariance), scale, out=np.ones_like(scale), where=scale > 0
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_parts)):
        group = []
        while len(group) < width:
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(affinity.argmax()))
        groups.append(group)
    return groups


def _histogram_cells(bits: np.ndarray, part: list[int]) -> Iterator[np.ndarray]:
    """Split a part into segments of up to ``HISTOGRAM_BITS`` bits and yield their bin indices."""
    for start in range(0, len(part), HISTOGRAM_BITS):
        segment = part[start : start + HISTOGRAM_BITS]
        yield bits[:, segment] @ (1 << np.arange(len(segment)))


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitioning, plus fixed-size histograms for estimating candidate counts.

    ``nearby[d, part, segment, bin]`` is the fraction of values whose segment is d bits from that bin.
    """

    settings: HammingSettings
    values: int
    parts: list[list[int]]
    nearby: np.ndarray

    def thresholds(self, nodes: np.ndarray) -> np.ndarray:
        """Return the threshold per part and value, assuming a part's segments are independent."""
        distance = self.settings.distance
        bits = to_bit_matrix(nodes)
        costs = []
        for part_idx, part in enumerate(self.parts):
            pmf = np.zeros((distance + 1, len(nodes)))
            pmf[0] = 1
            for segment_idx, bins in enumerate(_histogram_cells(bits, part)):
                segment_pmf = self.nearby[:, part_idx, segment_idx, bins]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * segment_pmf[d::-1]).sum(0)
                        for d in range(len(segment_pmf))
                    ]
                )
            candidates = self.values * np.pad(pmf.cumsum(axis=0), ((1, 0), (0, 0)))
            probe_costs = self.settings.probe_cost * _probe_counts(len(part), distance)
            costs.append(candidates + probe_costs[:, None])
        return allocate_thresholds(np.array(costs))[0]

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per value and part, plus probes for keys within the threshold."""
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for part, threshold in zip(self.parts, self.thresholds(nodes)):
                keys = nodes & _enumerate_masks(part, len(part))
                yield _build_entry_batch(keys, nodes, True, threshold >= 0)
                for flips in range(1, threshold.max(initial=0) + 1):
                    is_probe = threshold >= flips
                    for mask in _enumerate_masks(part, flips):
                        yield _build_entry_batch(
                            keys[is_probe] ^ mask, nodes[is_probe], False, True
                        )


def _build_entry_batch(
    keys: np.ndarray, nodes: np.ndarray, is_stored: bool, is_probe: np.ndarray | bool
) -> pa.RecordBatch:
    flags = {
        "stored": np.full(len(keys), is_stored),
        "probes": np.full(len(keys), is_probe),
    }
    return pa.record_batch({"key": keys, "node": nodes, **flags})


def build_probe_plan(nodes: DataFrame, settings: HammingSettings) -> ProbePlan:
    """Partition the bits by correlation and build value histograms for each part."""

    def update_cooccurrence(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        # Append a column of ones to get the row count from the same product.
        bits = np.pad(
            to_bit_matrix(batch["node"].to_numpy()), ((0, 0), (0, 1)), constant_values=1
        )
        counts += (bits.T.astype(float) @ bits).astype(np.int64)

    cooccurrence = aggregate_counts(
        nodes, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), update_cooccurrence
    )
    num_values = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    parts = partition_bits(
        cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS],
        num_values,
        choose_part_count(num_values, settings),
    )
    bins = np.arange(1 << HISTOGRAM_BITS)

    def update_histograms(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = to_bit_matrix(batch["node"].to_numpy())
        for part_idx, part in enumerate(parts):
            for segment_idx, bin_indices in enumerate(_histogram_cells(bits, part)):
                counts[part_idx, segment_idx] += np.bincount(
                    bin_indices, minlength=len(bins)
                )

    shape = (len(parts), ceil(len(parts[0]) / HISTOGRAM_BITS), len(bins))
    frequencies = aggregate_counts(nodes, shape, update_histograms) / max(num_values, 1)
    nearby = np.zeros((settings.distance + 1, *shape))
    for flips in range(settings.distance + 1):
        for mask in _enumerate_masks(range(HISTOGRAM_BITS), flips):
            nearby[flips] += frequencies[:, :, bins ^ mask]
    return ProbePlan(settings, num_values, parts, nearby)


def _verify_candidates(entries: pa.Table, distance: int) -> pa.Table:
    """Compare probes with stored values of the same key and tile, vectorised across tiles."""
    entries = entries.sort_by([("key", "ascending"), ("tile", "ascending")])
    keys, tiles, nodes, is_stored, is_probe = (
        entries[name].to_numpy() for name in ("key", "tile", "node", "stored", "probes")
    )
    bucket_ids = lengths_to_offsets((keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1]))
    starts = np.searchsorted(bucket_ids[is_stored], bucket_ids[is_probe], "left")
    counts = (
        np.searchsorted(bucket_ids[is_stored], bucket_ids[is_probe], "right") - starts
    )
    probe_nodes = nodes[is_probe]
    stored_nodes = nodes[is_stored]
    edges = []
    for rows in slice_by_size(counts, PAIR_BATCH_SIZE):
        offsets = lengths_to_offsets(counts[rows])
        left = np.repeat(probe_nodes[rows], counts[rows])
        right = stored_nodes[
            np.arange(offsets[-1])
            + np.repeat(starts[rows] - offsets[:-1], counts[rows])
        ]
        is_match = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (
            left != right
        )
        edges.append(spanning_edges(np.stack([left[is_match], right[is_match]])))
    return build_edge_table(edges)


def find_hamming_edges(
    nodes: DataFrame, settings: HammingSettings = HammingSettings()
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within the distance.

    ``nodes`` must have distinct, non-null longs in ``node``. It is scanned several times.
    """
    nodes = nodes.select("node")
    plan = build_probe_plan(nodes, settings)
    entries = nodes.mapInArrow(
        plan.entries, "key bigint, node bigint, stored boolean, probes boolean"
    )
    hot_keys = entries.groupBy("key").count().filter(col("count") > settings.slice_rows)
    num_slices = F.ceil(coalesce("count", lit(1)) / settings.slice_rows)
    tiled_entries = join_lookup(entries, hot_keys, ["key"], "count", "left").select(
        *entries.columns,
        explode(assign_tiles(pmod(xxhash64("node"), num_slices), num_slices)).alias(
            "tile"
        ),
    )
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(
        CELLS_PER_PARTITION * num_partitions, tiled_entries.count() // ENTRIES_PER_CELL
    )

    def verify_cell(cell: pa.Table) -> pa.Table:
        return _verify_candidates(cell, settings.distance)

    cell_entries = tiled_entries.withColumn(
        "cell", pmod(xxhash64("key", "tile"), lit(num_cells))
    )
    return cell_entries.groupBy("cell").applyInArrow(verify_cell, EDGE_SCHEMA)
