"""Near-duplicate vector detection by sorted projection passes (Charikar, STOC 2002, section 5).

Each pass sorts the vectors by a random-hyperplane hash, in which similar vectors tend to share a
long prefix, and compares them within a sliding window. If a prefix bucket is too large for the
window, all its pairs are compared in tiles, so skew does not raise the chance of missing an edge.
The verified pairs form connected components, within which edges are then counted exactly.

The passes shuffle vectors quantized to one byte per dimension, with a bound on the quantization
error. Full-precision vectors are compared only where that bound leaves an edge unresolved, so
quantization never affects the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    isnull,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.corpus import integer_divide
from shelfcast.llm.groups import (
    EDGE_SCHEMA,
    label_connected_components,
    build_edge_table,
    spanning_edges,
    assign_tiles,
)
from shelfcast.llm.vectors import (
    dequantize_vectors,
    cosine_to_distance,
    quantize_vectors,
    to_unit_vectors,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_dataframe

KEY_BITS = 63
MATMUL_BATCH_ROWS = 128
_SKETCH_SCHEMA = "struct<keys: array<bigint>, code: binary, error: float>"
# A node, its rank within a range partition, and its neighbor (null if its edges are unresolved).
_SCAN_RESULT_SCHEMA = "range int, rank bigint, node bigint, linked bigint"


@dataclass(frozen=True)
class ProjectionSettings:
    """The similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: The minimum cosine similarity for an edge.
        window: The number of subsequent vectors each vector is compared with in a pass.
        miss_rate: The accepted probability that every pass misses a pair at the threshold.
        block_rows: The number of vectors of a pass, bucket or component processed at a time.
    """

    threshold: float = 0.98
    window: int = 128
    miss_rate: float = 1e-4
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.window <= self.block_rows:
            raise ValueError("window must be between 1 and block_rows")

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the prefix length that splits uniform vectors into buckets of half a window."""
        return max(math.ceil(math.log2(max(n_vectors, 1) / self.window)) + 1, 1)

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to meet ``miss_rate`` for a pair at the threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


def _compute_sketch(vector_col: str, n_passes: int, seed: int) -> Column:
    """Compute each vector's hash keys, quantized code and quantization error as `_SKETCH_SCHEMA`.

    Each pass's key consists of the sign bits of `KEY_BITS` random hyperplane projections.
    """

    def sketch_batch(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), n_passes), np.int64)
        codes = np.empty(len(vectors), object)
        errors = np.empty(len(vectors), np.float32)
        for length in np.unique(lengths):
            mask = lengths == length
            unit_vectors = to_unit_vectors(vectors.filter(mask))
            quantized, errors[mask] = quantize_vectors(unit_vectors)
            codes[mask] = np.fromiter(map(bytes, quantized), object)
            for pass_idx in range(n_passes):
                planes = np.random.default_rng([seed, pass_idx]).standard_normal(
                    (length, KEY_BITS)
                )
                keys[mask, pass_idx] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(KEY_BITS)
                )
        key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), n_passes)
        fields = [
            key_lists.cast(pa.list_(pa.int64())),
            pa.array(codes, pa.binary()),
            errors,
        ]
        return pa.StructArray.from_arrays(fields, ["keys", "code", "error"])

    return arrow_udf(sketch_batch, _SKETCH_SCHEMA)(vector_col)


def _iter_scope_slices(scopes: pa.Array) -> Iterator[slice]:
    return starmap(
        slice, pairwise([0, *pc.run_end_encode(scopes).run_ends.to_pylist()])
    )


def _find_similar_pairs(
    vectors: np.ndarray, min_cosine: float, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs at most ``window`` apart that reach ``min_cosine``, and their cosines."""
    pairs, pair_cosines = [], []
    for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
        stop = start + MATMUL_BATCH_ROWS
        cosines = vectors[start:stop] @ vectors[start : stop + window].T
        matches = np.array(np.nonzero(cosines >= min_cosine))
        matches = matches[
            :, (matches[0] < matches[1]) & (matches[1] <= matches[0] + window)
        ]
        pairs.append(start + matches)
        pair_cosines.append(cosines[matches[0], matches[1]])
    return np.hstack(pairs), np.concatenate(pair_cosines)


def _compare_quantized_vectors(
    batch: pa.RecordBatch, settings: ProjectionSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges that hold despite quantization error, and the indices of unresolved rows."""
    errors = batch["error"].to_numpy().astype(np.float64)
    max_distance = cosine_to_distance(settings.threshold)
    min_cosine = 1 - (max_distance + 2 * errors.max()) ** 2 / 2
    pairs, cosines = _find_similar_pairs(
        dequantize_vectors(batch["code"]), min_cosine, settings.window
    )
    excess = cosine_to_distance(cosines) - max_distance
    error_bound = errors[pairs].sum(axis=0)
    edges = spanning_edges(pairs[:, excess <= -error_bound])
    candidates = pairs[:, excess <= error_bound]
    roots = np.arange(len(batch))
    roots[edges[0]] = edges[1]
    return edges, np.unique(candidates[:, roots[candidates[0]] != roots[candidates[1]]])


def _scan_range(
    settings: ProjectionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Slide the window over one sorted partition of codes, yielding `_SCAN_RESULT_SCHEMA` batches.

    Rows at both ends are marked unresolved because their windows extend into other partitions.
    """

    def mark_unresolved(rows: pa.RecordBatch) -> pa.RecordBatch:
        nulls = pa.nulls(len(rows), pa.int64())
        return rows.select(["range", "rank", "node"]).append_column("linked", nulls)

    tail, offset = [], 0
    for batch in batches:
        batch = batch.append_column(
            "rank", pa.array(np.arange(offset, offset + len(batch)))
        )
        yield mark_unresolved(batch[: max(settings.window - offset, 0)])
        rows, offset = pa.concat_batches([*tail, batch]), offset + len(batch)
        for scope_slice in _iter_scope_slices(rows["scope"]):
            scope_rows = rows[scope_slice]
            (left, right), unresolved = _compare_quantized_vectors(scope_rows, settings)
            endpoints = scope_rows.select(["range", "rank", "node"])
            yield endpoints.take(left).append_column(
                "linked", endpoints["node"].take(right)
            )
            yield mark_unresolved(endpoints.take(unresolved))
        tail = [rows[-settings.window :]]
    yield from map(mark_unresolved, tail)


def _unresolved_positions(scan_df: DataFrame) -> DataFrame:
    """Return each unresolved ``node`` and its position in the global sort order, ``place``.

    The last row of a partition is always unresolved, so its rank gives the partition size.
    """
    unresolved_df = scan_df.filter(col("linked").isNull())
    sizes = sorted(unresolved_df.groupBy("range").agg(F.max("rank") + 1).collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        {"range": partition_id, "start": start}
        for (partition_id, _), start in zip(sizes, starts)
    ]
    offsets_df = create_small_dataframe(
        unresolved_df.sparkSession, offsets, "range int, start bigint"
    )
    position = col("start") + col("rank")
    return (
        unresolved_df.join(broadcast(offsets_df), "range")
        .select("node", position.alias("place"))
        .distinct()
    )


def _find_exact_edges(
    positions_df: DataFrame, nodes_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Verify pairs among these positions at full precision, in blocks that overlap by a window."""
    block_bounds = [
        integer_divide(col("place") + offset, settings.block_rows)
        for offset in (0, settings.window)
    ]
    blocks_df = positions_df.join(nodes_df, "node").select(
        explode(sequence(*block_bounds)).alias("block"),
        "place",
        "node",
        "scope",
        "vector",
    )

    def verify_block(block: pa.Table) -> pa.Table:
        block, edges = block.sort_by("place"), []
        for scope_slice in _iter_scope_slices(block["scope"].combine_chunks()):
            scope_rows = block[scope_slice]
            pairs, _ = _find_similar_pairs(
                to_unit_vectors(scope_rows["vector"]),
                settings.threshold,
                settings.window,
            )
            left_pos, right_pos = scope_rows["place"].to_numpy()[pairs]
            edges.append(
                scope_rows["node"].to_numpy()[
                    pairs[:, right_pos - left_pos <= settings.window]
                ]
            )
        return build_edge_table(edges)

    return blocks_df.groupBy("block").applyInArrow(verify_block, EDGE_SCHEMA)


def _explode_passes(nodes_df: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Return one row per node and ``pass``, with that pass's ``key`` and the quantized vector."""
    sketches_df = nodes_df.select(
        "node", "scope", _compute_sketch("vector", n_passes, seed).alias("sketch")
    )
    exploded_keys = posexplode("sketch.keys").alias("pass", "key")
    return sketches_df.select(
        exploded_keys, "node", "sketch.error", "scope", "sketch.code"
    )


def _find_window_edges(
    entries_df: DataFrame, nodes_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Find the edges within each sliding window.

    All passes are sorted in a single shuffle, and full vectors are joined only to unresolved rows.
    """
    sort_cols = ["pass", "scope", "key", "node"]
    sorted_df = entries_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    codes_df = sorted_df.select(
        spark_partition_id().alias("range"), "node", "scope", "error", "code"
    )
    scan_df = materialize(
        codes_df.mapInArrow(partial(_scan_range, settings), _SCAN_RESULT_SCHEMA)
    )
    resolved_df = scan_df.filter(col("linked").isNotNull()).select("node", "linked")
    return resolved_df.union(
        _find_exact_edges(_unresolved_positions(scan_df), nodes_df, settings)
    )


def _explode_tiles(members_df: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Hash each group of size ``nodes`` into slices, and replicate each row to all its tiles."""
    n_slices = ceil(col("nodes") / settings.block_rows)
    sliced_df = members_df.withColumn("slice", pmod(xxhash64("node"), n_slices))
    tiled_df = sliced_df.withColumn(
        "tile", explode(assign_tiles(col("slice"), n_slices))
    )
    on_diagonal = col("tile") == col("slice") * (n_slices + 1)
    return tiled_df.withColumn("on_diagonal", on_diagonal).drop("nodes")


def _compare_tile(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row masks for a tile's two slices and their adjacency matrix, with each edge once."""
    vectors = to_unit_vectors(tile["vector"])
    left_mask = tile["slice"].to_numpy() == tile["slice"][0].as_py()
    if tile["on_diagonal"][0].as_py():
        return left_mask, left_mask, np.triu(vectors @ vectors.T >= threshold, 1)
    return (
        left_mask,
        ~left_mask,
        vectors[left_mask] @ vectors[~left_mask].T >= threshold,
    )


def _find_oversized_buckets(
    entries_df: DataFrame, prefix_bits: int, settings: ProjectionSettings
) -> DataFrame:
    """Find the members of key-prefix buckets that are too large for the window.

    Returns each ``node`` with its bucket id, ``crowd``, and the bucket size, ``nodes``. A dense
    cluster overflows in every pass, so a scope's oversized buckets are merged into one whenever
    that shuffles fewer rows to the tiles.
    """
    prefix = shiftright("key", KEY_BITS - prefix_bits)
    bucket_id = shiftleft(col("pass").cast("bigint"), prefix_bits) + prefix
    bucketed_df = entries_df.select("node", "scope", bucket_id.alias("run"))
    sizes_df = bucketed_df.groupBy("scope", "run").agg(count("*").alias("nodes"))
    oversized_df = materialize(sizes_df.filter(col("nodes") > settings.window + 1))
    oversized_entries_df = materialize(
        join_lookup(bucketed_df, oversized_df, ["scope", "run"], "nodes")
    )

    def count_slices(size_col: str) -> Column:
        return ceil(col(size_col) / settings.block_rows)

    costs_df = oversized_entries_df.groupBy("scope").agg(
        count_distinct("node").alias("pooled"),
        F.sum(count_slices("nodes")).alias("apart"),
    )
    merged_scopes_df = costs_df.filter(
        col("pooled") * count_slices("pooled") <= col("apart")
    )
    members_df = join_lookup(
        oversized_entries_df, merged_scopes_df, ["scope"], "pooled", "left"
    ).select(
        "node",
        when(isnull("pooled"), col("run")).otherwise(-1).alias("crowd"),
        coalesce("pooled", "nodes").alias("nodes"),
    )
    return members_df.distinct()


def _find_oversized_bucket_edges(
    buckets_df: DataFrame, nodes_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Compare all pairs in each bucket at full precision. Each tile emits only spanning edges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        left_mask, right_mask, adjacency = _compare_tile(tile, settings.threshold)
        node_ids, (left_idx, right_idx) = tile["node"].to_numpy(), np.nonzero(adjacency)
        return build_edge_table(
            [np.stack([node_ids[left_mask][left_idx], node_ids[right_mask][right_idx]])]
        )

    tiled_df = _explode_tiles(
        buckets_df.join(nodes_df.select("node", "scope", "vector"), "node"), settings
    )
    return tiled_df.groupBy("scope", "crowd", "tile").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )


def _find_edges(nodes_df: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return edges that connect every similar pair sharing a key prefix in at least one pass."""
    max_scope_size = (
        nodes_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    entries_df = _explode_passes(
        nodes_df, settings.passes(max_scope_size), settings.seed
    )
    buckets_df = _find_oversized_buckets(
        entries_df, settings.prefix_bits(max_scope_size), settings
    )
    return _find_window_edges(entries_df, nodes_df, settings).union(
        _find_oversized_bucket_edges(buckets_df, nodes_df, settings)
    )


def _count_neighbors(members_df: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Count each node's neighbors in its component, weighted by the neighbors' ``copies``.

    A component is split into slices and each pair of slices is one matrix product, so a task holds
    at most two slices at a time and returns counts instead of pairs.
    """

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        left_mask, right_mask, adjacency = _compare_tile(tile, settings.threshold)
        copies = tile["copies"].to_numpy()
        neighbor_counts = np.zeros(len(tile), np.int64)
        neighbor_counts[left_mask] += adjacency @ copies[right_mask]
        neighbor_counts[right_mask] += copies[left_mask] @ adjacency
        return pa.table({"node": tile["node"], "links": neighbor_counts})

    tiled_df = _explode_tiles(
        members_df.select("root", "node", "copies", "vector", "nodes"), settings
    )
    tile_counts_df = tiled_df.groupBy("root", "tile").applyInArrow(
        count_tile_neighbors, "node bigint, links bigint"
    )
    return tile_counts_df.groupBy("node").agg(F.sum("links").alias("links"))


def find_embedding_components(
    embeddings_df: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for every row of ``embeddings_df``.

    Rows with the same ``label`` and vector length are compared by the cosine similarity of their
    ``embedding``, in double precision. ``n_links`` is the number of direct neighbors, and
    ``component_id`` is the smallest id in the connected component. No edge is below the threshold.

    A row has no edges if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are preserved and count as each other's neighbors.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and an empty input produces an empty result.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    content_hash = unhex(sha2(to_json(struct("label", vector)), 256))
    hashed_df = embeddings_df.select(
        "vec_id",
        when(is_valid, content_hash).alias("content"),
        to_json(struct("label", F.size(vector).alias("length"))).alias("scope"),
        vector.alias("vector"),
    )
    # Any number of exact duplicates is collapsed into one node before the first shuffle.
    nodes_df = materialize(
        hashed_df.filter(col("content").isNotNull())
        .groupBy("content", "scope", "vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    components_df = label_connected_components(
        nodes_df, _find_edges(nodes_df, settings)
    )
    members_df = materialize(
        components_df.join(nodes_df.select("node", "content", "vector"), "node")
    )
    neighbor_counts_df = _count_neighbors(members_df.filter(col("nodes") > 1), settings)
    node_stats_df = members_df.join(neighbor_counts_df, "node", "left").select(
        "content", "copies", "leader", "links"
    )
    enriched_df = join_lookup(
        hashed_df.select("vec_id", "content"),
        node_stats_df,
        ["content"],
        "copies",
        "left",
    )
    return enriched_df.select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        coalesce("leader", "vec_id").alias("component_id"),
    )
