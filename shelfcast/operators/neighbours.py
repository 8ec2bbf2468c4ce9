"""An exact k-nearest-neighbour join by Euclidean distance, for a few numeric columns.

A k-d tree built from a sample partitions the space into cells. Searching a query's own cell gives
a radius that contains enough neighbours. The query is then sent only to the cells that intersect
that radius. The sample affects performance only, never the result.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelfcast.operators.sampling import hash_sample
from shelfcast.session import get_parallelism, estimate_partition_count
from shelfcast.sources.scratch import materialize

SAMPLE_ROWS = 250_000
# Large enough for matrix multiplication to be efficient and for a query to intersect few cells.
CELL_ROWS = 4096
# Prevents rounding errors from pruning a cell or candidate that lies exactly on the radius.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9
# Approximate number of query-candidate pairs that a task compares at once.
TILE_PAIRS = 100_000
# Maximum number of tree paths that a task traverses at once.
WALK_PATHS = 50_000

_NODE_DTYPE = np.dtype(
    {
        "names": ["axis", "at", "low", "high", "below", "above"],
        "formats": ["i4", "f8", "f8", "f8", "i4", "i4"],
    }
)
_LEAF_NODE = (-1, 0.0, 0.0, 0.0, 0, 0)


class _KDTree:
    """A k-d tree whose leaves are cells. ``low`` and ``high`` bound a node on its split axis.

    The tree is sent to tasks as a broadcast variable. As a literal, it would be copied into every
    expression that reads it and into every plan description, eventually exhausting memory.
    """

    def __init__(
        self, spark: SparkSession, sample: np.ndarray, least_rows: int
    ) -> None:
        self.cuts: list[tuple] = []
        self._divide(sample, least_rows, {})
        self._shared = spark.sparkContext.broadcast(np.array(self.cuts, _NODE_DTYPE))

    def _divide(self, points: np.ndarray, least_rows: int, bounds: dict) -> int:
        node_id = len(self.cuts)
        self.cuts.append(_LEAF_NODE)
        if len(points) < 2 * least_rows:
            return node_id
        median = np.sort(points, axis=0)[(len(points) - 1) // 2]
        for axis in np.argsort(-np.abs(points - median).mean(axis=0)).tolist():
            # Points equal to the median go to the left child, unless the right would be too small.
            for split in (median[axis], np.nextafter(median[axis], -math.inf)):
                is_above = points[:, axis] > split
                if least_rows <= is_above.sum() <= len(points) - least_rows:
                    low, high = bounds.get(axis, (-math.inf, math.inf))
                    left = self._divide(
                        points[~is_above], least_rows, bounds | {axis: (low, split)}
                    )
                    right = self._divide(
                        points[is_above], least_rows, bounds | {axis: (split, high)}
                    )
                    self.cuts[node_id] = (axis, split, low, high, left, right)
                    return node_id
        return node_id

    def __len__(self) -> int:
        return (len(self.cuts) + 1) // 2

    def attach(
        self, rows: DataFrame, point_col: str, radius_col: str | None = None
    ) -> DataFrame:
        """Add each point's ``_cell``. With a radius, emit one row per cell within that radius."""
        broadcast_tree = self._shared

        def traverse(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            points = (
                batch[point_col]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            if radius_col:
                sq_radii = (
                    batch[radius_col].to_numpy(zero_copy_only=False) ** 2
                    * RADIUS_TOLERANCE_FACTOR
                )
            # Each path is (row index, node id, squared distance from the point to the node's region).
            num_rows = len(batch)
            stack = [
                (np.arange(num_rows), np.zeros(num_rows, np.int32), np.zeros(num_rows))
            ]
            while stack:
                row_idx, node_ids, sq_dist = stack.pop()
                is_leaf = broadcast_tree.value["axis"][node_ids] < 0
                if is_leaf.any():
                    yield batch.take(row_idx[is_leaf]).append_column(
                        "_cell", pa.array(node_ids[is_leaf])
                    )
                row_idx = row_idx[~is_leaf]
                nodes = broadcast_tree.value[node_ids[~is_leaf]]
                sq_dist = sq_dist[~is_leaf]
                coord = points[row_idx, nodes["axis"]]
                is_below = coord <= nodes["at"]
                paths = [
                    row_idx,
                    np.where(is_below, nodes["below"], nodes["above"]),
                    sq_dist,
                ]
                if radius_col:
                    axis_offset = coord - coord.clip(nodes["low"], nodes["high"])
                    far_sq_dist = sq_dist - axis_offset**2 + (coord - nodes["at"]) ** 2
                    far_paths = [
                        row_idx,
                        np.where(is_below, nodes["above"], nodes["below"]),
                        far_sq_dist,
                    ]
                    is_pruned = far_sq_dist > sq_radii[row_idx]
                    paths = [
                        np.append(near, far[~is_pruned])
                        for near, far in zip(paths, far_paths)
                    ]
                for start in range(0, len(paths[0]), WALK_PATHS):
                    stack.append(
                        tuple(part[start : start + WALK_PATHS] for part in paths)
                    )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from traverse(batch)

        return rows.mapInArrow(
            process_partition, rows.withColumn("_cell", lit(0)).schema
        )


def _find_nearest_in_cells(
    query_df: DataFrame,
    candidate_df: DataFrame,
    count: int,
    num_partitions: int,
    num_salts: int,
) -> DataFrame:
    """Match each ``_query`` to up to ``count`` nearest candidates in its ``_cell``.

    Candidates outside the query's ``_radius`` are pruned. A task buffers one cell's candidates at
    a time and streams the queries. Each cell's queries are salted into ``num_salts`` groups, and
    its candidates are replicated to every group. Ties are broken by the lowest ``_key``.
    """
    query_output, candidate_output = (
        df.drop("_cell", "_point", "_key") for df in (query_df, candidate_df)
    )
    query_columns = query_output.columns
    candidate_columns = candidate_output.columns

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)

    def compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(sum(diff * diff for diff in np.moveaxis(left - right, -1, 0)))

    def find_matches(
        queries: np.ndarray, radii: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple]:
        # A matrix product lower-bounds the squared distances; only close pairs are computed exactly.
        centre = np.median(points, axis=0)
        sq_norms = ((points - centre) ** 2).sum(axis=1) / RADIUS_TOLERANCE_FACTOR
        coefficients = np.vstack([-2 * (points - centre).T, sq_norms])
        tile_size = math.ceil(TILE_PAIRS / len(points))
        for start in range(0, len(queries), tile_size):
            tile = queries[start : start + tile_size]
            radius = radii[start : start + tile_size]
            lower_bounds = (
                np.column_stack([tile - centre, np.ones(len(tile))]) @ coefficients
            )
            if np.isinf(radius).any() and len(points) > count:
                approx_nearest = points[
                    np.argpartition(lower_bounds, count, axis=1)[:, :count]
                ]
                radius = np.minimum(
                    radius, compute_distances(tile[:, None], approx_nearest).max(axis=1)
                )
            limits = (
                radius**2 * RADIUS_TOLERANCE_FACTOR
                - ((tile - centre) ** 2).sum(axis=1) / RADIUS_TOLERANCE_FACTOR
            )
            query_idx, point_idx = np.divmod(
                np.flatnonzero(~(lower_bounds > limits[:, None])), len(points)
            )
            distances = compute_distances(tile[query_idx], points[point_idx])
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            top_k = np.lexsort((distances, query_idx))[ranks < count]
            yield start + query_idx[top_k], point_idx[top_k], distances[top_k]

    def match_batch(
        queries: pa.RecordBatch, cell_candidates: pa.RecordBatch
    ) -> pa.RecordBatch:
        radii = queries["_radius"].to_numpy()
        matches = find_matches(
            to_matrix(queries["_query"]), radii, to_matrix(cell_candidates["_point"])
        )
        query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
        return pa.record_batch(
            {name: queries[name].take(query_idx) for name in query_columns}
            | {
                name: cell_candidates[name].take(point_idx)
                for name in candidate_columns
            }
            | {"distance": distances}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidate_buffer, current_group = [], None
        for batch in filter(len, batches):
            groups = batch["_group"].to_numpy()
            is_query = batch["_is_query"].to_numpy()
            boundaries = np.flatnonzero(np.diff(groups) | np.diff(is_query)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                if groups[start] != current_group:
                    candidate_buffer = []
                    current_group = groups[start]
                if not is_query[start]:
                    candidate_buffer.append(batch[start:stop])
                elif candidate_buffer:
                    yield match_batch(
                        batch[start:stop], pa.concat_batches(candidate_buffer)
                    )

    query_salt = pmod(xxhash64(*query_columns), lit(num_salts))
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    salted_queries = query_df.withColumns({"_is_query": lit(1), "_lane": query_salt})
    salted_candidates = candidate_df.withColumns(
        {"_is_query": lit(0), "_lane": all_salts}
    )
    return (
        salted_candidates.unionByName(salted_queries, allowMissingColumns=True)
        .withColumn("_group", col("_cell") * num_salts + col("_lane"))
        .drop("_cell", "_lane")
        .repartition(num_partitions, "_group")
        .sortWithinPartitions("_group", "_is_query", "_key")
        .mapInArrow(
            process_partition,
            query_output.crossJoin(candidate_output)
            .withColumn("distance", lit(0.0))
            .schema,
        )
    )


def find_nearest_neighbours(
    queries: DataFrame,
    query_key: str,
    candidates: DataFrame,
    candidate_key: str,
    columns: Sequence[str],
    count: int,
) -> DataFrame:
    """Find each query's ``count`` nearest candidates, or all of them if there are fewer.

    Returns the query key, a 1-based ``match_no``, ``distance`` and the candidate's columns other
    than ``columns``. Ties are broken by the lowest candidate key. Keys must be unique, and the
    values in ``columns`` must be finite.
    """
    passthrough_cols = [name for name in candidates.columns if name not in columns]
    # Among candidates with identical coordinates, only the first `count` can ever be returned.
    duplicate_rank = row_number().over(
        Window.partitionBy(*columns).orderBy(candidate_key)
    )
    points = materialize(
        candidates.withColumn("_copy", duplicate_rank)
        .filter(col("_copy") <= count)
        .select(*passthrough_cols, array(*columns).alias("_point"))
    )
    sample_table = hash_sample(points.select("_point"), SAMPLE_ROWS, seed=0).toArrow()
    sample = (
        sample_table["_point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(columns))
    )
    spark = queries.sparkSession
    point_count = points.count()
    min_leaf_size = math.ceil(CELL_ROWS / 2 * len(sample) / max(point_count, 1))
    tree = _KDTree(spark, sample, max(count, min_leaf_size))
    indexed_candidates = materialize(tree.attach(points, "_point")).withColumn(
        "_key", col(candidate_key)
    )

    def search_cells(query_df: DataFrame) -> DataFrame:
        row_count = point_count + query_df.count()
        num_partitions = max(
            get_parallelism(spark), estimate_partition_count(spark, row_count)
        )
        return _find_nearest_in_cells(
            query_df,
            indexed_candidates,
            count,
            num_partitions,
            math.ceil(num_partitions / len(tree)),
        )

    query_points = queries.select(query_key, array(*columns).alias("_query"))
    indexed_queries = materialize(tree.attach(query_points, "_query")).withColumn(
        "_radius", lit(math.inf)
    )
    search_radii = materialize(
        search_cells(indexed_queries)
        .groupBy(query_key)
        .agg(first("_query").alias("_query"), F.max("distance").alias("_radius"))
    )
    match_no = row_number().over(
        Window.partitionBy(query_key).orderBy("distance", candidate_key)
    )
    return (
        search_cells(tree.attach(search_radii, "_query", "_radius"))
        .withColumn("match_no", match_no)
        .filter(col("match_no") <= count)
        .select(query_key, "match_no", "distance", *passthrough_cols)
    )
