"""Tests for sorted-projection embedding deduplication against a brute-force all-pairs reference."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import plans, plans_sql
from shelfcast.llm.embedding_dedup import ProjectionSettings, find_embedding_components
from shelfcast.llm.vectors import dequantize_vectors, quantize_vectors, to_unit_vectors
from shelfcast.session import create_isolated_session
from tests.llm.support import CONFLICTING_COLUMN_NAMES, reference_connected_components
from tests.support import assert_same_rows, create_df, to_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_test_vectors():
    """Generate unrelated vectors, pairs on both sides of the threshold, a loose cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    near_duplicates = base_vectors[:120] + rng.normal(scale=0.2, size=(120, 32))
    cluster = base_vectors[200] + rng.normal(scale=0.12, size=(160, 32))
    return np.vstack(
        [base_vectors, near_duplicates, cluster, *[base_vectors[[0, 201]]] * 100]
    )


def test_edge_counts_and_components_match_brute_force(spark):
    vectors = make_test_vectors()
    ids = list(range(len(vectors), 0, -1))
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(ids, lambda i, j: adjacency[i, j])
    df = create_df(
        spark, SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    ).repartition(4)

    # The cluster is much larger than the window and spans several blocks.
    result_df = find_embedding_components(
        df, ProjectionSettings(window=12, block_rows=32)
    )

    assert 20 < sum(size == 2 for size in Counter(components).values()) < 110
    assert to_sorted_rows(result_df) == sorted(
        zip(ids, adjacency.sum(axis=1) - 1, components)
    )


@pytest.mark.parametrize(
    ("clusters", "size", "block_rows"), [(1, 1500, 256), (60, 25, 32)]
)
def test_finds_edges_in_clusters_larger_than_window(spark, clusters, size, block_rows):
    rng = np.random.default_rng(4)
    centres = rng.choice([-1.0, 1.0], (clusters, 64)).repeat(size, axis=0)
    vectors = centres + rng.normal(scale=0.19, size=centres.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = list(range(len(vectors)))
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    components = reference_connected_components(ids, lambda i, j: adjacency[i, j])
    df = create_df(
        spark,
        SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )

    result_df = find_embedding_components(
        df, ProjectionSettings(window=2, block_rows=block_rows)
    )

    assert clusters < len(set(components)) < len(ids)
    assert to_sorted_rows(result_df) == sorted(
        zip(ids, adjacency.sum(axis=1) - 1, components)
    )


def test_quantization_error_is_within_reported_bound():
    heavy_tailed = np.random.default_rng(2).standard_cauchy((500, 48))
    unit_vectors = to_unit_vectors(pa.array(heavy_tailed.tolist()))
    codes, error_bounds = quantize_vectors(unit_vectors)
    errors = np.linalg.norm(
        unit_vectors - dequantize_vectors(pa.array(map(bytes, codes))), axis=1
    )
    assert (
        errors < error_bounds.astype(np.float32)
    ).all() and error_bounds.max() < 0.03


def test_resolves_pairs_within_quantization_error_across_partitions_and_batches(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for vec_id in range(0, 600, 2):
        base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        cosine = [0.98 - 1e-9, 0.98 + 1e-9, 0.999][vec_id // 2 % 3]
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(vec_id, base.tolist(), 0), (vec_id + 1, rotated.tolist(), 0)]
        num_edges = int(cosine > 0.98)
        expected += [
            (vec_id, num_edges, vec_id),
            (vec_id + 1, num_edges, vec_id + 1 - num_edges),
        ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    df = create_df(create_isolated_session(spark, spark_conf), SCHEMA, rows)
    assert (
        to_sorted_rows(find_embedding_components(df, ProjectionSettings(window=10)))
        == expected
    )


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_connected(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 0)]
    rows += [(21, [1e200, 2e200], 0), (20, [1.0, 2.0], 0), (20, [1.0, 2.0], 0)]
    rows += [(None, [1.0, 2.01], 0), (None, [5.0, -1.0], 0)]
    df = create_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(1))
    )
    assert to_sorted_rows(find_embedding_components(df)) == [
        *[(vec_id, 0, vec_id) for vec_id in range(15)],
        *[(vec_id, 3, 20) for vec_id in (20, 20, 21)],
        (None, 0, None),
        (None, 3, 20),
    ]


def test_empty_input_returns_no_components(spark):
    assert to_sorted_rows(find_embedding_components(create_df(spark, SCHEMA, []))) == []


def test_pass_count_grows_with_input_size_and_zero_window_raises():
    pass_counts = [ProjectionSettings().passes(10**exponent) for exponent in (2, 5, 10)]
    assert pass_counts[0] < pass_counts[1] < pass_counts[2] < 64
    with pytest.raises(ValueError, match="window"):
        ProjectionSettings(window=0)


def test_plan_matches_reference_sql(spark, tmp_path):
    rows = [
        (vec_id, vector, vec_id % 3 or None)
        for vec_id, vector in enumerate(make_test_vectors().tolist())
    ]
    df = create_df(spark, SCHEMA.replace("double", "float"), rows)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", df.toArrow())
        expected = pa.table(connection.sql(plans_sql.EMBEDDING_DUPLICATES))
    assert_same_rows(plans.embedding_duplicates(spark, str(tmp_path)), expected)
