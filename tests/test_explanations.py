"""Tests that Shapley values and nearest neighbours match brute-force results."""

import math
from itertools import combinations

import numpy as np

from shelfcast.learning.explanations import compute_shapley_values
from shelfcast.operators import neighbours
from shelfcast.session import fallback_options
from tests.forests import make_random_forest, compute_reference_score
from tests.support import assert_rows, create_df

INPUT_COLUMNS = ("a", "b", "c", "d")


def create_points_df(spark, id_col, points):
    schema = f"{id_col} bigint, " + ", ".join(
        f"{name} double" for name in INPUT_COLUMNS
    )
    return create_df(
        spark, schema, [(i, *point) for i, point in enumerate(points.tolist())]
    )


def test_shapley_values_equal_mean_marginal_contributions(spark):
    rng = np.random.default_rng(0)
    forest = make_random_forest(3, 4, INPUT_COLUMNS)
    items = rng.random((5, 4)).round(1)
    background = rng.random((30, 4)).round(1)

    def coalition_value(item, coalition):
        samples = np.where(np.isin(range(4), coalition), item, background)
        return np.mean([compute_reference_score(forest, row) for row in samples])

    def shapley_value(item, feature):
        other_features = [other for other in range(4) if other != feature]
        return sum(
            (
                coalition_value(item, (*coalition, feature))
                - coalition_value(item, coalition)
            )
            / (4 * math.comb(3, size))
            for size in range(4)
            for coalition in combinations(other_features, size)
        )

    background_df = create_points_df(spark, "id", background)
    actual_df = compute_shapley_values(
        create_points_df(spark, "id", items), "id", background_df, forest
    )
    base_value = coalition_value(items[0], ())
    expected = [
        (
            i,
            feature + 1,
            item[feature],
            compute_reference_score(forest, item),
            base_value,
            shapley_value(item, feature),
        )
        for i, item in enumerate(items)
        for feature in range(4)
    ]
    assert_rows(actual_df, expected)


def test_neighbours_are_exact_with_ties_outliers_and_duplicate_points(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 600)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    rng = np.random.default_rng(1)
    points = np.vstack([rng.standard_cauchy((2000, 4)).round(), np.zeros((1000, 4))])
    queries = np.vstack(
        [rng.standard_cauchy((150, 4)).round(), np.zeros((2, 4)), [[1e9] * 4]]
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = [
        (query_id, rank + 1, row[point_id], point_id)
        for query_id, row in enumerate(distances)
        for rank, point_id in enumerate(np.argsort(row, kind="stable")[:3].tolist())
    ]
    search_args = (
        create_points_df(spark, "query", queries),
        "query",
        create_points_df(spark, "point", points),
        "point",
    )
    assert_rows(
        neighbours.find_nearest_neighbours(*search_args, INPUT_COLUMNS, 3), expected
    )


def test_neighbour_query_plan_does_not_grow_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 4)
    rng = np.random.default_rng(2)
    queries_df = create_points_df(spark, "query", rng.random((3, 4)))

    def get_plan_length(num_points):
        points_df = create_points_df(spark, "point", rng.random((num_points, 4)))
        neighbours_df = neighbours.find_nearest_neighbours(
            queries_df, "query", points_df, "point", INPUT_COLUMNS, 2
        )
        return len(neighbours_df._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_length(2000) < 1.5 * get_plan_length(10)


def test_neighbours_are_exact_with_small_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 400)
    monkeypatch.setattr(neighbours, "TILE_PAIRS", 700)
    monkeypatch.setattr(neighbours, "WALK_PATHS", 3)
    rng = np.random.default_rng(3)
    points = rng.random((1000, 4))
    queries = rng.random((40, 4))
    # This far from the cell centre, a matrix product lacks the precision to distinguish the points.
    points[:60] += 1e9
    queries[:10] += 1e9
    expected = [
        (query_id, rank + 1, row[point_id], point_id)
        for query_id, row in enumerate(
            np.linalg.norm(queries[:, None] - points, axis=2)
        )
        for rank, point_id in enumerate(np.argsort(row)[:2].tolist())
    ]
    search_args = (
        create_points_df(spark, "query", queries),
        "query",
        create_points_df(spark, "point", points),
        "point",
    )
    with fallback_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        assert_rows(
            neighbours.find_nearest_neighbours(*search_args, INPUT_COLUMNS, 2), expected
        )
