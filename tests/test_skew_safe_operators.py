"""Tests comparing the generic skew-safe operators with brute-force reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from shelfcast.operators import lookup, percentiles
from shelfcast.operators.components import connected_components
from shelfcast.operators.ordering import with_row_number, with_running_totals
from shelfcast.session import fallback_options
from tests.support import assert_same_rows, create_df, to_sorted_rows


@pytest.fixture(params=["broadcast", "split"])
def either_join(request, monkeypatch):
    """Run a test with broadcast lookups, then again with lookups over the broadcast threshold."""
    if request.param == "split":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 5)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    with fallback_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_without_partition_skew(
    spark, either_join, many_partitions, how
):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    df = spark.range(9000, numPartitions=8).select("id", join_key.alias("key"))
    counts_df = df.filter("key < 400").groupBy("key").count()
    joined_df = lookup.join_lookup(df, counts_df, ["key"], "count", how)
    assert_same_rows(joined_df, df.join(counts_df, "key", how))
    assert get_max_partition_size(joined_df) <= 9000 / 8


@pytest.mark.parametrize("accuracy", [20, percentiles.SKETCH_ACCURACY])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, either_join, monkeypatch, accuracy
):
    monkeypatch.setattr(percentiles, "SKETCH_ACCURACY", accuracy)
    rng = random.Random(3)
    groups = {
        f"size {size}": [rng.gauss(0, 9) for _ in range(size)] for size in range(1, 45)
    }
    groups["large"] = [rng.expovariate(1) for _ in range(30_000)]
    groups["ties"] = [float(rng.choice([0, 0, 0, 1, 7])) for _ in range(5_000)]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, "name string, x double", rows).repartition(7)
    percents = [0, 10, 12.5, 50, 90, 99, 100]

    results = percentiles.exact_percentiles(df, ["name"], "x", percents).collect()

    assert len(results) == len(groups) * len(percents)
    for row in results:
        values, quantile = sorted(groups[row.name]), Fraction(row.percent) / 100
        assert row.value_count == len(values)
        assert row.interpolated == pytest.approx(np.percentile(values, row.percent))
        assert row.ceiling == values[math.ceil(quantile * (len(values) - 1))]
        assert row.nearest_rank == values[max(math.ceil(quantile * len(values)) - 1, 0)]


def test_percentiles_handle_non_finite_values(spark):
    values = [-math.inf, 1.0, 2.0, math.inf, math.nan]
    df = create_df(spark, "name int, x double", [(0, value) for value in values])
    result_df = percentiles.exact_percentiles(df, ["name"], "x", [0, 50, 75])
    assert to_sorted_rows(result_df.select("interpolated")) == [
        (-math.inf,),
        (2.0,),
        (math.inf,),
    ]


def test_row_numbers_are_consecutive_and_hot_key_spans_partitions(
    spark, many_partitions
):
    day = when(col("id") % 2 == 0, 50).otherwise(col("id") % 97).alias("day")
    numbered_df = with_row_number(
        spark.range(8000, numPartitions=16).select(day), ["day"], "position"
    )
    days, positions = zip(*numbered_df.collect())
    assert list(positions) == list(range(1, 8001))
    assert list(days) == sorted(days)
    assert get_max_partition_size(numbered_df) < 8000 / 4


def test_running_totals_accumulate_across_range_partitions(
    spark, either_join, many_partitions
):
    rng = random.Random(5)
    amounts = {"long": [rng.randint(-5, 9) for _ in range(3000)], "short": [4]}
    rows = [
        (name, i, x) for name, values in amounts.items() for i, x in enumerate(values)
    ]
    df = create_df(spark, "name string, at int, x int", rows)
    totals_df = with_running_totals(df, ["name"], "at", ["x"])
    assert to_sorted_rows(totals_df.select("name", "at", "running_x", "total_x")) == [
        (name, i, running_total, sum(values))
        for name, values in amounts.items()
        for i, running_total in enumerate(accumulate(values))
    ]


def test_connected_components_handle_chains_hubs_and_cycles(spark):
    rng = random.Random(9)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1500, spoke) for spoke in range(1000, 1500)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(5000, 5001), (5001, 5000), (5001, 5002), (5002, 5000), (6000, 6000)]
    expected_roots = {node: node for edge in edges for node in edge}
    while any(expected_roots[a] != expected_roots[b] for a, b in edges):
        for a, b in edges:
            expected_roots[a] = expected_roots[b] = min(
                expected_roots[a], expected_roots[b]
            )

    roots_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (7000, None)])
    )

    assert Counter(to_sorted_rows(roots_df)) == Counter(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )
