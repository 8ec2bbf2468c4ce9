"""Tests that sketch and bootstrap estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    nullifzero,
    pmod,
    when,
    xxhash64,
)

from shelfcast.operators import estimates as sketches
from shelfcast.operators.metrics import compute_bootstrap_intervals, evaluate
from shelfcast.plans import estimates, features_sql, inputs, monitoring
from tests.support import create_df, to_sorted_rows, run_sql


def assert_rank_within(estimate, values, quantile, relative_error):
    values = sorted(values)
    min_rank = max(math.floor((quantile - relative_error) * len(values)), 1)
    max_rank = min(
        math.ceil((quantile + relative_error) * len(values)) + 1, len(values)
    )
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.fixture(scope="module")
def many_items(spark):
    """Return two weeks of skewed sales whose item cardinality exceeds the sketch capacity."""
    rank = floor(F.pow(300_000, pmod(xxhash64("id"), lit(10**6)) / 10**6))
    return spark.range(400_000, numPartitions=6).select(
        when(rank > 1, rank.cast("string")).otherwise("").alias("item_description"),
        lit("Bread").alias("category_name"),
        nullifzero(col("id") % 7).alias("org_unit_number"),
        date_from_unix_date((col("id") % 2 * 7 + 4).cast("int")).alias("week_date"),
    )


def test_category_thresholds(spark, rough_tables):
    launches_pdf = run_sql(rough_tables, features_sql.ITEM_SUCCESS_LABELS).to_pandas()
    averages_by_category = dict(
        iter(launches_pdf.groupby("category_name").average_sales)
    )
    rows = estimates.approx_category_thresholds(spark, rough_tables).collect()
    assert len(rows) == len(averages_by_category)
    for category, launch_count, threshold, success_count in rows:
        assert_rank_within(threshold, averages_by_category[category], 0.9, 0.01)
        assert launch_count == len(averages_by_category[category])
        assert success_count == (averages_by_category[category] >= threshold).sum()


def test_input_ranges_exclude_zeros(spark, tables):
    history_pdf = inputs.load_history(spark, tables).toPandas()
    rows = estimates.approx_input_ranges(spark, tables).collect()
    assert len(rows) == 8
    for column_name, count, *percentiles in rows:
        values = history_pdf[column_name][history_pdf[column_name] != 0]
        assert count == len(values)
        for estimate, quantile in zip(percentiles, (0.01, 0.5, 0.99)):
            assert_rank_within(estimate, values, quantile, 0.001)
    zero_ranges_df = sketches.estimate_percentile_ranges(
        create_df(spark, "x double", [(0.0,), (-0.0,)]), ["x"], 0.001
    )
    assert to_sorted_rows(zero_ranges_df) == [("x", 0, None, None, None)]


def test_assortment_estimates_are_within_tolerance_and_ignore_duplicates(many_items):
    sales_pdf = many_items.toPandas()
    rows = to_sorted_rows(sketches.estimate_weekly_assortment(many_items))
    assert len(rows) == 2
    for _, week_start, record_count, *approx_counts in rows:
        week_pdf = sales_pdf[sales_pdf.week_date == week_start]
        cumulative_item_count = sales_pdf[
            sales_pdf.week_date <= week_start
        ].item_description.nunique()
        exact_counts = [
            week_pdf.item_description.nunique(),
            len(week_pdf.dropna().drop_duplicates()),
            cumulative_item_count,
        ]
        assert record_count == len(week_pdf)
        assert min(exact_counts) > 2 * 2**sketches.DISTINCT_SKETCH_BITS
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
    with_duplicates_df = sketches.estimate_weekly_assortment(
        many_items.union(many_items).repartition(3)
    )
    assert [row[3:] for row in to_sorted_rows(with_duplicates_df)] == [
        row[3:] for row in rows
    ]


def test_finds_all_frequent_items(many_items):
    counts = many_items.toPandas().value_counts(["week_date", "item_description"])
    frequent_items = {
        row[:2]: row
        for row in sketches.find_frequent_items(many_items, 0.002).collect()
    }
    assert (
        set(counts[counts >= 400].index)
        <= set(frequent_items)
        <= set(counts[counts >= 200].index)
    )
    for key, row in frequent_items.items():
        assert row.week_records == 200_000
        assert abs(row.record_count - counts[key]) <= 200


def test_bootstrap_intervals_match_row_level_resampling(spark, tables):
    results = (
        monitoring.evaluate_saved_models(spark, tables)
        .where("model_name = 'live'")
        .first()
    )
    counts = [results.tp, results.fp, results.tn, results.fn]
    labels = np.repeat([1, 0, 0, 1], counts)
    is_correct = np.repeat([1, 0, 1, 0], counts)
    sample_indices = np.random.default_rng(1).integers(
        len(labels), size=(1000, len(labels))
    )
    recall = [
        is_correct[sample_indices].mean(axis=1, where=labels[sample_indices] == label)
        for label in (0, 1)
    ]
    resampled = {
        "accuracy": is_correct[sample_indices].mean(axis=1),
        "roc_auc": np.mean(recall, axis=0),
    }

    intervals_df = monitoring.bootstrap_metric_intervals(spark, tables)

    assert intervals_df.count() == 4
    for _, metric, estimate, *bounds in intervals_df.where(
        "model_name = 'live'"
    ).collect():
        values = resampled[metric]
        assert estimate == results[metric]
        assert bounds == pytest.approx(
            np.percentile(values, [2.5, 97.5]), abs=values.std() / 2
        )


def test_undefined_metric_has_null_interval(spark):
    predictions_df = create_df(
        spark, "model_name string, sales_success int, prediction int", [("m", 0, 0)] * 5
    )
    assert to_sorted_rows(
        compute_bootstrap_intervals(evaluate(predictions_df, "model_name"), 100, seed=0)
    ) == [
        ("m", "accuracy", 1.0, 1.0, 1.0),
        ("m", "roc_auc", None, None, None),
    ]
