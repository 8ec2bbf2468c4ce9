"""Tests for stratified train/test splits and cross-validation folds."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, ntile, xxhash64

from shelfcast.operators import sampling
from shelfcast.plans import training
from shelfcast.settings import SplitSettings
from tests.support import to_sorted_rows


def labelled(spark, failures, successes):
    label = (col("id") >= failures).cast("int").alias("sales_success")
    return spark.range(failures + successes).select("id", label)


def assign_splits_and_folds(df, seed=0):
    split_df = sampling.stratified_split(df, "id", SplitSettings(seed=seed))
    return to_sorted_rows(sampling.with_folds(split_df, "id", 5, seed))


@pytest.mark.parametrize(
    ("counts", "test_share", "sizes"),
    [
        ({0: 58, 1: 7}, 0.25, {0: [43, 15], 1: [5, 2]}),
        ({0: 2, 1: 2}, 0.25, {0: [2, 0], 1: [1, 1]}),
        ({0: 90, 1: 10}, 0.07, {0: [84, 6], 1: [9, 1]}),
        ({1: 5}, 0.25, {1: [3, 2]}),
    ],
)
def test_split_sizes(counts, test_share, sizes):
    assert sampling.compute_split_sizes(counts, test_share) == sizes


def test_folds_are_balanced_per_label_and_overall():
    for failures in range(12):
        for successes in range(12):
            failure_sizes, success_sizes = sampling.compute_fold_sizes(
                {0: failures, 1: successes}, 5
            ).values()
            assert (sum(failure_sizes), sum(success_sizes)) == (failures, successes)
            for sizes in (
                failure_sizes,
                success_sizes,
                [a + b for a, b in zip(failure_sizes, success_sizes)],
            ):
                assert max(sizes) - min(sizes) <= 1


def test_splits_and_folds_have_exact_sizes(spark):
    sizes = Counter(row[1:] for row in assign_splits_and_folds(labelled(spark, 58, 7)))
    assert (sizes[0, "test", None], sizes[1, "test", None]) == (15, 2)
    assert [sizes[0, "train", fold] for fold in range(5)] == [9, 9, 9, 8, 8]
    assert [sizes[1, "train", fold] for fold in range(5)] == [1, 1, 1, 1, 1]


@pytest.mark.parametrize(
    ("failures", "successes", "held_out"), [(0, 0, 0), (2, 2, 1), (0, 3, 1)]
)
def test_fold_assignment_handles_empty_and_tiny_tables(
    spark, failures, successes, held_out
):
    folds = [
        fold
        for *_, fold in assign_splits_and_folds(labelled(spark, failures, successes))
    ]
    assert folds.count(None) == held_out
    assert len(set(folds) - {None}) == failures + successes - held_out


def test_assignment_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = labelled(spark, 3600, 400)
    baseline = assign_splits_and_folds(df)
    assert baseline != assign_splits_and_folds(df, seed=1)
    assert baseline == assign_splits_and_folds(
        df.repartition(5).sortWithinPartitions(desc("id"))
    )
    held_out_per_quartile = Counter(
        row_id // 1000 for row_id, _, split, _ in baseline if split == "test"
    )
    assert all(200 < count < 300 for count in held_out_per_quartile.values())


def test_split_matches_window_ordered_by_hash(spark):
    df = labelled(spark, 90_000, 10_000).withColumn("id", col("id").cast("string"))
    hash_window = Window.partitionBy("sales_success").orderBy(
        xxhash64(lit("split:0"), "id")
    )
    last_quartile_df = df.withColumn("quarter", ntile(4).over(hash_window)).filter(
        "quarter = 4"
    )
    held_out_df = sampling.stratified_split(df, "id", SplitSettings()).filter(
        "split = 'test'"
    )
    assert to_sorted_rows(held_out_df.select("id")) == to_sorted_rows(
        last_quartile_df.select("id")
    )


def test_rejects_duplicate_key_across_split_boundary(spark):
    with pytest.raises(ValueError, match="does not identify"):
        assign_splits_and_folds(labelled(spark, 8, 8).withColumn("id", lit(1)))


def test_rejects_single_row_class_and_non_binary_label(spark):
    with pytest.raises(ValueError, match="only one row"):
        assign_splits_and_folds(labelled(spark, 9, 1))
    with pytest.raises(ValueError, match="0 or 1"):
        assign_splits_and_folds(spark.range(9).withColumn("sales_success", col("id")))


def test_csv_split_preserves_columns_and_matches_folds(spark, tables, tmp_path):
    split_rows = to_sorted_rows(
        training.split_train_test(spark, tables, output_dir=str(tmp_path))
    )
    fold_rows = to_sorted_rows(training.stratified_folds(spark, tables))
    assert split_rows == [
        (key, label, "test" if fold is None else "train")
        for key, label, fold in fold_rows
    ]
    history_df = spark.read.parquet(f"{tables}/launch_history.parquet")
    for split_name in ("train", "test"):
        header = next((tmp_path / split_name).glob("*.csv")).read_text().splitlines()[0]
        assert header.split(",") == history_df.columns
