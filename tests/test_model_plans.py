"""Tests for model training plans, covering holdout performance and consistency across plans."""

import json
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfcast.columns import week_columns
from shelfcast.learning.boosting import predict_boosted
from shelfcast.operators.metrics import evaluate
from shelfcast.plans import inputs, scoring, studies, training
from shelfcast.sources.schemas import LAUNCH_HISTORY
from tests.support import append_input_file, to_sorted_rows

QUANTITY_COLUMNS = list(week_columns(4, ["quantity_sold"]))


def get_confusion_counts(row):
    return row.tp, row.fp, row.tn, row.fn


@pytest.fixture(scope="module")
def standard_result(spark, tables):
    """Return test-split metrics for the forest trained with default settings."""
    return evaluate(
        training.fit_weighted_forest(spark, tables).where("split = 'test'")
    ).first()


@pytest.fixture(scope="module")
def trials(spark, tables):
    return training.search_forest_parameters(spark, tables).orderBy("trial").collect()


def test_default_forest_meets_minimum_roc_auc(standard_result):
    assert standard_result.roc_auc >= 0.75


def test_search_runs_ten_distinct_trials_and_selects_most_accurate(trials):
    assert (
        len({(row.num_trees, row.max_features, row.max_depth) for row in trials}) == 10
    )
    assert all(len(row.fold_accuracy) == 5 for row in trials)
    assert all(row.mean_accuracy == fmean(row.fold_accuracy) for row in trials)
    best_trial = max(trials, key=lambda row: row.mean_accuracy)
    assert [row for row in trials if row.is_best] == [best_trial]
    assert best_trial.mean_accuracy >= 0.8


def test_training_from_csv_selects_same_hyperparameters_as_search(
    spark, tables, trials
):
    test_row, train_row = (
        training.train_and_evaluate(spark, tables).orderBy("split").collect()
    )
    best_trial = next(row for row in trials if row.is_best)
    assert (
        test_row[-3:]
        == train_row[-3:]
        == (best_trial.num_trees, best_trial.max_features, best_trial.max_depth)
    )
    assert (train_row.row_count, test_row.row_count) == (2250, 750)
    assert test_row.roc_auc >= 0.75 and test_row.accuracy >= 0.7


def test_out_of_fold_predictions_cover_exactly_the_training_rows(spark, tables):
    predictions_df = studies.cross_validated_predictions(spark, tables)
    assert predictions_df.where("isnull(fold) != isnull(prediction)").isEmpty()
    metrics = evaluate(predictions_df).first()
    assert metrics.row_count == 2250 and metrics.roc_auc >= 0.75


def test_quantity_sold_dominates_feature_importance(spark, tables):
    rows = (
        studies.forest_input_importance(spark, tables)
        .orderBy("importance_rank")
        .collect()
    )
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.input_no))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert all((row.split_count > 0) == (row.importance > 0) for row in rows)
    assert (
        sum(row.importance for row in rows if row.column_name in QUANTITY_COLUMNS) > 0.6
    )


def test_success_is_predictable_from_first_week(spark, tables, standard_result):
    rows = (
        studies.compare_predictor_weeks(spark, tables)
        .orderBy("predictor_weeks")
        .collect()
    )
    assert [row.predictor_weeks for row in rows if row.roc_auc >= 0.7] == [1, 2, 3, 4]
    assert get_confusion_counts(rows[3]) == get_confusion_counts(standard_result)


def test_higher_class_weight_increases_true_positives(spark, tables, standard_result):
    metrics_by_weight = {
        row.success_weight: row
        for row in studies.class_weight_sweep(spark, tables).collect()
    }
    assert metrics_by_weight[16].tp > metrics_by_weight[1].tp
    assert get_confusion_counts(metrics_by_weight[8.3]) == get_confusion_counts(
        standard_result
    )


def test_backtest_on_new_launches_meets_minimum_roc_auc(spark, tables):
    assert (
        evaluate(studies.backtest_on_new_launches(spark, tables)).first().roc_auc
        >= 0.75
    )


def test_scoring_loads_the_published_model(spark, tables, tmp_path, standard_result):
    results_df = training.retrain_and_publish_model(
        spark, tables, output_dir=str(tmp_path)
    )
    live, retrained = results_df.orderBy("model_name").collect()
    assert get_confusion_counts(retrained) == get_confusion_counts(standard_result)
    assert retrained.published == (retrained.roc_auc > live.roc_auc) != live.published
    predictions_df = scoring.predict_saved_model(
        spark, tables, model_path=f"{tmp_path}/model"
    )
    holdout_df = training.stratified_folds(spark, tables).where("fold IS NULL")
    served_metrics = evaluate(predictions_df.join(holdout_df, "launch_id")).first()
    assert get_confusion_counts(served_metrics) == get_confusion_counts(
        retrained if retrained.published else live
    )


def test_boosted_challenger_is_saved_with_metrics(spark, tables, tmp_path):
    predictions_df = studies.boosted_trees_challenger(
        spark, tables, output_dir=str(tmp_path)
    )
    roc_auc = evaluate(predictions_df.where("split = 'test'")).first().roc_auc
    assert (
        json.loads((tmp_path / "boosted_metrics.json").read_text())["roc_auc"]
        == roc_auc
        >= 0.75
    )
    model = PipelineModel.load(f"{tmp_path}/boosted_model")
    rescored_df = predict_boosted(inputs.load_history(spark, tables), model).select(
        "launch_id", "score"
    )
    assert to_sorted_rows(rescored_df) == to_sorted_rows(
        predictions_df.select("launch_id", "score")
    )


def test_launch_shapes_converge_to_compact_clusters(spark, tables, tmp_path):
    clusters_df = studies.cluster_launch_shapes(spark, tables, output_dir=str(tmp_path))
    history_pdf = inputs.load_history(spark, tables).drop("sales_success").toPandas()
    joined_pdf = clusters_df.toPandas().merge(history_pdf, on="launch_id")
    assert len(joined_pdf) == (history_pdf[QUANTITY_COLUMNS] > 0).all(axis=1).sum()
    shapes = joined_pdf[QUANTITY_COLUMNS].div(
        joined_pdf[QUANTITY_COLUMNS].sum(axis=1), axis=0
    )
    centroids = shapes.groupby(joined_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.allclose(
        joined_pdf.distance,
        distances[joined_pdf.index, joined_pdf.cluster_no - 1],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) + 1 == joined_pdf.cluster_no) >= 0.99
    assert (joined_pdf.distance**2).sum() <= 0.65 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    summary_pdf = (
        spark.read.parquet(f"{tmp_path}/launch_shapes").orderBy("cluster_no").toPandas()
    )
    assert np.allclose(
        summary_pdf.success_rate, joined_pdf.groupby("cluster_no").sales_success.mean()
    )
    assert to_sorted_rows(clusters_df) == to_sorted_rows(
        studies.cluster_launch_shapes(spark, tables)
    )


def test_each_distinct_shape_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    weekly_units = [(1, 1, 1, 1), (5, 5, 5, 5), (1, 2, 2, 3), (1, 0, 1, 1)]
    launches = [
        {
            "launch_id": launch_id,
            "sales_success": 0,
            **dict(zip(QUANTITY_COLUMNS, units)),
        }
        for launch_id, units in enumerate(weekly_units)
    ]
    append_input_file(tmp_path, LAUNCH_HISTORY, launches)
    clusters_df = studies.cluster_launch_shapes(spark, str(tmp_path))
    assert to_sorted_rows(clusters_df) == [
        (0, 0, 2, 0.0),
        (1, 0, 2, 0.0),
        (2, 0, 1, 0.0),
    ]
