"""Model analysis plans: feature importance, parameter sweeps, backtests and alternative models."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.columns import (
    ITEM,
    LABEL,
    LAUNCH_ID,
    MODEL_INPUTS,
    input_columns,
    week_columns,
)
from shelfcast.jobs.training import prepare_training_data
from shelfcast.learning import clustering
from shelfcast.learning.boosting import fit_boosted_trees, predict_boosted
from shelfcast.learning.datasets import fit_in_parallel, repartition_deterministically
from shelfcast.learning.forest import Forest
from shelfcast.learning.search import out_of_fold_predictions
from shelfcast.learning.training import fit_forest, fit_trees
from shelfcast.operators import metrics
from shelfcast.operators.features import launch_features
from shelfcast.operators.sampling import is_training_row, with_folds
from shelfcast.operators.scoring import predict
from shelfcast.plans import inputs
from shelfcast.settings import (
    BoostingSettings,
    FeatureSettings,
    ForestSettings,
    SearchSettings,
    SplitSettings,
)
from shelfcast.sources import files
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import create_small_dataframe, write_snapshot

_IMPORTANCE_SCHEMA = "column_name string, input_no int, split_count int, importance double, importance_rank int"


def _evaluate_on_test_set(
    rows: DataFrame, forests: Mapping[int, Forest], by: str
) -> DataFrame:
    test_df = rows.filter(~is_training_row())
    return metrics.evaluate(metrics.predict_with_forests(test_df, forests, by), by)


def cross_validated_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return out-of-fold predictions for the training set, for error analysis."""
    history_df = inputs.load_split_history(spark, data_dir, split)
    history_df = with_folds(history_df, LAUNCH_ID, search.folds, search.seed)
    predictions_df = out_of_fold_predictions(
        history_df, prepare_training_data(history_df, LAUNCH_ID), search.folds, forest
    )
    return predictions_df.select(LAUNCH_ID, LABEL, "fold", "score", "prediction")


def forest_input_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest and return its feature importances."""
    train_df = prepare_training_data(
        inputs.load_split_history(spark, data_dir, split), LAUNCH_ID
    )
    return create_small_dataframe(
        spark, fit_trees(train_df, forest).input_importance(), _IMPORTANCE_SCHEMA
    )


def compare_predictor_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Sequence[int] = (1, 2, 3, 4),
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate forests trained on the first N weeks to measure how early success is predictable."""
    history_df = inputs.load_split_history(spark, data_dir, split)
    train_df = prepare_training_data(history_df, LAUNCH_ID)
    forests = fit_in_parallel(
        spark,
        lambda num_weeks: fit_forest(train_df, forest, input_columns(num_weeks)),
        weeks,
    )
    return _evaluate_on_test_set(
        history_df, dict(zip(weeks, forests)), "predictor_weeks"
    )


def class_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (1.0, 4.0, 8.3, 16.0),
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Measure how the positive class weight trades off false negatives against false positives."""
    history_df = inputs.load_split_history(spark, data_dir, split)
    train_df = prepare_training_data(history_df, LAUNCH_ID)
    forests = fit_in_parallel(
        spark,
        lambda weight: fit_forest(train_df, replace(forest, success_weight=weight)),
        weights,
    )
    metrics_df = _evaluate_on_test_set(
        history_df, dict(enumerate(forests, start=1)), "trial"
    )
    weight_col = lit([float(weight) for weight in weights])[col("trial") - 1]
    return metrics_df.select(
        "trial", weight_col.alias("success_weight"), *metrics_df.columns[1:]
    )


def backtest_on_new_launches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on past seasons and return predictions and actual labels for this season's launches."""
    history_df = inputs.load_history(spark, data_dir).select(
        LAUNCH_ID, LABEL, *MODEL_INPUTS
    )
    model = fit_forest(repartition_deterministically(history_df, LAUNCH_ID), forest)
    movement_df = inputs.movement(spark, data_dir)
    adjustments_df = inputs.adjustments(spark, data_dir)
    predictions_df = predict(
        launch_features(movement_df, adjustments_df, settings), model
    )
    return predictions_df.select(ITEM, LABEL, "score", "prediction")


def boosted_trees_challenger(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    boosting: BoostingSettings = BoostingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save gradient-boosted trees as a challenger to the forest, and score every launch."""
    folder = resolve_output_folder(spark, output_dir)
    history_df = inputs.load_split_history(spark, data_dir, split)
    model = fit_boosted_trees(prepare_training_data(history_df, LAUNCH_ID), boosting)
    model.write().overwrite().save(f"{folder}/boosted_model")
    predictions_df = predict_boosted(history_df, model)
    test_metrics = metrics.evaluate(predictions_df.filter(~is_training_row())).first()
    files.write_json(
        spark, f"{folder}/boosted_metrics.json", metrics.extract_metrics(test_metrics)
    )
    return predictions_df.select(LAUNCH_ID, LABEL, "split", "score", "prediction")


def cluster_launch_shapes(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster launches by sales profile over their first four weeks and write a cluster summary."""
    sales_cols = week_columns(4, ["quantity_sold"])
    profiles_df = clustering.compute_sales_profiles(
        inputs.load_history(spark, data_dir), LAUNCH_ID, sales_cols
    )
    clustered_df = clustering.assign_clusters(
        profiles_df, LAUNCH_ID, sales_cols, clusters, seed
    )
    summary_df = clustering.summarize_clusters(clustered_df, sales_cols)
    summary_df = write_snapshot(
        summary_df, f"{resolve_output_folder(spark, output_dir)}/launch_shapes"
    )
    return clustering.with_centroid_distance(clustered_df, summary_df, sales_cols).drop(
        *sales_cols
    )
