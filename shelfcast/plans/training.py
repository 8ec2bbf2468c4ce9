"""Plans that split the launch history and train, tune and publish the random forest."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from shelfcast.columns import ITEM, LABEL, LABEL_HEADER, LAUNCH_ID, MODEL_INPUTS
from shelfcast.jobs import training
from shelfcast.jobs.stages import StagePaths, Stages
from shelfcast.learning.datasets import class_weight
from shelfcast.learning.model_store import (
    METRICS_FILE,
    has_model,
    load_forest,
    save_forest,
)
from shelfcast.learning.training import fit_forest
from shelfcast.operators.sampling import with_folds
from shelfcast.operators.scoring import score_requests, to_api_requests, predict
from shelfcast.plans import inputs
from shelfcast.settings import (
    SUCCESS_WEIGHT,
    FeatureSettings,
    ForestSettings,
    SearchSettings,
    SplitSettings,
)
from shelfcast.sources.feature_csv import read_csv_text, unescape_line_breaks
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT
from shelfcast.sources.scratch import materialize, resolve_output_folder
from shelfcast.sources.tables import create_small_dataframe, write_snapshot, table_path

_TRIAL_SCHEMA = (
    "trial int, num_trees int, max_features string, max_depth int,"
    " fold_accuracy array<double>, mean_accuracy double, is_best boolean"
)


def _write_split(
    features: DataFrame,
    key: str | None,
    split: SplitSettings,
    folder: str,
    label: str = LABEL,
) -> DataFrame:
    split_paths = f"{folder}/train", f"{folder}/test"
    if key:
        training.split_feature_table(features, key, split, *split_paths)
    else:
        training.split_keyless_table(features, label, split, *split_paths)
    return training.read_train_test(features.sparkSession, *split_paths)


def _build_stage_paths(data_dir: str, folder: str) -> StagePaths:
    source_paths = table_path(data_dir, MOVEMENT), table_path(data_dir, ADJUSTMENTS)
    return StagePaths.under(folder, *source_paths)


def model_inputs(
    spark: SparkSession, data_dir: str, *, success_weight: float = SUCCESS_WEIGHT
) -> DataFrame:
    """Return each launch's ordered array of eight features, its label and its class weight."""
    return inputs.load_history(spark, data_dir).select(
        LAUNCH_ID,
        array(*MODEL_INPUTS).alias("inputs"),
        col(LABEL).alias("label"),
        class_weight(success_weight).alias("weight"),
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    multi_line: bool = False,
    split: SplitSettings = SplitSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Split a feature table into train and test CSV tables of exact size, stratified by label.

    Returns each row's key, label and split, or all columns plus the split if the table has no key.
    """
    features_df = inputs.load_feature_table(spark, data_dir, features_csv, multi_line)
    key = next(
        (name for name in (LAUNCH_ID, ITEM) if name in features_df.columns), None
    )
    split_df = _write_split(
        materialize(features_df), key, split, resolve_output_folder(spark, output_dir)
    )
    return split_df.select(key, LABEL, "split") if key else split_df


def split_keyless_feature_file(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    label: str = LABEL_HEADER,
    multi_line: bool = False,
    split: SplitSettings = SplitSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Split a feature file without a key column into train and test files with the same headers.

    Reads ``features_csv``, which defaults to ``features.csv`` in the data directory.
    """
    features_df = unescape_line_breaks(
        read_csv_text(spark, features_csv or f"{data_dir}/features.csv", multi_line)
    )
    return _write_split(
        features_df, None, split, resolve_output_folder(spark, output_dir), label
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Assign the training rows to cross-validation folds, stratified by label."""
    history_df = inputs.load_split_history(spark, data_dir, split)
    return with_folds(history_df, LAUNCH_ID, search.folds, search.seed).select(
        LAUNCH_ID, LABEL, "fold"
    )


def fit_weighted_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a class-weighted forest, then score every launch with the saved model."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/model"
    history_df = inputs.load_split_history(spark, data_dir, split)
    save_forest(
        spark,
        fit_forest(training.prepare_training_data(history_df, LAUNCH_ID), forest),
        model_path,
    )
    predictions_df = predict(history_df, load_forest(spark, model_path))
    return predictions_df.select(LAUNCH_ID, LABEL, "split", "score", "prediction")


def search_forest_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run a cross-validated random search, then refit and save the most accurate forest."""
    search_result = training.tune_forest(
        inputs.load_split_history(spark, data_dir, split), LAUNCH_ID, search
    )
    save_forest(
        spark, search_result.forest, f"{resolve_output_folder(spark, output_dir)}/model"
    )
    trials = [
        {
            "trial": trial.number,
            **asdict(trial.settings),
            "fold_accuracy": trial.fold_accuracy,
            "mean_accuracy": trial.mean_accuracy,
            "is_best": trial is search_result.best,
        }
        for trial in search_result.trials
    ]
    return create_small_dataframe(spark, trials, _TRIAL_SCHEMA)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Split the data, tune and refit the forest, and save it with its train and test metrics."""
    folder = resolve_output_folder(spark, output_dir)
    split_df = _write_split(
        inputs.load_history(spark, data_dir), LAUNCH_ID, split, folder
    )
    return training.train_and_measure(
        split_df, LAUNCH_ID, search, f"{folder}/model", f"{folder}/{METRICS_FILE}"
    )


def retrain_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain, compare with the live forest on held-out launches, and publish the better model.

    The model store at ``output_dir/model`` is initialized with the data directory's live forest.
    """
    folder = resolve_output_folder(spark, output_dir)
    store_path = f"{folder}/model"
    if not has_model(spark, store_path):
        save_forest(spark, inputs.forest(spark, data_dir), store_path)
    history_df = inputs.load_split_history(spark, data_dir, split)
    return training.retrain_and_promote(
        history_df, LAUNCH_ID, forest, store_path, f"{folder}/retrained"
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw sales and waste to a saved model. Reruns skip completed stages."""
    paths = _build_stage_paths(data_dir, resolve_output_folder(spark, output_dir))
    return Stages(spark, paths, settings, split, search).run_all()


def train_and_serve_own_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(weeks=6),
    split: SplitSettings = SplitSettings(),
    search: SearchSettings = SearchSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on six weeks by default, then score one request per item using the model's contract."""
    folder = resolve_output_folder(spark, output_dir)
    paths = _build_stage_paths(data_dir, folder)
    Stages(spark, paths, settings, split, search).run_all()
    forest, contract = inputs.load_scoring_model(
        spark, data_dir, folder, paths.model, None
    )
    requests_df = to_api_requests(
        training.read_train_test(spark, paths.train, paths.test), forest.inputs
    )
    responses_df = score_requests(requests_df, forest, contract)
    output_cols = [
        ITEM,
        LABEL,
        "split",
        "status",
        "failed_column",
        "score",
        "prediction",
    ]
    return write_snapshot(responses_df.select(output_cols), f"{folder}/item_answers")
