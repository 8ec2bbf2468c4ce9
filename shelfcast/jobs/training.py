"""Jobs that split the feature table, train on it and publish the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from shelfcast.columns import LABEL, MODEL_INPUTS, request_name
from shelfcast.functions.combine import quoted
from shelfcast.learning.datasets import repartition_deterministically
from shelfcast.learning.model_store import LIVE, load_forest, save_forest
from shelfcast.learning.search import SearchResult, run_random_search
from shelfcast.learning.training import fit_forest
from shelfcast.operators import sampling
from shelfcast.operators.metrics import evaluate, extract_metrics, predict_with_forests
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.profiling import infer_range_contract
from shelfcast.operators.scoring import predict
from shelfcast.settings import ForestSettings, SearchSettings, SplitSettings
from shelfcast.sources import files
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.scratch import materialize

RETRAINED = "retrained"


def split_feature_table(
    features: DataFrame,
    key: str,
    settings: SplitSettings,
    train_path: str,
    test_path: str,
) -> None:
    """Overwrite the train and test CSV tables with a stratified split of the features."""
    split_df = sampling.stratified_split(features, key, settings)
    _write_train_test(
        split_df, train_path, test_path, [quoted(name) for name in features.columns]
    )


def split_keyless_table(
    table: DataFrame,
    label: str,
    settings: SplitSettings,
    train_path: str,
    test_path: str,
) -> None:
    """Like `split_feature_table`, for a table with no key and arbitrary column names.

    A row number ordered by the row's contents serves as a surrogate key. Duplicate rows get
    distinct keys, and the split is independent of both row order and column order.
    """
    if label not in table.columns:
        raise ValueError(f"the feature table lacks the label column {label}")
    row_struct = struct(*map(quoted, sorted(table.columns))).alias("values")
    labelled_df = table.select(
        row_struct, col(quoted(label)).try_cast("double").alias(LABEL)
    )
    numbered_df = with_row_number(labelled_df, [xxhash64("values"), "values"], "row_no")
    split_df = sampling.stratified_split(numbered_df, "row_no", settings)
    columns = [col("values")[name].alias(name) for name in table.columns]
    _write_train_test(split_df, train_path, test_path, columns)


def _write_train_test(
    rows: DataFrame, train_path: str, test_path: str, columns: Sequence[Column | str]
) -> None:
    write_feature_csv(
        rows.filter(sampling.is_training_row()).select(*columns), train_path
    )
    write_feature_csv(
        rows.filter(~sampling.is_training_row()).select(*columns), test_path
    )


def read_train_test(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read and union the train and test CSV tables, adding a ``split`` column."""
    train_df = read_feature_csv(spark, train_path).withColumn(
        "split", lit(sampling.TRAIN)
    )
    test_df = read_feature_csv(spark, test_path).withColumn("split", lit(sampling.TEST))
    return train_df.unionByName(test_df)


def prepare_training_data(
    rows: DataFrame, key: str, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Repartition the training split deterministically, dropping extra columns to avoid leakage."""
    columns = [name for name in rows.columns if name in (key, LABEL, "fold", *inputs)]
    return repartition_deterministically(
        rows.filter(sampling.is_training_row()).select(columns), key
    )


def tune_forest(
    rows: DataFrame,
    key: str,
    search: SearchSettings,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> SearchResult:
    """Assign cross-validation folds to the training split and run a hyperparameter search."""
    folds_df = sampling.with_folds(rows, key, search.folds, search.seed)
    return run_random_search(
        prepare_training_data(folds_df, key, inputs), search, inputs
    )


def train_and_measure(
    rows: DataFrame,
    key: str,
    search: SearchSettings,
    model_path: str,
    metrics_path: str,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Tune a forest and return its evaluation results on the train and test splits.

    The model is published with its test metrics and a range contract inferred from the training data.
    """
    spark = rows.sparkSession
    search_result = tune_forest(rows, key, search, inputs)
    results = materialize(evaluate(predict(rows, search_result.forest), "split"))
    metrics = extract_metrics(results.filter(~sampling.is_training_row()).first())
    request_cols = [col(name).alias(request_name(name)) for name in inputs]
    contract = infer_range_contract(
        rows.filter(sampling.is_training_row()).select(request_cols)
    )
    save_forest(
        spark, search_result.forest, model_path, metrics=metrics, contract=contract
    )
    files.write_json(spark, metrics_path, metrics)
    best_params = search_result.best.settings
    return results.withColumns(
        {
            name: lit(getattr(best_params, name))
            for name in ("num_trees", "max_features", "max_depth")
        }
    )


def retrain_and_promote(
    rows: DataFrame,
    key: str,
    settings: ForestSettings,
    live_path: str,
    retrained_path: str,
) -> DataFrame:
    """Retrain on the training split and promote the new model to live if its test ROC AUC is higher.

    The retrained model is always saved, with its metrics and a range contract inferred from the
    training data.
    """
    spark = rows.sparkSession
    train_df = prepare_training_data(rows, key)
    contract = infer_range_contract(train_df.select(*MODEL_INPUTS))
    forests = {
        LIVE: load_forest(spark, live_path),
        RETRAINED: fit_forest(train_df, settings),
    }

    predictions = predict_with_forests(
        rows.filter(~sampling.is_training_row()), forests, "model_name"
    )
    results = materialize(evaluate(predictions, "model_name"))
    metrics = {row.model_name: extract_metrics(row) for row in results.collect()}
    should_promote = (metrics[RETRAINED]["roc_auc"] or 0) > (
        metrics[LIVE]["roc_auc"] or 0
    )
    for path in [retrained_path, live_path] if should_promote else [retrained_path]:
        save_forest(
            spark,
            forests[RETRAINED],
            path,
            metrics=metrics[RETRAINED],
            contract=contract,
        )

    best_model_name = RETRAINED if should_promote else LIVE
    if load_forest(spark, live_path) != forests[best_model_name]:
        raise RuntimeError(f"the model at {live_path} is not the one that was measured")
    return results.withColumn("published", col("model_name") == best_model_name)
