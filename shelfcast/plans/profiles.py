"""Plans for profiling the labelled feature table for previous seasons."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import MODEL_INPUTS, is_week_column
from shelfcast.learning.model_store import CONTRACT_FILE
from shelfcast.operators import profiling
from shelfcast.plans import inputs
from shelfcast.settings import SUCCESS_WEIGHT
from shelfcast.sources.feature_csv import read_feature_csv
from shelfcast.sources.range_contract import read_contract, write_contract
from shelfcast.sources.scratch import resolve_output_folder


def profile_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Summarise every numeric column of a CSV feature table, defaulting to the launch history."""
    return profiling.profile(
        inputs.load_feature_table(spark, data_dir, features_csv, multi_line)
    )


def derive_range_contract(
    spark: SparkSession,
    data_dir: str,
    *,
    features_csv: str | None = None,
    multi_line: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each feature's observed range as a JSON range contract for use in scoring.

    Features are read from ``features_csv`` if given, otherwise from the launch history. A column
    with no values has null bounds in the result and is omitted from the file.
    """
    contract_path = f"{resolve_output_folder(spark, output_dir)}/{CONTRACT_FILE}"
    if features_csv:
        features_df = read_feature_csv(spark, features_csv, multi_line)
    else:
        features_df = inputs.load_history(spark, data_dir)
    write_contract(spark, profiling.infer_range_contract(features_df), contract_path)
    return read_contract(spark, contract_path).to_table(
        spark, profiling.get_numeric_columns(features_df)
    )


def range_contract_coverage(
    spark: SparkSession, data_dir: str, *, contract_path: str | None = None
) -> DataFrame:
    """Count the historical launches that the range contract would reject, per model input."""
    contract = inputs.load_contract(spark, contract_path)
    return profiling.compute_contract_coverage(
        inputs.load_history(spark, data_dir), contract, MODEL_INPUTS
    )


def feature_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each weekly feature, including promotions, predicts top sellers."""
    history_df = inputs.load_history(spark, data_dir)
    return profiling.compute_feature_signals(
        history_df, list(filter(is_week_column, history_df.columns))
    )


def best_single_rules(
    spark: SparkSession, data_dir: str, *, success_weight: float = SUCCESS_WEIGHT
) -> DataFrame:
    """Find each model input's best threshold for top sellers, as a decision stump baseline."""
    return profiling.find_best_splits(
        inputs.load_history(spark, data_dir), MODEL_INPUTS, success_weight
    )
