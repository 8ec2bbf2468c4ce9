"""Input loaders shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LAUNCH_ID
from shelfcast.learning.forest import Forest
from shelfcast.learning.model_store import (
    CONTRACT_FILE,
    LIVE,
    load_forest,
    load_forests,
    get_artifact_path,
)
from shelfcast.operators import weekly
from shelfcast.operators.labels import label_launches
from shelfcast.operators.sampling import stratified_split
from shelfcast.settings import FeatureSettings, SplitSettings
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.range_contract import (
    SCORING_RANGES,
    RangeContract,
    read_contract,
    write_contract,
)
from shelfcast.sources.schemas import (
    ADJUSTMENTS,
    LAUNCH_HISTORY,
    MODEL_LEAVES,
    MOVEMENT,
    REQUESTS,
)
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import load_table, table_path


def movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales records."""
    return load_table(spark, data_dir, MOVEMENT)


def adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stock adjustments."""
    return load_table(spark, data_dir, ADJUSTMENTS)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the launch history, the labelled feature table for previous seasons."""
    return load_table(spark, data_dir, LAUNCH_HISTORY)


def load_split_history(
    spark: SparkSession, data_dir: str, split_settings: SplitSettings
) -> DataFrame:
    """Load the launch history and add a stratified ``split`` column."""
    return stratified_split(load_history(spark, data_dir), LAUNCH_ID, split_settings)


def load_feature_table(
    spark: SparkSession,
    data_dir: str,
    features_csv: str | None,
    multi_line: bool = False,
) -> DataFrame:
    """Load a feature table from CSV, the output format of the feature job.

    If no path is given, the launch history is exported to CSV and read back.
    """
    if features_csv is None:
        features_csv = f"{resolve_output_folder(spark)}/features"
        write_feature_csv(load_history(spark, data_dir), features_csv)
    return read_feature_csv(spark, features_csv, multi_line)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring request log."""
    return load_table(spark, data_dir, REQUESTS)


def load_weekly_sales(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    """Load the raw sales and aggregate them by week for new items."""
    return weekly.weekly_sales(movement(spark, data_dir), settings)


def load_weekly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock adjustments and aggregate them into weekly waste for all items."""
    return weekly.aggregate_weekly_waste(adjustments(spark, data_dir))


def load_labels(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    """Return the sales totals and success label for each launch."""
    return label_launches(
        load_weekly_sales(spark, data_dir, settings), settings.percentile
    )


def forest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = LIVE,
) -> Forest:
    """Load a saved forest from ``model_path``, or by default the leaves table in ``data_dir``."""
    return load_forest(
        spark, model_path or table_path(data_dir, MODEL_LEAVES), model_name
    )


def forests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> dict[str, Forest]:
    """Load all saved forests, keyed by model name, from the same location as `forest`."""
    return load_forests(spark, model_path or table_path(data_dir, MODEL_LEAVES))


def load_contract(spark: SparkSession, contract_path: str | None) -> RangeContract:
    """Load the range contract from ``contract_path``, defaulting to the chain's standard ranges."""
    if contract_path is None:
        return SCORING_RANGES
    return read_contract(spark, contract_path)


def load_scoring_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_path: str | None,
    contract_path: str | None,
) -> tuple[Forest, RangeContract]:
    """Load the live forest and the range contract for a scoring job that writes to ``output_dir``.

    The contract is read from ``contract_path``, falling back to the one published with the model.
    If neither is available, the standard ranges are used and written to ``output_dir`` to record
    which ranges the predictions were based on.
    """
    contract_path = contract_path or (
        model_path and get_artifact_path(spark, model_path, CONTRACT_FILE)
    )
    if not contract_path:
        contract_path = f"{output_dir}/standard_ranges.json"
        write_contract(spark, SCORING_RANGES, contract_path)
    return forest(spark, data_dir, model_path), load_contract(spark, contract_path)
