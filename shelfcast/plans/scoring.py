"""Plans that score requests and launches with a saved random forest.

``model_path`` is a model store written by a training plan, or any table of leaf nodes. It defaults
to the table in the data directory. ``contract_path`` is a JSON contract of valid input ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.columns import ITEM, LABEL, LAUNCH_ID, MODEL_INPUTS, required_week_count
from shelfcast.jobs import scoring
from shelfcast.learning.explanations import compute_shapley_values
from shelfcast.learning.model_store import LIVE
from shelfcast.operators import validation
from shelfcast.operators.features import build_unlabelled_features
from shelfcast.operators.neighbours import find_nearest_neighbours
from shelfcast.operators.scoring import RESPONSE_COLUMNS, predict_within_ranges
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import write_snapshot


def _build_new_item_features(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings,
    columns: Sequence[str],
) -> DataFrame:
    sales_df = inputs.load_weekly_sales(spark, data_dir, settings)
    waste_df = inputs.load_weekly_waste(spark, data_dir)
    return build_unlabelled_features(sales_df, waste_df, required_week_count(columns))


def parse_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's field names and numeric values in payload order, for auditing."""
    return validation.explode_request_fields(
        validation.deduplicate_requests(inputs.load_requests(spark, data_dir))
    )


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each request against the range contract and quarantine invalid requests."""
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantine/requests"
    contract = inputs.load_contract(spark, contract_path)
    return scoring.validate_scoring_requests(
        inputs.load_requests(spark, data_dir), contract, quarantine_path
    )


def score_api_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the predicted class for each API request, or an error describing the expected input."""
    folder = resolve_output_folder(spark, output_dir)
    forest, contract = inputs.load_scoring_model(
        spark, data_dir, folder, model_path, contract_path
    )
    requests_df = inputs.load_requests(spark, data_dir).filter(
        col("channel") == validation.API
    )
    responses_df = scoring.write_responses(
        requests_df, forest, contract, f"{folder}/api_answers"
    )
    return responses_df.select(
        "request_id", *RESPONSE_COLUMNS, "expected_min", "expected_max"
    )


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return Success, Failure or the rejection reason for each form submission."""
    folder = resolve_output_folder(spark, output_dir)
    forest, contract = inputs.load_scoring_model(
        spark, data_dir, folder, model_path, contract_path
    )
    requests_df = inputs.load_requests(spark, data_dir).filter(
        col("channel") == validation.FORM
    )
    responses_df = scoring.write_responses(
        requests_df, forest, contract, f"{folder}/form_answers"
    )
    return responses_df.select("request_id", *RESPONSE_COLUMNS)


def predict_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    model_name: str = LIVE,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the full launch history with a saved forest and write the predictions."""
    forest = inputs.forest(spark, data_dir, model_path, model_name)
    predictions_path = f"{resolve_output_folder(spark, output_dir)}/predictions"
    return scoring.write_predictions(
        inputs.load_history(spark, data_dir), LAUNCH_ID, forest, predictions_path
    )


def score_new_launches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    model_path: str | None = None,
    contract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build new-item features from raw sales and waste, and write range-validated predictions."""
    folder = resolve_output_folder(spark, output_dir)
    forest, contract = inputs.load_scoring_model(
        spark, data_dir, folder, model_path, contract_path
    )
    features_df = _build_new_item_features(spark, data_dir, settings, forest.inputs)
    predictions_df = predict_within_ranges(features_df, forest, contract)
    predictions_df = predictions_df.select(
        ITEM, "status", "failed_column", "score", "response"
    )
    return write_snapshot(predictions_df, f"{folder}/launch_answers")


def explain_launch_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    model_path: str | None = None,
    model_name: str = LIVE,
) -> DataFrame:
    """Compute Shapley values for each new item, using the mean historical score as the baseline."""
    forest = inputs.forest(spark, data_dir, model_path, model_name)
    features_df = _build_new_item_features(spark, data_dir, settings, forest.inputs)
    return compute_shapley_values(
        features_df, ITEM, inputs.load_history(spark, data_dir), forest
    )


def similar_past_launches(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    matches: int = 5,
) -> DataFrame:
    """Return each new item's nearest neighbours among historical launches, with their labels."""
    features_df = _build_new_item_features(spark, data_dir, settings, MODEL_INPUTS)
    history_df = inputs.load_history(spark, data_dir).select(
        LAUNCH_ID, LABEL, *MODEL_INPUTS
    )
    neighbours_df = find_nearest_neighbours(
        features_df, ITEM, history_df, LAUNCH_ID, MODEL_INPUTS, matches
    )
    return neighbours_df.select(
        ITEM, "match_no", LAUNCH_ID, "distance", col(LABEL).alias("past_success")
    )
