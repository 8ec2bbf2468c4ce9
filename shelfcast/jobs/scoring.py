"""Jobs that batch-score requests and feature tables and write the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from shelfcast.learning.forest import Forest
from shelfcast.operators import scoring, validation
from shelfcast.sources.range_contract import RangeContract
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_snapshot


def validate_scoring_requests(
    requests_df: DataFrame, contract: RangeContract, quarantine_path: str
) -> DataFrame:
    """Return each request's validation status, and overwrite the quarantine with rejected requests."""
    is_rejected = col("status") != validation.OK
    validated_df = validation.validate(
        validation.deduplicate_requests(requests_df), contract
    )
    validated_df = materialize(
        validated_df.select(*requests_df.columns, "status", "failed_column").withColumn(
            "payload", when(is_rejected, col("payload"))
        )
    )
    write_snapshot(validated_df.filter(is_rejected), quarantine_path)
    return validated_df.drop("received_at", "payload")


def write_responses(
    requests_df: DataFrame, forest: Forest, contract: RangeContract, path: str
) -> DataFrame:
    """Overwrite ``path`` with one JSON response per request, and return the responses read back."""
    responses_df = scoring.score_requests(
        validation.deduplicate_requests(requests_df), forest, contract
    )
    responses_df = responses_df.select(
        "request_id", *scoring.RESPONSE_COLUMNS, "expected_min", "expected_max"
    )
    responses_df = scoring.with_error_details(responses_df, forest, contract)
    responses_df.write.mode("overwrite").json(path)
    return requests_df.sparkSession.read.schema(responses_df.schema).json(path)


def write_predictions(
    features_df: DataFrame, key_col: str, forest: Forest, path: str
) -> DataFrame:
    """Overwrite the prediction table. The job fails if any prediction is not 0 or 1."""
    prediction = col("prediction")
    error_message = concat(
        lit(f"{scoring.UNEXPECTED_RESULT} for {key_col} "), col(key_col)
    )
    validated_prediction = when(prediction.isin(0, 1), prediction).otherwise(
        raise_error(error_message)
    )
    predictions_df = scoring.predict(features_df, forest).select(
        key_col,
        "score",
        validated_prediction.alias("prediction"),
        scoring.format_prediction(prediction).alias("response"),
    )
    return write_snapshot(predictions_df, path)
