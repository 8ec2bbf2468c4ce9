"""Model scoring for requests and feature table rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json, when

from shelfcast.columns import request_name
from shelfcast.functions.combine import first_match
from shelfcast.functions.numbers import integer_part_between
from shelfcast.learning.forest import Forest, classify
from shelfcast.operators.validation import (
    API,
    FORM,
    MISSING_FIELD,
    OK,
    OUT_OF_RANGE,
    UNKNOWN_FIELD,
    validate,
)
from shelfcast.sources.range_contract import RangeContract

# Clients of the scoring service match on these exact response messages.
SUCCESS = "Success"
FAILURE = "Failure"
UNEXPECTED_RESULT = "Unexpected Result"
OUT_OF_RANGE_MESSAGE = "Values entered are not in range, please retrain the model."
UNKNOWN_FIELD_MESSAGE = "Not in columns"

COLUMN_ERRORS = [UNKNOWN_FIELD, MISSING_FIELD]
RESPONSE_COLUMNS = ("status", "failed_column", "prediction", "response")


def format_prediction(prediction: Column) -> Column:
    """Map a prediction of 1 to `SUCCESS` and any other value to `FAILURE`."""
    return when(prediction == 1, SUCCESS).otherwise(FAILURE)


def format_prediction_or_warning(prediction: Column) -> Column:
    """Cast a prediction to a string, or return a warning message if it is not 0 or 1."""
    return when(prediction.isin(0, 1), prediction.cast("string")).otherwise(
        UNEXPECTED_RESULT
    )


def score_requests(
    requests: DataFrame, forest: Forest, contract: RangeContract
) -> DataFrame:
    """Validate and score API and form requests. Needs no shuffle and supports streaming.

    Adds `RESPONSE_COLUMNS`, the ``score``, and the failed field's bounds if it is out of range.
    Fields are matched by name, and decimals are passed to the model without truncation.
    """
    status = col("status")
    prediction = col("prediction")
    response = (
        when(status == OUT_OF_RANGE, OUT_OF_RANGE_MESSAGE)
        .when(status == UNKNOWN_FIELD, UNKNOWN_FIELD_MESSAGE)
        .when(status != OK, status)
        .when(col("channel") == FORM, format_prediction(prediction))
        .otherwise(format_prediction_or_warning(prediction))
    )
    bounds = first_match(
        (
            col("failed_column") == request_name(name),
            lit(list(contract.bounds_of(name))),
        )
        for name in forest.inputs
    )
    expected_bounds = when(status == OUT_OF_RANGE, bounds)
    return (
        validate(requests, contract, forest.inputs)
        .withColumn("score", when(status == OK, forest.score()))
        .withColumn("prediction", classify(col("score")))
        .withColumn("response", response)
        .withColumns(
            {"expected_min": expected_bounds[0], "expected_max": expected_bounds[1]}
        )
        .drop(*forest.inputs)
    )


def with_error_details(
    responses: DataFrame, forest: Forest, contract: RangeContract
) -> DataFrame:
    """Add all ``expected_ranges`` to range errors, and ``expected_columns`` to column errors."""
    ranges = {
        request_name(name): contract.bounds_of(name)._asdict() for name in forest.inputs
    }
    expected_ranges = from_json(
        lit(json.dumps(ranges)), "map<string,struct<min:double,max:double>>"
    )
    status = col("status")
    return responses.withColumns(
        {
            "expected_ranges": when(status == OUT_OF_RANGE, expected_ranges),
            "expected_columns": when(status.isin(COLUMN_ERRORS), lit(list(ranges))),
        }
    )


def predict(features: DataFrame, forest: Forest) -> DataFrame:
    """Add the forest's ``score`` and ``prediction`` to rows of the feature table."""
    scored = features.withColumn("score", forest.score())
    return scored.withColumn("prediction", classify(col("score")))


def predict_within_ranges(
    features: DataFrame, forest: Forest, contract: RangeContract
) -> DataFrame:
    """Score rows that satisfy the contract, and report the first out-of-range input of the rest."""
    first_out_of_range = first_match(
        (~integer_part_between(col(name), *contract.bounds_of(name)), name)
        for name in forest.inputs
    )
    is_valid = col("failed_column").isNull()
    return (
        features.withColumn("failed_column", first_out_of_range)
        .withColumn("status", when(is_valid, OK).otherwise(OUT_OF_RANGE))
        .withColumn("score", when(is_valid, forest.score()))
        .withColumn(
            "response", when(is_valid, format_prediction(classify(col("score"))))
        )
    )


def to_api_requests(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Convert feature rows to API requests, replacing the input columns with a JSON payload."""
    fields = struct(*[col(name).alias(request_name(name)) for name in inputs])
    return features.withColumns({"channel": lit(API), "payload": to_json(fields)}).drop(
        *inputs
    )
