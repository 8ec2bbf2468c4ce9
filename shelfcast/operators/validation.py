"""Validate scoring requests against a range contract. Failures set a status instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from shelfcast.columns import MODEL_INPUTS, request_name
from shelfcast.functions import payloads
from shelfcast.functions.combine import with_pushdown_barrier, first_match
from shelfcast.functions.numbers import cut_toward_zero, integer_part_between
from shelfcast.sources.range_contract import RangeContract

API, FORM = "api", "form"

OK = "ok"
BAD_PAYLOAD = "bad_payload"
UNKNOWN_FIELD = "not_in_cols"
BAD_VALUE = "bad_value"
OUT_OF_RANGE = "not_in_range"
MISSING_FIELD = "missing_cols"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ID, so that those logged more than once are parsed only once."""
    return requests.dropDuplicates(["request_id"])


def _with_parsed_fields(requests: DataFrame) -> DataFrame:
    parsed = with_pushdown_barrier(payloads.parse_payload(col("payload")))
    return requests.withColumn("fields", parsed).withColumn(
        "fields",
        with_pushdown_barrier(payloads.payload_fields(col("fields"), col("payload"))),
    )


def _parse_number(value: Column) -> Column:
    """Parse a field value as a number. Form requests accept integers only."""
    return payloads.parse_number(value, decimals_allowed=col("channel") == API)


def explode_request_fields(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per distinct field, with its position and parsed value."""
    fields, key = col("fields"), col("key")
    has_duplicate_keys = size("keys") < size(fields["keys"])
    value = when(
        has_duplicate_keys, payloads.get_last_field_value(fields, key)
    ).otherwise(get(fields["values"], "place"))
    return (
        _with_parsed_fields(requests)
        .withColumn("keys", with_pushdown_barrier(array_distinct(fields["keys"])))
        .select("*", posexplode("keys").alias("place", "key"))
        .select(
            "request_id",
            (col("place") + 1).alias("field_no"),
            payloads.strip_key_marker(key).alias("field_name"),
            _parse_number(value).alias("field_value"),
        )
        .withColumn("whole_value", cut_toward_zero(col("field_value")))
    )


def with_inputs(requests: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Add the payload's ``fields`` and one column per input, null if missing or unparseable."""
    keys = {name: lit(payloads.add_key_marker(request_name(name))) for name in inputs}
    return _with_parsed_fields(requests).withColumns(
        {
            name: _parse_number(payloads.get_last_field_value(col("fields"), key))
            for name, key in keys.items()
        }
    )


def validate(
    requests: DataFrame, contract: RangeContract, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Add the inputs, ``status`` and ``failed_column``. Stateless, so it supports streaming."""
    return validate_fields(with_inputs(requests, inputs), contract, inputs).drop(
        "fields"
    )


def validate_fields(
    parsed: DataFrame, contract: RangeContract, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Add ``status`` and ``failed_column`` to the result of `with_inputs`.

    The first invalid field in the payload determines the status. A missing field is reported only
    if all fields that are present are valid.
    """
    expected_keys = [payloads.add_key_marker(request_name(name)) for name in inputs]
    valid_keys = [
        when(integer_part_between(col(name), *contract.bounds_of(name)), key)
        for name, key in zip(inputs, expected_keys)
    ]
    # Append the expected keys after the payload's keys so that missing fields are reported last.
    keys = col("fields.keys")
    failed_key = col("failed_column")
    first_invalid_key = get(
        array_except(concat(keys, lit(expected_keys)), array(*valid_keys)), 0
    )
    status = first_match(
        [
            (col("fields").isNull(), BAD_PAYLOAD),
            (failed_key.isNull(), OK),
            (~array_contains(keys, failed_key), MISSING_FIELD),
            (~failed_key.isin(expected_keys), UNKNOWN_FIELD),
            *[
                ((failed_key == key) & isnull(name), BAD_VALUE)
                for name, key in zip(inputs, expected_keys)
            ],
        ],
        otherwise=OUT_OF_RANGE,
    )
    return parsed.withColumn(
        "failed_column", with_pushdown_barrier(first_invalid_key)
    ).withColumns(
        {"status": status, "failed_column": payloads.strip_key_marker(failed_key)}
    )
