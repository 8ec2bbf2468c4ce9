"""Tests for parsing, validating and responding to scoring requests."""

import json
import math
import random
import re

import pytest

from shelfcast.functions.payloads import parse_oversized_payload
from shelfcast.jobs.scoring import validate_scoring_requests, write_responses
from shelfcast.learning.forest import Condition, Forest, Leaf
from shelfcast.operators.scoring import score_requests
from shelfcast.operators.validation import explode_request_fields, validate
from shelfcast.plans.profiles import derive_range_contract
from shelfcast.plans.scoring import score_api_requests
from shelfcast.sources.range_contract import SCORING_RANGES
from shelfcast.sources.schemas import REQUESTS
from shelfcast.streaming.base import read_stream
from shelfcast.streaming.requests import RequestScorer
from tests.support import create_input_df, to_sorted_rows

FIRST = "QuantitySold_Week1"
LAST = "AdjustmentAmount_Week4"
DEFAULT_FIELDS = {
    name: "1000" if "Quantity" in name else "300" for name in SCORING_RANGES.ranges
}
LOW = Leaf((Condition(1, False, 3000.5),), 0.5)
HIGH = Leaf((Condition(1, True, 3000.5),), 0.9)
SINGLE_SPLIT_FOREST = Forest(((LOW, HIGH),))
DEEPLY_NESTED_JSON = '{"]":[' * 600 + "]}" * 600


def build_payload(fields):
    """Build a JSON object string from (name, JSON-encoded value) pairs."""
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"


def build_payload_with_overrides(**overrides):
    return build_payload({**DEFAULT_FIELDS, **overrides}.items())


def create_requests_df(spark, payloads, channel):
    rows = [
        {"request_id": i, "channel": channel, "payload": p}
        for i, p in enumerate(payloads)
    ]
    return create_input_df(spark, REQUESTS, rows).repartition(2)


# Synthetic payloads, many deliberately invalid, as (payload, API status, form status).
VALIDATION_CASES = [
    (build_payload_with_overrides(), "ok", "ok"),
    (build_payload(reversed(DEFAULT_FIELDS.items())), "ok", "ok"),
    (build_payload_with_overrides(**{FIRST: "300", LAST: "500"}), "ok", "ok"),
    (build_payload_with_overrides(**{FIRST: '" +0400\\r\\n"'}), "ok", "ok"),
    (build_payload_with_overrides(**{FIRST: "6000.9"}), "ok", "bad_value"),
    (build_payload_with_overrides(**{FIRST: "4.5e2"}), "ok", "bad_value"),
    (build_payload_with_overrides(**{FIRST: "299.9"}), "not_in_range", "bad_value"),
    (build_payload_with_overrides(**{FIRST: "1e999"}), "not_in_range", "bad_value"),
    (build_payload_with_overrides(**{LAST: "501"}), "not_in_range", "not_in_range"),
    (
        build_payload_with_overrides(**{FIRST: "9" * 2000}),
        "not_in_range",
        "not_in_range",
    ),
    (build_payload_with_overrides(**{FIRST: '"400.5"'}), "bad_value", "bad_value"),
    (build_payload_with_overrides(**{FIRST: '"٤٠٠"'}), "bad_value", "bad_value"),
    *[
        (build_payload_with_overrides(**{FIRST: v}), "bad_value", "bad_value")
        for v in ('""', "null", "true", "[400]")
    ],
    (
        build_payload_with_overrides(Comment=json.dumps('say "hi" \\ ' * 20_000)),
        "not_in_cols",
        "not_in_cols",
    ),
    (build_payload_with_overrides(**{"x" * 50_001: "1"}), "not_in_cols", "not_in_cols"),
    (
        build_payload_with_overrides(**{LAST: DEEPLY_NESTED_JSON}),
        "bad_value",
        "bad_value",
    ),
    (build_payload([(FIRST, DEEPLY_NESTED_JSON), *DEFAULT_FIELDS.items()]), "ok", "ok"),
    (build_payload([("", "1"), (FIRST, "1")]), "not_in_cols", "not_in_cols"),
    (build_payload([(FIRST, "1"), ("Comment", "1")]), "not_in_range", "not_in_range"),
    (build_payload([(FIRST, "1"), *DEFAULT_FIELDS.items()]), "ok", "ok"),
    (
        build_payload([*DEFAULT_FIELDS.items(), ("Comment", "1"), (FIRST, "1")]),
        "not_in_range",
        "not_in_range",
    ),
    (build_payload(list(DEFAULT_FIELDS.items())[1:]), "missing_cols", "missing_cols"),
    (" {} ", "missing_cols", "missing_cols"),
    *[
        (payload, "bad_payload", "bad_payload")
        for payload in (
            None,
            "",
            "null",
            "17",
            f"[{build_payload_with_overrides()}]",
            build_payload_with_overrides()[:-1],
            build_payload_with_overrides() + " x",
            build_payload_with_overrides(**{LAST: DEEPLY_NESTED_JSON}) + " x",
            build_payload_with_overrides(**{LAST: DEEPLY_NESTED_JSON[:-1]}),
            build_payload_with_overrides() + "," + build_payload_with_overrides(),
            build_payload_with_overrides() + ',{"end":""}]',
            build_payload_with_overrides().replace('"', "'"),
            build_payload_with_overrides(**{FIRST: "NaN"}),
            build_payload_with_overrides(**{FIRST: "0400"}),
        )
    ],
]


def reference_parse_fields(payload, channel):
    """Parse field values as numbers with Python's JSON parser; return None if not a JSON object."""
    try:
        document = json.loads(payload, parse_int=str, parse_constant=int)
    except (TypeError, ValueError):
        return None

    def parse_number(value):
        if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
            return float(value)
        return value if isinstance(value, float) and channel == "api" else None

    return (
        {k: parse_number(v) for k, v in document.items()}
        if isinstance(document, dict)
        else None
    )


def reference_validate_fields(fields):
    if fields is None:
        return "bad_payload", None
    for name, value in fields.items():
        if name not in DEFAULT_FIELDS:
            return "not_in_cols", name
        if value is None:
            return "bad_value", name
        low, high = SCORING_RANGES.ranges[name]
        if math.isinf(value) or not low <= int(value) <= high:
            return "not_in_range", name
    return next(
        (("missing_cols", name) for name in DEFAULT_FIELDS if name not in fields),
        ("ok", None),
    )


@pytest.mark.parametrize(("channel", "column"), [("api", 1), ("form", 2)])
def test_validate_assigns_expected_status(spark, channel, column):
    validated_df = validate(
        create_requests_df(spark, [case[0] for case in VALIDATION_CASES], channel),
        SCORING_RANGES,
    )
    assert to_sorted_rows(validated_df.select("request_id", "status")) == [
        (i, case[column]) for i, case in enumerate(VALIDATION_CASES)
    ]


def test_stream_handles_oversized_payloads(spark, tmp_path):
    payloads = [
        build_payload_with_overrides(**{"x" * 50_001: "1"}),
        build_payload_with_overrides(**{LAST: DEEPLY_NESTED_JSON}),
    ]
    create_requests_df(spark, payloads, "api").write.parquet(f"{tmp_path}/log")
    job = RequestScorer(spark, f"{tmp_path}/out")
    job.start(
        read_stream(spark, f"{tmp_path}/log", REQUESTS),
        SINGLE_SPLIT_FOREST,
        SCORING_RANGES,
    )
    job.wait()
    responses_df = job.answers().select("status", "failed_column")
    assert to_sorted_rows(responses_df) == [
        ("bad_value", LAST),
        ("not_in_cols", "x" * 50_001),
    ]


@pytest.mark.parametrize(
    ("channel", "oversized"), [("api", False), ("form", False), ("api", True)]
)
def test_fuzzed_payloads_match_python_reference(spark, monkeypatch, channel, oversized):
    if oversized:
        target = "shelfcast.functions.payloads.payload_fields"
        monkeypatch.setattr(target, lambda _, payload: parse_oversized_payload(payload))
    rng = random.Random(11)
    tokens = [*'{}[]",:.-+e019 \\\t', "", '\\"', "\\\\", "\\u0041", '","', '":"']
    payloads = rng.choices(
        [payload for payload, *_ in VALIDATION_CASES if payload and len(payload) < 500],
        k=6000,
    )
    # Deliberately corrupt the synthetic payloads with random edits.
    for i in rng.choices(range(len(payloads)), k=7000):
        offset = rng.randrange(len(payloads[i]) + 1)
        payloads[i] = (
            payloads[i][:offset]
            + rng.choice(tokens)
            + payloads[i][offset + rng.randrange(2) :]
        )
    expected = [reference_parse_fields(payload, channel) for payload in payloads]
    requests_df = create_requests_df(spark, payloads, channel)

    validated_df = validate(requests_df, SCORING_RANGES).select(
        "request_id", "status", "failed_column"
    )
    assert to_sorted_rows(validated_df) == [
        (i, *reference_validate_fields(f)) for i, f in enumerate(expected)
    ]
    assert to_sorted_rows(explode_request_fields(requests_df).drop("whole_value")) == [
        (i, field_no, name, value)
        for i, fields in enumerate(expected)
        for field_no, (name, value) in enumerate((fields or {}).items(), start=1)
    ]


def test_scoring_maps_fields_by_name_without_truncating_decimals(spark):
    payloads = [
        build_payload_with_overrides(**{FIRST: "3000.5"}),
        build_payload_with_overrides(**{FIRST: "3000.6"}),
        build_payload(reversed({**DEFAULT_FIELDS, FIRST: "3001"}.items())),
    ]
    for channel, expected in {
        "api": ["0", "1", "1"],
        "form": ["bad_value", "bad_value", "Success"],
    }.items():
        responses_df = score_requests(
            create_requests_df(spark, payloads, channel),
            SINGLE_SPLIT_FOREST,
            SCORING_RANGES,
        )
        assert to_sorted_rows(responses_df.select("request_id", "response")) == list(
            enumerate(expected)
        )


def test_missing_prediction_is_reported_in_response(spark):
    incomplete_forest = Forest(((HIGH,),))
    for channel, expected in {"api": "Unexpected Result", "form": "Failure"}.items():
        responses_df = score_requests(
            create_requests_df(spark, [build_payload_with_overrides()], channel),
            incomplete_forest,
            SCORING_RANGES,
        )
        assert responses_df.first().response == expected


def test_json_responses_include_expected_ranges_and_columns(spark, tmp_path):
    requests_df = create_requests_df(
        spark,
        [
            build_payload_with_overrides(),
            build_payload_with_overrides(**{LAST: "9"}),
            build_payload_with_overrides(Size="1"),
        ],
        "api",
    )
    write_responses(
        requests_df.union(requests_df),
        SINGLE_SPLIT_FOREST,
        SCORING_RANGES,
        str(tmp_path),
    )
    lines = [
        line
        for part_file in tmp_path.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    scored, out_of_range, unknown_column = map(json.loads, sorted(lines))
    assert scored == {"request_id": 0, "status": "ok", "prediction": 0, "response": "0"}
    assert (out_of_range["expected_min"], out_of_range["expected_max"]) == (200, 500)
    assert list(out_of_range["expected_ranges"]) == list(DEFAULT_FIELDS)
    assert out_of_range["expected_ranges"][FIRST] == {"min": 300, "max": 6000}
    assert (unknown_column["response"], unknown_column["expected_columns"]) == (
        "Not in columns",
        list(DEFAULT_FIELDS),
    )


def test_rejected_requests_are_quarantined_with_their_payload(spark, tmp_path):
    validate_scoring_requests(
        create_requests_df(spark, [build_payload_with_overrides(), "{}"], "form"),
        SCORING_RANGES,
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(str(tmp_path)).select(
        "payload", "status", "failed_column"
    )
    assert to_sorted_rows(quarantine_df) == [("{}", "missing_cols", FIRST)]


def test_scoring_preserves_derived_contract_and_uses_it_when_specified(
    spark, tangled_tables, tmp_path
):
    def get_out_of_range_maxima(**kwargs):
        responses_df = score_api_requests(
            spark, tangled_tables, output_dir=str(tmp_path), **kwargs
        )
        return set(
            to_sorted_rows(
                responses_df.filter("status = 'not_in_range'").select("expected_max")
            )
        )

    derive_range_contract(spark, tangled_tables, output_dir=str(tmp_path))
    assert get_out_of_range_maxima() == {(500,), (6000,)}
    assert get_out_of_range_maxima(contract_path=f"{tmp_path}/range_contract.json") == {
        (300,)
    }
