"""Tests for feature profiles and model and request reports against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from shelfcast.columns import MODEL_INPUTS, request_name, week_columns
from shelfcast.plans import monitoring, profiles, scoring, training
from shelfcast.sources.range_contract import Bounds, RangeContract, write_contract
from shelfcast.sources.schemas import (
    ADJUSTMENTS,
    LAUNCH_HISTORY,
    MODEL_LEAVES,
    MOVEMENT,
    REQUESTS,
)
from tests import bakery
from tests.support import append_input_file, assert_rows, to_sorted_rows, parse_utc

FIRST, SECOND = MODEL_INPUTS[:2]
# (week 1 units, week 2 units, label). All other features are set to 300.
LAUNCHES = [
    (299.9, 0, 0),
    (1000, 300, 0),
    (1000, 300, 1),
    (6000.9, 300, 1),
    (7000, 300, 1),
]
HISTORY = [
    dict.fromkeys(week_columns(4), 300)
    | {
        "launch_id": launch_id,
        FIRST: week1_units,
        SECOND: week2_units,
        "sales_success": label,
    }
    for launch_id, (week1_units, week2_units, label) in enumerate(LAUNCHES)
]
# One decision stump per model, split on the first feature: (threshold, left score, right score).
STUMPS = {"live": (1000, 0.5, 0.9), "candidate": (10, 0.1, 0.6)}
LEAVES = [
    {
        "leaf_id": 2 * model_index + above,
        "model_name": name,
        "tree_no": 1,
        "conditions": [{"input_no": 1, "above": above, "threshold": threshold}],
        "success_share": leaf_scores[above],
    }
    for model_index, (name, (threshold, *leaf_scores)) in enumerate(STUMPS.items())
    for above in (False, True)
]


def make_request(request_id, channel, week1_units, received_at="2020-05-10 23:59"):
    fields = {
        request_name(name): week1_units if name == FIRST else 300
        for name in MODEL_INPUTS
    }
    payload = json.dumps(fields) if week1_units else None
    return {
        "request_id": request_id,
        "received_at": parse_utc(received_at),
        "channel": channel,
        "payload": payload,
    }


SUNDAY = date(2020, 5, 10)
MONDAY = date(2020, 5, 11)
REQUEST_LOG = [
    *[make_request(1, "api", 1000)] * 2,
    make_request(2, "api", 1000.5),
    *[make_request(3, "api", 6001)] * 2,
    make_request(4, "api", None),
    make_request(5, "form", 1000.5, "2020-05-11 00:00"),
]


def write_input_tables(data_dir, history):
    sources = {MOVEMENT: bakery.SALES, ADJUSTMENTS: bakery.WASTE, REQUESTS: REQUEST_LOG}
    for name, rows in (
        sources | {LAUNCH_HISTORY: history, MODEL_LEAVES: LEAVES}
    ).items():
        append_input_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_input_tables(tmp_path_factory.mktemp("models"), HISTORY)
    return lambda plan, **options: plan(spark, data_dir, **options)


def filter_first_two_features(report_df):
    return report_df.filter(f"column_name IN ('{FIRST}', '{SECOND}')")


def test_profile_features_computes_summary_statistics(run):
    profile_df = run(profiles.profile_features).filter(f"column_name = '{SECOND}'")
    assert_rows(
        profile_df, [(SECOND, 5, 240, math.sqrt(18_000), 0, 300, 300, 300, 300)]
    )


def test_range_coverage_truncates_values_toward_zero(run):
    assert_rows(
        filter_first_two_features(run(profiles.range_contract_coverage)),
        [
            (FIRST, 300, 6000, 299.9, 7000, 1, 1, 1, 1),
            (SECOND, 300, 6000, 0, 300, 1, 0, 0, 0),
        ],
    )


def test_auc_counts_ties_as_half_and_constant_feature_has_null_correlation(run):
    report_df = run(profiles.feature_signal_report)
    assert_rows(
        report_df.filter(f"column_name IN ('{SECOND}', 'on_promotion_week1')"),
        [
            ("on_promotion_week1", 300, 300, None, 0.5),
            (SECOND, 300, 150, math.sqrt(3 / 8), 0.75),
        ],
    )


def test_best_split_applies_class_weight_and_skips_constant_features(run):
    impurity = 2 * 24.9 / 25.9 / 26.9
    assert_rows(
        run(profiles.best_single_rules),
        [(FIRST, 299.9, impurity, 1, 0, 4, 3), (SECOND, 0, impurity, 1, 0, 4, 3)],
    )


def test_model_inputs(run):
    assert to_sorted_rows(run(training.model_inputs).filter("launch_id IN (0, 2)")) == [
        (0, [299.9, 0, *[300] * 6], 0, 1),
        (2, [1000, *[300] * 7], 1, 8.3),
    ]


def test_score_equal_to_cutoff_is_predicted_negative(run):
    curve_df = run(monitoring.score_cutoff_curve).filter("cutoff_pct IN (49, 50, 90)")
    assert_rows(
        curve_df.filter("model_name = 'live'"),
        [
            ("live", 49, 3, 2, 0, 0, 0.6, 1, 1),
            ("live", 50, 2, 0, 2, 1, 1, 2 / 3, 0),
            ("live", 90, 0, 0, 2, 3, None, 0, 0),
        ],
    )


def test_value_equal_to_threshold_goes_to_left_leaf(run):
    assert_rows(
        run(monitoring.forest_leaf_report),
        [
            (1, 1, f"{FIRST} <= 1000.0", 0.5, 3, 1 / 3),
            (1, 2, f"{FIRST} > 1000.0", 0.9, 2, 1),
        ],
    )


def test_roc_auc_is_null_for_category_with_single_label(run):
    assert_rows(
        run(monitoring.evaluate_by_category),
        [
            ("Bread", 0, 0, 2, 1, 2 / 3, 0.5),
            ("Deli", 0, 0, 0, 2, 0, None),
            ("Soup", 0, 0, 0, 1, 0, None),
        ],
    )


def test_new_launch_scoring_uses_inclusive_bounds(spark, run, tmp_path):
    ranges = dict.fromkeys(MODEL_INPUTS, Bounds(0, 30)) | {FIRST: Bounds(8, 20)}
    write_contract(spark, RangeContract(ranges), f"{tmp_path}/ranges.json")
    assert_rows(
        run(scoring.score_new_launches, contract_path=f"{tmp_path}/ranges.json"),
        [
            ("ALPHA", "not_in_range", "quantity_sold_week4", None, None),
            *[(item, "ok", None, 0.5, "Failure") for item in ("CLAMP", "MONDAY")],
            *[
                (item, "not_in_range", FIRST, None, None)
                for item in ("LATE", "SOLO", "TIE")
            ],
        ],
    )


def test_rejection_report_deduplicates_requests(run):
    assert_rows(
        run(monitoring.request_rejection_report),
        [
            (SUNDAY, "api", "bad_payload", "", 1, 4, 0.25),
            (SUNDAY, "api", "not_in_range", "QuantitySold_Week1", 1, 4, 0.25),
            (MONDAY, "form", "bad_value", "QuantitySold_Week1", 1, 1, 1),
        ],
    )


def test_observed_ranges_accept_previously_rejected_request(run):
    assert_rows(
        run(monitoring.compare_range_contracts),
        [
            ("api", "bad_payload", "bad_payload", 1),
            ("api", "not_in_range", "ok", 1),
            ("api", "ok", "ok", 2),
            ("form", "bad_value", "bad_value", 1),
        ],
    )


def test_request_drift_keeps_duplicate_bin_edges(run):
    train_counts = [1, 0, 2, 0, 0, 0, 1, 0, 1, 0]
    request_counts = [0, 0, 1, 0, 0, 0, 1, 0, 1, 0]
    proportions = [
        ((actual + 0.5) / 8, (expected + 0.5) / 10)
        for actual, expected in zip(request_counts, train_counts)
    ]
    psi = sum(
        (actual - expected) * math.log(actual / expected)
        for actual, expected in proportions
    )
    drift_df = run(monitoring.request_drift).filter("field_name = 'QuantitySold_Week1'")
    assert_rows(drift_df, [(date(2020, 5, 4), "QuantitySold_Week1", 3, psi)])


def test_models_disagree_when_one_score_equals_decision_threshold(run):
    assert_rows(
        run(monitoring.compare_saved_models), [(SUNDAY, "api", 2, 1, 0, 1, 0, 0.2)]
    )


def test_unused_features_have_zero_contribution(run):
    contributions_df = run(scoring.explain_launch_scores).filter(
        "item_description = 'CLAMP'"
    )
    unused_feature_rows = [
        ("CLAMP", input_no, 0, 0.5, 0.66, 0) for input_no in range(2, 9)
    ]
    assert_rows(
        contributions_df, [("CLAMP", 1, 20, 0.5, 0.66, -0.16), *unused_feature_rows]
    )


@pytest.mark.parametrize(
    ("plan", "row_count", "ending"),
    [
        (monitoring.evaluate_saved_models, 2, (0, 0, 0, 0, None, None)),
        (monitoring.score_cutoff_curve, 202, (0, 0, 0, 0, None, None, None)),
        (monitoring.bootstrap_metric_intervals, 4, (None, None, None)),
        (profiles.profile_features, 13, (0, *[None] * 7)),
        (profiles.derive_range_contract, 13, (None, None)),
        (profiles.range_contract_coverage, 8, (None, None, 0, 0, 0, 0)),
        (profiles.feature_signal_report, 12, (None, None, None, None)),
        (scoring.explain_launch_scores, 48, (0.5, None, None)),
        (scoring.similar_past_launches, 0, ()),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plans_return_expected_rows_for_empty_history(
    spark, tmp_path, plan, row_count, ending
):
    rows = to_sorted_rows(plan(spark, write_input_tables(tmp_path, [])))
    assert [row[-len(ending) :] for row in rows] == [ending] * row_count
