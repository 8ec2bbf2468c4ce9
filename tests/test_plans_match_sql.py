"""Every plan whose result SQL can state gives the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import (
    audits,
    audits_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

PLANS_WITH_SQL = {
    loading.ingest_movement_files: loading_sql.MOVEMENT_RECORDS,
    loading.ingest_adjustment_files: loading_sql.ADJUSTMENT_RECORDS,
    loading.snapshot_dated_movement: loading_sql.DATED_MOVEMENT,
    loading.export_movement_by_date: loading_sql.SALE_DATE_INDEX,
    loading.upsert_movement_snapshot: loading_sql.LATEST_MOVEMENT,
    features.item_lifespans: features_sql.ITEM_LIFESPANS,
    features.new_item_movement: features_sql.NEW_ITEM_MOVEMENT,
    features.weekly_sales: features_sql.WEEKLY_SALES,
    features.weekly_waste: features_sql.WEEKLY_WASTE,
    features.weekly_master: features_sql.WEEKLY_MASTER,
    features.first_selling_weeks: features_sql.FIRST_SELLING_WEEKS,
    features.item_success_labels: features_sql.ITEM_SUCCESS_LABELS,
    features.build_launch_features: features_sql.LAUNCH_FEATURES,
    features.launch_features_eight_weeks: features_sql.EIGHT_WEEK_FEATURES,
    features.merge_weekly_sales_loads: features_sql.WEEKLY_SALES,
    features.refresh_launch_features: features_sql.FEATURE_CHANGES,
    reports.category_thresholds: reports_sql.CATEGORY_THRESHOLDS,
    reports.label_percentile_sweep: reports_sql.PERCENTILE_SWEEP,
    reports.labels_as_of_month_ends: reports_sql.MONTH_END_LABELS,
    reports.store_success_labels: reports_sql.STORE_LABELS,
    reports.top_launches_per_category: reports_sql.TOP_LAUNCHES,
    reports.hierarchy_launch_rollup: reports_sql.HIERARCHY_ROLLUP,
    reports.launch_survival: reports_sql.LAUNCH_SURVIVAL,
    reports.launch_curves: reports_sql.LAUNCH_CURVES,
    reports.calendar_week_series: reports_sql.CALENDAR_WEEK_SERIES,
    reports.category_waste_ratio: reports_sql.CATEGORY_WASTE_RATIO,
    reports.promotion_lift: reports_sql.PROMOTION_LIFT,
    audits.movement_quality_report: audits_sql.DELIVERY_QUALITY,
    audits.cohort_funnel: audits_sql.COHORT_FUNNEL,
    audits.unmatched_waste: audits_sql.UNMATCHED_WASTE,
    audits.item_hierarchy_conflicts: audits_sql.HIERARCHY_CONFLICTS,
    audits.misspelled_launches: audits_sql.LATER_SPELLINGS,
    audits.link_renamed_items: audits_sql.LINKED_PRODUCTS,
    profiles.profile_features: profiles_sql.FEATURE_PROFILE,
    profiles.derive_range_contract: profiles_sql.OBSERVED_RANGES,
    profiles.range_contract_coverage: profiles_sql.RANGE_COVERAGE,
    profiles.feature_signal_report: profiles_sql.FEATURE_SIGNALS,
    profiles.best_single_rules: profiles_sql.BEST_CUTS,
    training.model_inputs: training_sql.WEIGHTED_INPUTS,
    scoring.parse_request_fields: scoring_sql.REQUEST_FIELDS,
    scoring.validate_requests: scoring_sql.REQUEST_STATUSES,
    scoring.score_api_requests: scoring_sql.API_ANSWERS,
    scoring.score_form_requests: scoring_sql.FORM_ANSWERS,
    scoring.predict_saved_model: scoring_sql.HISTORY_PREDICTIONS,
    scoring.score_new_launches: scoring_sql.NEW_LAUNCH_ANSWERS,
    scoring.similar_past_launches: scoring_sql.NEAREST_LAUNCHES,
    monitoring.evaluate_saved_models: monitoring_sql.MODEL_METRICS,
    monitoring.forest_leaf_report: monitoring_sql.LEAF_OUTCOMES,
    monitoring.score_cutoff_curve: monitoring_sql.CUTOFF_CURVE,
    monitoring.evaluate_by_category: monitoring_sql.CATEGORY_METRICS,
    monitoring.request_rejection_report: monitoring_sql.DAILY_REJECTIONS,
    monitoring.compare_range_contracts: monitoring_sql.CONTRACT_CHANGE,
    monitoring.request_drift: monitoring_sql.INPUT_DRIFT,
    monitoring.compare_saved_models: monitoring_sql.MODEL_AGREEMENT,
    streams.stream_ingest_files: streams_sql.FILE_LEDGER,
    streams.stream_drop_resent_records: streams_sql.DISTINCT_RECORDS,
    streams.stream_weekly_sales: streams_sql.ALL_WEEKLY_SALES,
    streams.stream_closed_waste_weeks: streams_sql.WASTE_BY_LATENESS,
    streams.stream_sales_with_waste: streams_sql.SALES_WITH_WASTE,
    streams.stream_new_item_detection: streams_sql.NEW_ITEM_ARRIVALS,
    streams.stream_launch_scores: streams_sql.READY_LAUNCH_SCORES,
    streams.score_request_stream: streams_sql.REQUEST_ANSWERS,
    streams.stream_request_health: streams_sql.REQUEST_HEALTH,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Start the selected cases, each in its own session. Small jobs mostly wait, so several run."""

    def run(plan, data_dir):
        return plan(spark.newSession(), data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["data"], test.callspec.params["plan"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        started = {}
        for data, plan in cases:
            pool = stream_pool if plan.__module__ == streams.__name__ else batch_pool
            started[data, plan] = pool.submit(run, plan, request.getfixturevalue(data))
        yield started


@pytest.mark.parametrize("plan", PLANS_WITH_SQL, ids=lambda plan: plan.__name__)
@pytest.mark.parametrize("data", ["rough_tables", "tangled_tables"])
def test_plan_matches_its_sql(request, results, data, plan):
    expected = run_sql(request.getfixturevalue(data), PLANS_WITH_SQL[plan])
    assert expected.num_rows > 0
    assert_same_rows(results[data, plan].result(), expected)
