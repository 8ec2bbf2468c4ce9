"""Reports on the scoring request log: rejections, input drift and model agreement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    ln,
    zip_with,
)

from shelfcast.columns import MODEL_INPUTS, WEEK, request_name
from shelfcast.functions.dates import utc_date, week_start
from shelfcast.learning.forest import Forest, classify
from shelfcast.operators import validation
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.percentiles import exact_percentiles
from shelfcast.sources.range_contract import RangeContract
from shelfcast.sources.scratch import materialize

DAY_AND_CHANNEL = ("received_date", "channel")
DRIFT_BINS = 10
# Additive smoothing for bin counts, so that an empty bin has a non-zero proportion.
BIN_SMOOTHING = 0.5


def _with_received_date(requests: DataFrame) -> DataFrame:
    return requests.withColumn("received_date", utc_date(col("received_at")))


def count_daily_rejections(requests: DataFrame, contract: RangeContract) -> DataFrame:
    """Count rejections per day, channel, reason and field, with the channel's daily total."""
    validated = validation.validate(validation.deduplicate_requests(requests), contract)
    # Field names are client-supplied, so the number of groups per day is unbounded.
    status_counts = materialize(
        _with_received_date(validated)
        .fillna({"failed_column": ""})
        .groupBy(*DAY_AND_CHANNEL, "status", "failed_column")
        .agg(count("*").alias("rejected_count"))
    )
    daily_totals = status_counts.groupBy(*DAY_AND_CHANNEL).agg(
        F.sum("rejected_count").alias("request_count")
    )
    return (
        join_lookup(status_counts, daily_totals, DAY_AND_CHANNEL, "request_count")
        .filter(col("status") != validation.OK)
        .withColumn("rejected_share", col("rejected_count") / col("request_count"))
    )


def compare_contracts(
    requests: DataFrame, current: RangeContract, proposed: RangeContract
) -> DataFrame:
    """Count each channel's requests by their status under two contracts, parsing them once."""
    validated = validation.with_inputs(validation.deduplicate_requests(requests))
    for status_col, contract in (
        ("current_status", current),
        ("proposed_status", proposed),
    ):
        validated = validation.validate_fields(validated, contract).withColumnRenamed(
            "status", status_col
        )
    return validated.groupBy("channel", "current_status", "proposed_status").agg(
        count("*").alias("request_count")
    )


def compute_model_agreement(
    requests: DataFrame, live: Forest, candidate: Forest, contract: RangeContract
) -> DataFrame:
    """Replay accepted requests through two forests and compare predictions per day and channel."""
    inputs = list(dict.fromkeys(live.inputs + candidate.inputs))
    scored = (
        validation.validate(validation.deduplicate_requests(requests), contract, inputs)
        .filter(col("status") == validation.OK)
        .withColumns({"live": live.score(), "candidate": candidate.score()})
    )
    live_positive, candidate_positive = (
        classify(col(name)) == 1 for name in ("live", "candidate")
    )
    return (
        _with_received_date(scored)
        .groupBy(*DAY_AND_CHANNEL)
        .agg(
            count("*").alias("request_count"),
            count_if(live_positive & candidate_positive).alias("both_count"),
            count_if(live_positive & ~candidate_positive).alias("live_only"),
            count_if(~live_positive & candidate_positive).alias("candidate_only"),
            count_if(~live_positive & ~candidate_positive).alias("neither_count"),
            avg(F.abs(col("live") - col("candidate"))).alias("mean_score_gap"),
        )
    )


def compute_input_drift(
    requests: DataFrame, training: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each input's weekly population stability index (PSI), binned by training deciles."""
    deciles = exact_percentiles(
        training.unpivot([], list(inputs), "column_name", "value"),
        ["column_name"],
        "value",
        [100 * step / DRIFT_BINS for step in range(1, DRIFT_BINS)],
    )
    bin_edges: dict[str, list[float]] = {name: [] for name in inputs}
    for name, edge in deciles.select("column_name", "nearest_rank").collect():
        bin_edges[name].append(edge)

    parsed = validation.with_inputs(validation.deduplicate_requests(requests), inputs)
    requests_with_week = parsed.withColumn(
        WEEK, week_start(utc_date(col("received_at")))
    )
    # One row per input, so it is safe to broadcast.
    baseline = _compute_bin_proportions(training, bin_edges).select(
        "field_name", col("shares").alias("expected")
    )
    psi_terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    return (
        _compute_bin_proportions(requests_with_week, bin_edges, by=[WEEK])
        .join(broadcast(baseline), "field_name")
        .select(
            WEEK,
            "field_name",
            "value_count",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
        )
    )


def _compute_bin_proportions(
    df: DataFrame, bin_edges: Mapping[str, Sequence[float]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the smoothed proportion of each input's non-null values in each bin."""

    def bin_index(name: str) -> Column:
        above_edge_exprs = [
            f"int({name} > double('{edge!r}'))" for edge in bin_edges[name]
        ]
        return expr(" + ".join(above_edge_exprs) or "int(null)")

    bin_cols = [bin_index(name).alias(request_name(name)) for name in bin_edges]
    smoothed_total = count("*") + BIN_SMOOTHING * DRIFT_BINS
    proportions = [
        (count_if(col("bin") == i) + BIN_SMOOTHING) / smoothed_total
        for i in range(DRIFT_BINS)
    ]
    return (
        df.unpivot(list(by), bin_cols, "field_name", "bin")
        .filter(col("bin").isNotNull())
        .groupBy(*by, "field_name")
        .agg(count("*").alias("value_count"), array(*proportions).alias("shares"))
    )
