"""Feature table profiling: distributions, value ranges, and each column's predictive power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from shelfcast.columns import LABEL, LAUNCH_ID
from shelfcast.functions.combine import quoted
from shelfcast.functions.numbers import (
    nan_to_null,
    integer_part_above,
    integer_part_below,
)
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.percentiles import exact_percentiles
from shelfcast.sources.range_contract import Bounds, RangeContract
from shelfcast.sources.scratch import materialize

QUARTILES = (25, 50, 75)
IMPURITY_TOLERANCE = 1e-12


def get_numeric_columns(features: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding the launch ID."""
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType) and field.name != LAUNCH_ID
    ]


def _as_double(name: str) -> Column:
    return nan_to_null(col(quoted(name)).cast("double"))


def _append_null_row(features: DataFrame) -> DataFrame:
    """Append an all-null row so empty tables still report every column. Statistics ignore it."""
    null_row = features.sparkSession.range(0, 1, 1, 1).select()
    return features.unionByName(null_row, allowMissingColumns=True)


def _unpivot(
    features: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format so that a single aggregation covers all columns."""
    value_columns = [_as_double(name).alias(name) for name in columns]
    return features.unpivot(list(keep), value_columns, "column_name", "value")


def profile(features: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    columns = get_numeric_columns(features)
    numeric_df = materialize(features.select([quoted(name) for name in columns]))
    unpivoted = _unpivot(_append_null_row(numeric_df), columns)
    stats = unpivoted.groupBy("column_name").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = (
        exact_percentiles(unpivoted, ["column_name"], "value", QUARTILES)
        .withColumn("percent", concat(lit("p"), col("percent").cast("int")))
        .groupBy("column_name")
        .pivot("percent", [f"p{percent}" for percent in QUARTILES])
        .max("interpolated")
    )
    return stats.join(quartiles, "column_name", "left").select(
        *stats.columns[:-1], *quartiles.columns[1:], "max_value"
    )


def infer_range_contract(features: DataFrame) -> RangeContract:
    """Infer a range contract from the observed min and max of each numeric column."""
    columns = get_numeric_columns(features)
    min_max_exprs = [
        array(F.min(_as_double(name)), F.max(_as_double(name))) for name in columns
    ]
    ranges = zip(columns, features.agg(*min_max_exprs).first())
    return RangeContract(
        {name: Bounds(*pair) for name, pair in ranges if pair[0] is not None}
    )


def compute_contract_coverage(
    features: DataFrame, contract: RangeContract, inputs: Sequence[str]
) -> DataFrame:
    """Count, for each input, the labelled launches that the contract's bounds would reject."""
    range_checks, violation_count = [], lit(0)
    for name in inputs:
        low, high = contract.bounds_of(name)
        below = integer_part_below(col(name), low)
        above = integer_part_above(col(name), high)
        violation_count += (below | above).cast("int")
        range_checks.append(
            struct(
                lit(name).alias("column_name"),
                lit(low).alias("min_allowed"),
                lit(high).alias("max_allowed"),
                col(name).alias("value"),
                below.alias("below"),
                above.alias("above"),
            )
        )
    out_of_range = col("below") | col("above")
    return (
        _append_null_row(features)
        .withColumn("reasons", violation_count)
        .select(LABEL, "reasons", inline(array(*range_checks)))
        .groupBy("column_name", "min_allowed", "max_allowed")
        .agg(
            F.min("value").alias("min_seen"),
            F.max("value").alias("max_seen"),
            count_if("below").alias("below_count"),
            count_if("above").alias("above_count"),
            count_if(out_of_range & (col(LABEL) == 1)).alias("refused_successes"),
            count_if(out_of_range & (col("reasons") == 1)).alias("only_reason_count"),
        )
    )


def _label_counts_by_value(unpivoted: DataFrame) -> DataFrame:
    """Count successes and failures per column and distinct value, with running totals."""
    counts = unpivoted.groupBy("column_name", "value").agg(
        count_if(col(LABEL) == 1).alias("successes"),
        count_if(col(LABEL) == 0).alias("failures"),
    )
    return with_running_totals(
        counts, ["column_name"], "value", ["successes", "failures"]
    )


def compute_feature_signals(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean per label, correlation with the label, and exact ROC AUC.

    AUC is defined over success/failure pairs but is derived here from running counts: a success
    is concordant with the failures below its value and tied with those at the same value.
    """
    unpivoted = _unpivot(_append_null_row(features), columns, keep=[LABEL])
    value, label = col("value"), col(LABEL)
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    stddev_product = stddev_pop(value) * stddev_pop(label)
    stats = unpivoted.groupBy("column_name").agg(
        avg(when(label == 1, value)).alias("mean_success"),
        avg(when(label == 0, value)).alias("mean_failure"),
        when(both_vary, try_divide(covar_pop(value, label), stddev_product)).alias(
            "correlation"
        ),
    )
    u_statistic = F.sum(
        col("successes") * (col("running_failures") - col("failures") / 2)
    )
    pair_count = F.sum("successes").cast("double") * F.sum("failures")
    auc_df = (
        _label_counts_by_value(unpivoted)
        .groupBy("column_name")
        .agg(try_divide(u_statistic, pair_count).alias("ranking_auc"))
    )
    return stats.join(auc_df, "column_name")


def find_best_splits(
    features: DataFrame, columns: Sequence[str], success_weight: float
) -> DataFrame:
    """Search all thresholds of each column for the lowest class-weighted Gini impurity."""

    def weighted_count(successes: Column, failures: Column) -> Column:
        return successes * float(success_weight) + failures

    def weighted_gini(successes: Column, failures: Column) -> Column:
        return (
            2.0
            * success_weight
            * successes
            * failures
            / weighted_count(successes, failures)
        )

    totals = col("total_successes"), col("total_failures")
    below = col("running_successes"), col("running_failures")
    above = totals[0] - below[0], totals[1] - below[1]
    candidate_splits = materialize(
        _label_counts_by_value(_unpivot(features, columns, keep=[LABEL]))
        .filter(above[0] + above[1] > 0)
        .select(
            "column_name",
            col("value").alias("cut_value"),
            (
                (weighted_gini(*below) + weighted_gini(*above))
                / weighted_count(*totals)
            ).alias("impurity"),
            (below[0] + below[1]).alias("below_count"),
            below[0].alias("below_successes"),
            (above[0] + above[1]).alias("above_count"),
            above[0].alias("above_successes"),
        )
    )
    # One row per input column, so it is safe to broadcast.
    min_impurity = candidate_splits.groupBy("column_name").agg(
        F.min("impurity").alias("least")
    )
    return (
        candidate_splits.join(broadcast(min_impurity), "column_name")
        .filter(col("impurity") <= col("least") + IMPURITY_TOLERANCE)
        .groupBy("column_name")
        .agg(F.min(struct(*candidate_splits.columns[1:])).alias("best"))
        .select("column_name", "best.*")
    )
