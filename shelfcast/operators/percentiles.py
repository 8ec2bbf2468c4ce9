"""Exact percentiles for groups that are too large for a single task.

Spark's built-in ``percentile`` keeps all of a group's values in one buffer. Here, a first pass
computes a quantile sketch per group, which bounds each requested percentile to a narrow band of
ranks. A second pass keeps the distinct values inside the bands and only counts the values between
them. Both passes aggregate before the shuffle.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    lit,
    nanvl,
    percentile_approx,
    raise_error,
    when,
)

from shelfcast.functions.combine import any_of
from shelfcast.operators.lookup import join_lookup

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[float]
) -> DataFrame:
    """Compute exact percentiles of a column's non-null values per group. Scans ``rows`` twice.

    Returns one row per group and ``percent``, with ``value_count``. Among n values in ascending
    order, the percentile is at the zero-based position ``percent * (n - 1) / 100``:

    - ``interpolated`` is the linear interpolation between the two values around that position.
    - ``ceiling`` is the upper of those two values. A value in the group reaches the percentile if
      and only if it reaches ``ceiling``, so comparing against it avoids floating-point error.
    - ``nearest_rank`` is the smallest value with at least ``percent`` of the values at or below it.
    """
    percentiles = sorted(set(percentiles))
    values = rows.select(*keys, col(value).cast("double").alias("value"))
    runs = _build_ranked_runs(
        values.filter(col("value").isNotNull()), keys, percentiles
    )

    count = col("value_count")
    fraction = col("percent") * lit(Decimal("0.01"))
    position = fraction * (count - 1)
    decimal_percentiles = array(
        *[lit(Decimal(str(p))).cast("decimal(9,6)") for p in percentiles]
    )
    bounds = (
        runs.withColumn("percent", explode(decimal_percentiles))
        .groupBy(*keys, "percent", "value_count")
        .agg(
            _value_at_rank(floor(position)).alias("floor"),
            _value_at_rank(ceil(position)).alias("ceiling"),
        )
    )
    low, high = col("floor"), col("ceiling")
    interpolated = low + (high - low) * (position % 1).cast("double")
    return bounds.select(
        *keys,
        col("percent").cast("double"),
        "value_count",
        when(low == high, low).otherwise(interpolated).alias("interpolated"),
        "ceiling",
        when(floor(position) + 1 >= fraction * count, low)
        .otherwise(high)
        .alias("nearest_rank"),
    )


def _build_ranked_runs(
    values: DataFrame, keys: Sequence[str], percentiles: list[float]
) -> DataFrame:
    """Split each group's sorted values into runs: one per distinct in-band value, one per gap."""
    value = col("value")
    margin = 2 / SKETCH_ACCURACY
    band_quantiles = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles
        for offset in (-margin, margin)
    ]
    sketches = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        percentile_approx(
            nanvl(value, lit(float("inf"))), band_quantiles, SKETCH_ACCURACY
        ).alias("fences"),
    )
    bands = [
        (col("fences")[i], col("fences")[i + 1])
        for i in range(0, len(band_quantiles), 2)
    ]
    bands_below = sum((value > high).cast("int") for _, high in bands)
    in_band_value = when(any_of(value.between(low, high) for low, high in bands), value)
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("least")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(values, sketches, keys, "value_count")
        .groupBy(
            *keys,
            "value_count",
            bands_below.alias("gap"),
            in_band_value.alias("banded"),
        )
        .agg(
            F.count("*").alias("length"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .withColumn("last_rank", F.sum("length").over(cumulative_window) - 1)
        .withColumn("first_rank", col("last_rank") - col("length") + 1)
    )


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression that selects the value at ``rank`` from a group's runs.

    The sketch's error bound puts every requested rank inside a band or adjacent to one, that is,
    at the edge of a gap. If that assumption is violated, the expression raises an error rather
    than returning a wrong value.
    """
    first_rank = col("first_rank")
    last_rank = col("last_rank")
    value = (
        when((rank == first_rank) | (col("least") == col("most")), col("least"))
        .when(rank == last_rank, col("most"))
        .otherwise(raise_error("the percentile sketch exceeded its error bound"))
    )
    return F.max(when(rank.between(first_rank, last_rank), value))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return each group's keys and the exact median of a column as ``output_col``."""
    return exact_percentiles(rows, keys, value, [50]).select(
        *keys, col("interpolated").alias(output_col)
    )
