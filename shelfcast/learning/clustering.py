"""K-means clustering of launches by early sales profile, such as rising, flat or declining."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
)

from shelfcast.columns import LABEL
from shelfcast.functions.combine import all_of
from shelfcast.learning.datasets import (
    fit_in_parallel,
    repartition_deterministically,
    build_input_assembler,
)

MAX_ITERATIONS = 1000
NUM_RESTARTS = 3
# Round the means so that floating-point summation order across tasks does not change the output.
MEAN_PRECISION = 12


def compute_sales_profiles(
    features: DataFrame, key: str, week_cols: Sequence[str]
) -> DataFrame:
    """Compute each week's share of total units, for launches with sales in every given week."""
    total_units = sum(col(week) for week in week_cols)
    return features.filter(all_of(col(week) > 0 for week in week_cols)).select(
        key, LABEL, *[(col(week) / total_units).alias(week) for week in week_cols]
    )


def assign_clusters(
    profiles: DataFrame,
    key: str,
    week_cols: Sequence[str],
    num_clusters: int,
    seed: int,
) -> DataFrame:
    """Add a 1-based k-means ``cluster_no`` column.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = repartition_deterministically(profiles, key)
    profile = array(*week_cols)
    distinct_profiles = sorted(
        row[0] for row in profiles.select(profile).distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        centroids = lit(distinct_profiles).cast("array<array<double>>")
        return profiles.withColumn(
            "cluster_no", array_position(centroids, profile).cast("int")
        )

    vectors = build_input_assembler(week_cols).transform(profiles)
    models = fit_in_parallel(
        profiles.sparkSession,
        lambda restart: KMeans(
            k=num_clusters, seed=seed + restart, maxIter=MAX_ITERATIONS
        ).fit(vectors),
        range(NUM_RESTARTS),
    )
    converged = [model for model in models if model.summary.numIter < MAX_ITERATIONS]
    if not converged:
        raise RuntimeError(f"k-means did not converge in {MAX_ITERATIONS} iterations")
    # A poor initialization can waste a cluster on outliers or leave it empty, so pick the
    # lowest-cost model with no empty clusters.
    for model in sorted(
        converged, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ):
        assignments = model.transform(vectors).select(
            *profiles.columns, (col("prediction") + 1).alias("cluster_no")
        )
        if assignments.select("cluster_no").distinct().count() == num_clusters:
            return assignments
    raise RuntimeError(f"the shapes are too alike to fill {num_clusters} clusters")


def summarize_clusters(assignments: DataFrame, week_cols: Sequence[str]) -> DataFrame:
    """Compute the centroid, size and success rate of each cluster."""
    return assignments.groupBy("cluster_no").agg(
        array(*[F.round(avg(week), MEAN_PRECISION) for week in week_cols]).alias(
            "mean_shape"
        ),
        count("*").alias("launch_count"),
        avg(LABEL).alias("success_rate"),
    )


def with_centroid_distance(
    assignments: DataFrame, summary: DataFrame, week_cols: Sequence[str]
) -> DataFrame:
    """Add the Euclidean ``distance`` from each profile to its cluster centroid."""
    diffs = [col(week) - col("mean_shape")[i] for i, week in enumerate(week_cols)]
    # The summary has one row per cluster, so it is safe to broadcast.
    return assignments.join(broadcast(summary), "cluster_no").select(
        *assignments.columns, sqrt(sum(diff * diff for diff in diffs)).alias("distance")
    )
