"""Evaluation metrics for predictions against labels. All metrics are unweighted."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfcast.columns import LABEL
from shelfcast.functions.numbers import total
from shelfcast.learning.forest import Forest, classify
from shelfcast.sources.tables import create_small_dataframe

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
METRICS = ("accuracy", "roc_auc")

# A score within this tolerance of a cutoff is treated as equal to it, not above it.
CUTOFF_TOLERANCE = 1e-12


def accuracy(tp, fp, tn, fn):
    """Return the fraction of correct predictions. Accepts columns or NumPy arrays."""
    return (tp + tn) / (tp + fp + tn + fn)


def roc_auc(tp, fp, tn, fn):
    """Return the ROC AUC of 0/1 predictions (mean class recall). Accepts columns or arrays."""
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def _confusion_counts(prediction: Column, row_count: Column) -> list[Column]:
    return [
        total(when((col(LABEL) == label) & (prediction == predicted), row_count)).alias(
            cell
        )
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def evaluate(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute row, positive and confusion counts and `METRICS` (null if undefined) per group."""
    tp, fp, tn, fn = counts = [col(cell) for cell in CONFUSION_CELLS]
    return (
        predictions.groupBy(*group_cols)
        .agg(*_confusion_counts(col("prediction"), lit(1)))
        .select(
            *group_cols,
            (tp + fp + tn + fn).alias("row_count"),
            (tp + fn).alias("positives"),
            *CONFUSION_CELLS,
            when(tp + fp + tn + fn > 0, accuracy(*counts)).alias("accuracy"),
            when((tp + fn > 0) & (tn + fp > 0), roc_auc(*counts)).alias("roc_auc"),
        )
    )


def extract_metrics(result: Mapping | Row) -> dict[str, float | None]:
    """Extract the `METRICS` from one row returned by `evaluate`."""
    return {name: result[name] for name in METRICS}


def predict_with_forests(
    features: DataFrame, forests: Mapping[object, Forest], key_col: str
) -> DataFrame:
    """Score each row with several forests in one pass. ``key_col`` holds the forest's key."""
    scores = [
        struct(lit(key).alias(key_col), forest.score().alias("score"))
        for key, forest in forests.items()
    ]
    scored = features.select("*", inline(array(*scores)))
    return scored.withColumn("prediction", classify(col("score")))


def compute_leaf_outcomes(features: DataFrame, forest: Forest) -> DataFrame:
    """Return each leaf's rule, stored success share, launch count and observed success rate."""
    leaves = create_small_dataframe(
        features.sparkSession,
        [
            {
                "tree_no": tree_no,
                "leaf_no": leaf_no,
                "rule": forest.rule(leaf),
                **leaf._asdict(),
            }
            for tree_no, tree in enumerate(forest.trees, start=1)
            for leaf_no, leaf in enumerate(tree, start=1)
        ],
        "tree_no int, leaf_no int, rule string, success_share double",
    )
    leaf_stats = (
        features.select(
            LABEL, posexplode(forest.leaf_numbers()).alias("place", "leaf_no")
        )
        .groupBy((col("place") + 1).alias("tree_no"), "leaf_no")
        .agg(count("*").alias("launch_count"), avg(LABEL).alias("success_rate"))
    )
    return leaves.join(leaf_stats, ["tree_no", "leaf_no"], "left").fillna(
        {"launch_count": 0}
    )


def compute_cutoff_curve(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute the confusion counts and rates for every cutoff from 0 to 100 percent.

    Rows are pre-aggregated by the number of cutoffs their score exceeds, so only those counts are
    exploded across the cutoffs, rather than the input rows.
    """
    cutoffs_exceeded = ceil((col("score") - CUTOFF_TOLERANCE) * 100)
    prediction = (col("cutoff_pct") < col("exceeded")).cast("int")
    tp, fp, tn, fn = (col(cell) for cell in CONFUSION_CELLS)
    return (
        scored.groupBy(group_col, LABEL, cutoffs_exceeded.alias("exceeded"))
        .count()
        .withColumn("cutoff_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(group_col, "cutoff_pct")
        .agg(*_confusion_counts(prediction, col("count")))
        .withColumns(
            {
                "precision_rate": try_divide(tp, tp + fp),
                "recall_rate": try_divide(tp, tp + fn),
                "false_positive_rate": try_divide(fp, fp + tn),
            }
        )
    )


def compute_bootstrap_intervals(
    results: DataFrame,
    num_resamples: int,
    seed: int,
    percentiles: Sequence[float] = (2.5, 97.5),
) -> DataFrame:
    """Compute bootstrap confidence intervals from `evaluate` results grouped by ``model_name``.

    The metrics depend only on the four confusion counts, which follow a multinomial distribution
    when n rows are sampled with replacement. Sampling from that distribution is equivalent to
    resampling the table, so the table is read only once regardless of the number of resamples.
    """
    rows = []
    for result in results.collect():
        counts = np.array([result[cell] for cell in CONFUSION_CELLS])
        resampled_counts = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / max(counts.sum(), 1), num_resamples
        )
        for name, metric in zip(METRICS, (accuracy, roc_auc)):
            with np.errstate(invalid="ignore"):
                values = metric(*resampled_counts.T)
            values = values[~np.isnan(values)]
            bounds = (
                np.percentile(values, percentiles).tolist()
                if values.size
                else [None, None]
            )
            rows.append(
                {
                    "model_name": result.model_name,
                    "metric": name,
                    "estimate": result[name],
                }
                | dict(zip(("lower_bound", "upper_bound"), bounds))
            )
    return create_small_dataframe(
        results.sparkSession,
        rows,
        "model_name string, metric string, estimate double, lower_bound double, upper_bound double",
    )
