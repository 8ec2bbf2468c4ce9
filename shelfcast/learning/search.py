"""Random forest hyperparameter tuning using randomized search with cross-validation."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from shelfcast.columns import LABEL, MODEL_INPUTS
from shelfcast.functions.combine import first_match
from shelfcast.learning.datasets import fit_in_parallel
from shelfcast.learning.forest import Forest, classify
from shelfcast.learning.training import fit_forest
from shelfcast.settings import ForestSettings, SearchSettings


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination, numbered from 1, with its accuracy on each validation fold."""

    number: int
    settings: ForestSettings
    fold_accuracy: tuple[float, ...]

    @property
    def mean_accuracy(self) -> float:
        """Mean accuracy across folds, used to rank trials."""
        return fmean(self.fold_accuracy)


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial, and its forest refitted on the full training set."""

    trials: tuple[Trial, ...]
    best: Trial
    forest: Forest


def sample_param_grid(search: SearchSettings) -> list[ForestSettings]:
    """Sample hyperparameter combinations from the grid without replacement."""
    grid = [
        ForestSettings(*params, success_weight=search.success_weight, seed=search.seed)
        for params in product(
            search.num_trees, map(str, search.max_features), search.max_depth
        )
    ]
    return random.Random(search.seed).sample(grid, min(search.trials, len(grid)))


def run_random_search(
    train_df: DataFrame, search: SearchSettings, inputs: Sequence[str] = MODEL_INPUTS
) -> SearchResult:
    """Cross-validate the sampled hyperparameters and refit the best on the full training set.

    Each candidate is fitted once per fold. ``train_df`` must be deterministically partitioned and
    have a ``fold`` column.
    """
    spark = train_df.sparkSession
    candidates = sample_param_grid(search)
    folds = range(search.folds)

    def fit_candidate(task: tuple[ForestSettings, int]) -> Forest:
        params, fold = task
        return fit_forest(train_df.filter(col("fold") != fold), params, inputs)

    tasks = list(product(candidates, folds))
    forests = dict(zip(tasks, fit_in_parallel(spark, fit_candidate, tasks)))

    def evaluate_fold(fold: int) -> Sequence[float]:
        validation_df = train_df.filter(col("fold") == fold)
        return _compute_accuracies(
            validation_df, [forests[params, fold] for params in candidates]
        )

    candidate_accuracies = zip(*fit_in_parallel(spark, evaluate_fold, folds))
    trials = tuple(
        Trial(number, params, accuracies)
        for number, (params, accuracies) in enumerate(
            zip(candidates, candidate_accuracies), start=1
        )
    )
    best = max(trials, key=lambda trial: (trial.mean_accuracy, -trial.number))
    return SearchResult(trials, best, fit_forest(train_df, best.settings, inputs))


def _compute_accuracies(
    validation_df: DataFrame, forests: Sequence[Forest]
) -> Sequence[float]:
    correct_flags = [
        (forest.prediction() == col(LABEL)).cast("int") for forest in forests
    ]
    scores = validation_df.agg(
        *[avg(flag).alias(f"forest_{i}") for i, flag in enumerate(correct_flags)]
    ).first()
    if None in tuple(scores):
        raise ValueError("there are fewer training rows than folds")
    return scores


def out_of_fold_predictions(
    df: DataFrame, train_df: DataFrame, num_folds: int, settings: ForestSettings
) -> DataFrame:
    """Score each row that has a ``fold`` with a forest fitted on the other training folds."""
    forests = fit_in_parallel(
        df.sparkSession,
        lambda fold: fit_forest(train_df.filter(col("fold") != fold), settings),
        range(num_folds),
    )
    score = first_match(
        (col("fold") == i, forest.score()) for i, forest in enumerate(forests)
    )
    return df.withColumn("score", score).withColumn(
        "prediction", classify(col("score"))
    )
