"""Settings for the feature, split and training jobs, with the retail chain's values as defaults."""

from dataclasses import dataclass
from datetime import date

# About one in nine launches succeeds, so this weight roughly balances the two classes.
SUCCESS_WEIGHT = 8.3


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for launch eligibility, the feature window and the success label.

    Attributes:
        weeks: Number of selling weeks that become feature columns.
        percentile: Category percentile that a launch's average weekly sales must reach.
        min_months: An item must have sales more than this many months after its first sale.
        excluded_weeks: Start dates (Mondays) of weeks whose sales are excluded from features and labels.
    """

    weeks: int = 4
    percentile: float = 90
    min_months: int = 1
    excluded_weeks: tuple[date, ...] = (date(2020, 4, 27),)

    def __post_init__(self) -> None:
        _require(self.weeks >= 1, "weeks must be at least 1")
        _require(0 <= self.percentile <= 100, "percentile must lie in 0 to 100")
        _require(self.min_months >= 0, "min_months must not be negative")
        _require(
            all(week.weekday() == 0 for week in self.excluded_weeks),
            "excluded weeks are named by their Monday",
        )


@dataclass(frozen=True)
class SplitSettings:
    """Test set fraction and random seed for the train/test split."""

    test_share: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        _require(
            0 < self.test_share < 1, "test_share must lie strictly between 0 and 1"
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``max_features`` (per split) is a count or ``sqrt``."""

    num_trees: int = 10
    max_features: str = "2"
    max_depth: int = 2
    success_weight: float = SUCCESS_WEIGHT
    seed: int = 0

    def __post_init__(self) -> None:
        _require(self.num_trees >= 1, "num_trees must be at least 1")
        _require(self.max_depth >= 1, "max_depth must be at least 1")
        _require(self.success_weight > 0, "success_weight must be positive")


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter grid, trial count and cross-validation fold count for the random search."""

    num_trees: tuple[int, ...] = (5, 6, 7, 8, 9, 10)
    max_features: tuple[str, ...] = ("1", "2", "sqrt")
    max_depth: tuple[int, ...] = (1, 2)
    trials: int = 10
    folds: int = 5
    success_weight: float = SUCCESS_WEIGHT
    seed: int = 0

    def __post_init__(self) -> None:
        _require(
            all((self.num_trees, self.max_features, self.max_depth)),
            "the grid is empty",
        )
        _require(self.trials >= 1, "trials must be at least 1")
        _require(self.folds >= 2, "folds must be at least 2")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. ``min_gain`` is the minimum impurity decrease per split."""

    boosting_rounds: int = 12
    learning_rate: float = 0.3
    max_depth: int = 3
    min_gain: float = 0.0
    success_weight: float = SUCCESS_WEIGHT
    seed: int = 0
