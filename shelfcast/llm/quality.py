"""A text quality classifier trained with positive-unlabelled (PU) learning.

Training uses trusted (positive) texts and unlabelled texts, and needs no negative examples. The
class prior of the unlabelled set comes from best-bin estimation (Garg et al., NeurIPS 2021). A
linear model then minimises the non-negative PU risk of Kiryo et al. (NeurIPS 2017).
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from shelfcast.llm.batches import map_texts
from shelfcast.operators.sampling import hash_sample
from shelfcast.sources.scratch import materialize

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
NUM_WORD_FEATURES = 8
NUM_FEATURES = len(BYTE_CLASSES) + NUM_WORD_FEATURES
SHORT_WORD_BYTES = 3
PRIOR_CONFIDENCE = 0.9

# Maps margins to the mean loss against the negative label and its gradient w.r.t. each margin.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Attributes:
        sample_rows: Maximum sample size, applied separately to positive and unlabelled texts.
        prior: Fraction of positives among the unlabelled texts. Estimated if not set.
        ridge: L2 regularisation strength, relative to the loss summed over the positive texts.
    """

    sample_rows: int = 20_000
    prior: float | None = None
    ridge: float = 1.0
    steps: int = 300
    learning_rate: float = 0.05
    seed: int = 0


def _extract_word_features(text: bytes) -> list[float]:
    """Compute features for word count, word length, and word, trigram and line repetition."""
    words = text.split()
    if not words:
        return [0.0] * NUM_WORD_FEATURES
    counts, lines = Counter(words), text.splitlines()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_trigrams = max(len(words) - 2, 0)
    return [
        math.log(len(words)),
        math.log(lengths.sum() / len(words)),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        1 - len(counts) / len(words),
        (max(counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `NUM_FEATURES` language-independent surface statistics per full text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    class_counts = np.column_stack(
        [histogram[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES]
    )
    class_fractions = class_counts / np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    return np.hstack(
        [class_fractions, [_extract_word_features(text) for text in encoded]]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _logistic_loss(margin: np.ndarray) -> tuple[float, np.ndarray]:
    return np.logaddexp(0, margin).mean(), _sigmoid(margin) / len(margin)


def _sigmoid_loss(margin: np.ndarray) -> tuple[float, np.ndarray]:
    scores = _sigmoid(margin)
    return scores.mean(), scores * (1 - scores) / len(margin)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `extract_text_features`, and the class prior used to fit it."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1], higher for texts like the positives. Null is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (extract_text_features(texts) * self.weights).sum(axis=1)
                    + self.bias
                )
            )

        return map_texts(text, score_batch, "double")


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    num_positives: int,
    settings: QualitySettings,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The last weight is the unregularised bias."""
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, settings.steps + 1):
        grad = gradient_fn(weights) + settings.ridge / num_positives * np.append(
            weights[:-1], 0
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        weights = (
            weights - settings.learning_rate * (1 - step / settings.steps) * direction
        )
    return weights


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Fit positive vs. unlabelled logistic regression, which ranks positives above negatives."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-(positives @ weights)) @ positives / len(positives)
        return (
            _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
        )

    return _optimize_adam(
        compute_gradient, np.zeros(positives.shape[1]), len(positives), settings
    )


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows by best-bin estimation.

    For any threshold, the ratio of the unlabelled tail fraction to the positive tail fraction is
    at least the prior, with equality when no negatives remain in the tail. The threshold with the
    lowest upper confidence bound is used.
    """
    thresholds = np.unique(positive_scores)
    samples = (positive_scores, unlabelled_scores)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in samples
    )
    slack = sum(
        math.sqrt(math.log(4 / (1 - PRIOR_CONFIDENCE)) / (2 * len(scores)))
        for scores in samples
    )
    best_idx = np.argmin((unlabelled_tail + slack) / positive_tail)
    return min(float(unlabelled_tail[best_idx] / positive_tail[best_idx]), 1.0)


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Minimise ``prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))``.

    R+ and R- are the mean losses against the positive and negative labels. The logistic loss is
    optimised first because its gradient does not vanish on atypical positives. The sigmoid loss,
    a closer approximation of the 0-1 loss, then refines the decision boundary.
    """
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), 0.01)
    positives, unlabelled = (
        np.column_stack([(features - mean) / std, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    initial_weights = _fit_logistic_regression(positives, unlabelled, settings)
    prior = settings.prior or estimate_prior(
        positives @ initial_weights, unlabelled @ initial_weights
    )

    def compute_gradient(loss_fn: LossFunction, weights: np.ndarray) -> np.ndarray:
        _, grad_as_positive = loss_fn(-(positives @ weights))
        risk_as_negative, grad_as_negative = loss_fn(positives @ weights)
        unlabelled_risk, unlabelled_grad = loss_fn(unlabelled @ weights)
        if unlabelled_risk < prior * risk_as_negative:
            return -prior * grad_as_positive @ positives
        return (
            unlabelled_grad @ unlabelled
            - prior * (grad_as_positive + grad_as_negative) @ positives
        )

    params = initial_weights
    for loss_fn in (_logistic_loss, _sigmoid_loss):
        params = _optimize_adam(
            partial(compute_gradient, loss_fn), params, len(positives), settings
        )
    *weights, bias = params
    return QualityModel(weights / std, float(bias - (weights / std) @ mean), prior)


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit on a positive sample of ``docs`` in ``trusted_ids`` and an unlabelled sample of all docs.

    Only ``doc_id`` and ``text`` are read, and only the sampled texts' features are collected to the
    driver. Rows are deduplicated, rows with a null id are not sampled, and null text is treated as
    empty. Without positives there is no basis for rejecting a text, so every score is 0.5.
    """

    def sample_ids(df: DataFrame, is_trusted: bool) -> DataFrame:
        sample = hash_sample(
            df.select("doc_id").dropna(), settings.sample_rows, settings.seed
        )
        return sample.withColumn("trusted", lit(is_trusted))

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    matched_ids = trusted_ids.select("doc_id").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_ids = sample_ids(materialize(matched_ids), True).union(
        sample_ids(docs, False)
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .select(
            "trusted",
            "doc_id",
            map_texts("text", featurize, "array<double>").alias("features"),
        )
        .groupBy("trusted", "doc_id")
        .agg(F.min("features").alias("features"))
    )
    sample = features_df.toArrow().sort_by("doc_id")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    is_trusted = sample["trusted"].to_numpy()
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros(NUM_FEATURES), 0.0, 0.5)
    return fit_positive_unlabelled(
        features[is_trusted], features[~is_trusted], settings
    )
