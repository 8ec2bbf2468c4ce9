"""Fit class-weighted random forests with MLlib."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from shelfcast.columns import MODEL_INPUTS
from shelfcast.learning.datasets import build_weighted_examples
from shelfcast.learning.forest import Condition, Forest, Leaf
from shelfcast.settings import ForestSettings


@dataclass(frozen=True)
class Node:
    """A tree node. For a split, ``children`` holds the left (``<=``) and right (``>``) subtrees."""

    success_share: float
    weight: float
    input_no: int = 0
    threshold: float = 0.0
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def leaves(self, path: tuple[Condition, ...] = ()) -> Iterator[Leaf]:
        """Yield the leaves of this subtree, given the decision path to this node."""
        if not self.children:
            yield Leaf(path, self.success_share)
        for above, child in zip((False, True), self.children):
            yield from child.leaves(
                (*path, Condition(self.input_no, above, self.threshold))
            )

    def splits(self) -> Iterator["Node"]:
        """Yield the internal nodes of this subtree in pre-order."""
        if self.children:
            yield self
        for child in self.children:
            yield from child.splits()


@dataclass(frozen=True)
class GrownTrees:
    """The trees of a fitted model, including internal node statistics."""

    roots: tuple[Node, ...]
    inputs: tuple[str, ...]

    @classmethod
    def of(
        cls, model: RandomForestClassificationModel, inputs: Sequence[str]
    ) -> "GrownTrees":
        """Extract the trees from an MLlib model."""
        roots = (_copy_node(tree.rootNode()) for tree in model._java_obj.trees())
        return cls(tuple(roots), tuple(inputs))

    def forest(self) -> Forest:
        """Convert the trees to a `Forest` for scoring."""
        return Forest(tuple(tuple(root.leaves()) for root in self.roots), self.inputs)

    def input_importance(self) -> list[dict[str, Any]]:
        """Return each feature's split count, importance and rank.

        Importance is the mean decrease in impurity, normalized per tree.
        """
        split_counts = np.zeros(len(self.inputs), dtype=int)
        tree_importances = []
        for root in self.roots:
            impurity_decrease = np.zeros(len(self.inputs))
            for node in root.splits():
                split_counts[node.input_no - 1] += 1
                impurity_decrease[node.input_no - 1] += node.gain * node.weight
            if impurity_decrease.any():
                tree_importances.append(impurity_decrease / impurity_decrease.sum())
        importance = (
            np.mean(tree_importances, axis=0)
            if tree_importances
            else np.zeros(len(self.inputs))
        )
        ranks = np.argsort(np.argsort(-importance, kind="stable")) + 1
        return [
            {
                "column_name": name,
                "input_no": i + 1,
                "split_count": int(split_counts[i]),
                "importance": float(importance[i]),
                "importance_rank": int(ranks[i]),
            }
            for i, name in enumerate(self.inputs)
        ]


def _copy_node(java_node: Any) -> Node:
    """Recursively copy a JVM tree node, since PySpark does not expose tree nodes."""
    stats = java_node.impurityStats()
    probability = stats.prob(1.0)
    weight = stats.count()
    if java_node.numDescendants() == 0:
        return Node(probability, weight)
    split = java_node.split()
    children = (_copy_node(java_node.leftChild()), _copy_node(java_node.rightChild()))
    return Node(
        probability,
        weight,
        split.featureIndex() + 1,
        split.threshold(),
        java_node.gain(),
        children,
    )


def resolve_max_features(max_features: str, input_count: int) -> int:
    """Resolve ``max_features`` to a count. ``sqrt`` rounds down, whereas MLlib rounds up."""
    requested = math.isqrt(input_count) if max_features == "sqrt" else int(max_features)
    return min(requested, input_count)


def fit_model(
    train_df: DataFrame, settings: ForestSettings, inputs: Sequence[str] = MODEL_INPUTS
) -> RandomForestClassificationModel:
    """Fit a random forest using Gini impurity and bootstrap sampling.

    ``train_df`` should be prepared with `repartition_deterministically`.
    """
    classifier = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(
            resolve_max_features(settings.max_features, len(inputs))
        ),
        weightCol="weight",
        seed=settings.seed,
    )
    return classifier.fit(
        build_weighted_examples(train_df, inputs, settings.success_weight)
    )


def fit_trees(
    train_df: DataFrame, settings: ForestSettings, inputs: Sequence[str] = MODEL_INPUTS
) -> GrownTrees:
    """Run `fit_model` and return the trees, including their internal nodes."""
    return GrownTrees.of(fit_model(train_df, settings, inputs), inputs)


def fit_forest(
    train_df: DataFrame, settings: ForestSettings, inputs: Sequence[str] = MODEL_INPUTS
) -> Forest:
    """Run `fit_model` and return a `Forest` for scoring."""
    return fit_trees(train_df, settings, inputs).forest()
