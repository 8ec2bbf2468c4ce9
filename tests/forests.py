"""Test helpers that generate random forests and provide a reference scoring implementation."""

import random
from statistics import fmean

from shelfcast.learning.forest import Condition, Forest, Leaf


def make_random_forest(num_trees, depth, features):
    """Build a forest of perfect binary trees with random thresholds from 0 to 1 in steps of 0.1."""
    rng = random.Random(0)

    def build_leaves(path):
        if len(path) == depth:
            return [Leaf(path, rng.random())]
        feature_number = rng.randint(1, len(features))
        threshold = rng.randint(0, 10) / 10
        conditions = [
            Condition(feature_number, above, threshold) for above in (False, True)
        ]
        return [
            leaf
            for condition in conditions
            for leaf in build_leaves((*path, condition))
        ]

    return Forest(
        tuple(tuple(build_leaves(())) for _ in range(num_trees)), tuple(features)
    )


def compute_reference_score(forest, feature_values):
    return fmean(
        leaf.success_share
        for tree in forest.trees
        for leaf in tree
        if all(
            (feature_values[number - 1] > threshold) == above
            for number, above, threshold in leaf.conditions
        )
    )
