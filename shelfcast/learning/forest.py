"""A fitted random forest, stored as leaves and scored with a single Spark expression.

Scoring requires no join, shuffle or Python worker, and also works on streaming DataFrames.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    expr,
    lit,
    sequence,
    transform,
    when,
)

from shelfcast.columns import MODEL_INPUTS
from shelfcast.functions.combine import constant, quoted

# Forests with up to this many leaves are inlined as SQL, which is fastest. Larger forests are
# traversed as array literals, which keeps the query plan size independent of the forest size.
MAX_INLINE_LEAVES = 256


class Condition(NamedTuple):
    """Split predicate ``(value > threshold) == above`` on the feature at 1-based ``input_no``."""

    input_no: int
    above: bool
    threshold: float


class Leaf(NamedTuple):
    """A leaf's decision path and its predicted probability of success."""

    conditions: tuple[Condition, ...]
    success_share: float


Tree = tuple[Leaf, ...]


class _Node(NamedTuple):
    """A flattened tree node: feature index, threshold and the indices of its two children.

    A leaf stores its probability in ``value`` and points to itself.
    """

    place: int
    value: float | None
    below: int
    above: int


def classify(score: Column) -> Column:
    """Return 1 if the probability of success is above 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


@dataclass(frozen=True)
class Forest:
    """Decision trees over the feature columns ``inputs``. A row matches exactly one leaf per tree."""

    trees: tuple[Tree, ...]
    inputs: tuple[str, ...] = MODEL_INPUTS

    def score(self) -> Column:
        """Return the mean leaf probability across trees, or null if any feature is null."""
        # Use SQL strings, since building hundreds of Columns costs one JVM call each.
        has_all_inputs = expr(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in self.inputs)
        )
        if sum(map(len, self.trees)) <= MAX_INLINE_LEAVES:
            probability_sum = expr(
                _balanced_sum_sql([self._tree_sql(tree) for tree in self.trees])
            )
        else:
            probability_sum = aggregate(self._walk(), lit(0.0), lambda acc, x: acc + x)
        return when(has_all_inputs, probability_sum / len(self.trees))

    def prediction(self) -> Column:
        """Return the predicted class, 0 or 1."""
        return classify(self.score())

    def leaf_numbers(self) -> Column:
        """Return an array with the 1-based index of the leaf a row reaches in each tree."""
        numbered_trees = tuple(
            tuple(
                Leaf(leaf.conditions, leaf_no)
                for leaf_no, leaf in enumerate(tree, start=1)
            )
            for tree in self.trees
        )
        return Forest(numbered_trees, self.inputs)._walk().cast("array<int>")

    def rule(self, leaf: Leaf) -> str:
        """Format a leaf's decision path as a rule, e.g. ``quantity_sold_week1 > 1800.5``."""
        return " and ".join(
            f"{self.inputs[input_no - 1]} {'>' if above else '<='} {threshold}"
            for input_no, above, threshold in leaf.conditions
        )

    def _tree_sql(self, leaves: Sequence[Leaf]) -> str:
        """Compile leaves to nested SQL ``if`` calls, so a row evaluates only the splits on its path."""
        if not leaves:
            return "NULL"
        if not leaves[0].conditions:
            return f"double('{leaves[0].success_share!r}')"
        input_no, threshold, branches = _most_common_split(leaves)
        left_sql, right_sql = map(self._tree_sql, branches)
        return f"if({quoted(self.inputs[input_no - 1])} > double('{threshold!r}'), {right_sql}, {left_sql})"

    @cached_property
    def _nodes(self) -> tuple[list[_Node], int]:
        """The nodes of all trees in breadth-first order, and the number of levels."""
        nodes, level, num_levels = [], list(self.trees), 0
        while level:
            next_level = []
            next_offset = len(nodes) + len(level)
            for leaves in level:
                if leaves and leaves[0].conditions:
                    input_no, threshold, branches = _most_common_split(leaves)
                    left_idx = next_offset + len(next_level)
                    nodes.append(_Node(input_no - 1, threshold, left_idx, left_idx + 1))
                    next_level += branches
                else:
                    probability = leaves[0].success_share if leaves else None
                    nodes.append(_Node(0, probability, len(nodes), len(nodes)))
            level, num_levels = next_level, num_levels + 1
        return nodes, num_levels

    def _walk(self) -> Column:
        """Traverse `_nodes` and return an array with the row's leaf probability for each tree."""
        nodes, num_levels = self._nodes
        types = ("array<int>", "array<double>", "array<int>", "array<int>")
        feature_idx, node_values, left, right = map(constant, zip(*nodes), types)
        roots = sequence(lit(0), lit(len(self.trees) - 1))
        steps = array_repeat(lit(0), num_levels - 1)

        def traverse_trees(row: Column) -> Column:
            def descend(node_idx: Column, _: Column) -> Column:
                return when(
                    row[feature_idx[node_idx]] > node_values[node_idx], right
                ).otherwise(left)[node_idx]

            return transform(
                roots, lambda root: node_values[aggregate(steps, root, descend)]
            )

        # The single-element outer array makes Spark build the feature array once, not at every step.
        return transform(array(array(*map(quoted, self.inputs))), traverse_trees)[0]


def _most_common_split(leaves: Sequence[Leaf]) -> tuple[int, float, list[list[Leaf]]]:
    """Return the most common split's feature and threshold, and its ``<=`` and ``>`` branches."""
    split_counts = Counter(
        (c.input_no, c.threshold) for leaf in leaves for c in leaf.conditions
    )
    input_no, threshold = max(split_counts, key=split_counts.get)
    conditions = [Condition(input_no, above, threshold) for above in (False, True)]
    return (
        input_no,
        threshold,
        [_prune_leaves(leaves, condition) for condition in conditions],
    )


def _prune_leaves(leaves: Sequence[Leaf], condition: Condition) -> list[Leaf]:
    """Return the leaves still reachable when ``condition`` is true, removing it from their paths."""
    negated = condition._replace(above=not condition.above)
    return [
        leaf._replace(conditions=tuple(c for c in leaf.conditions if c != condition))
        for leaf in leaves
        if negated not in leaf.conditions
    ]


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced binary tree, keeping the expression shallow for large forests."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
