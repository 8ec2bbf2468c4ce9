"""Probabilistic automata inferred from example strings by merging the states of a prefix tree.

The method is ALERGIA, from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of
a State Merging Method" (ICGI 1994).
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A probabilistic finite automaton whose initial state is 0.

    Attributes:
        moves: The transition table. For each state, maps a symbol to its log probability and the
            next state.
    """

    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the log probability of emitting exactly this string, or -inf if impossible."""
        total, state = 0.0, 0
        for symbol in symbols:
            if symbol not in self.moves[state]:
                return -math.inf
            log_prob, state = self.moves[state][symbol]
            total += log_prob
        return total + self.moves[state].get(END_SYMBOL, (-math.inf, 0))[0]


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest difference in any symbol's relative frequency between two states."""
    left_total = left.counts.total()
    right_total = right.counts.total()
    return max(
        abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
        for symbol in left.counts.keys() | right.counts.keys()
    )


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Return whether two states and all their corresponding successors pass Hoeffding's test."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        if _max_frequency_difference(left, right) > bound_factor * (
            left.counts.total() ** -0.5 + right.counts.total() ** -0.5
        ):
            return False
        shared_symbols = left.children.keys() & right.children.keys()
        stack += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _merge_subtree(target_root: _State, source_root: _State) -> None:
    """Merge the source subtree's counts and transitions into the target states, in place."""
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from example strings with ALERGIA.

    Frontier states of the prefix tree are processed most frequent first. Each is merged into the
    closest compatible state, or becomes a new state if there is none.
    """
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, symbol, child)
        for parent in state_ids
        for symbol, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, symbol, child = max(frontier, key=lambda edge: edge[2].counts.total())
        matches = [
            state for state in state_ids if _are_compatible(state, child, significance)
        ]
        if matches:
            parent.children[symbol] = min(
                matches, key=lambda state: _max_frequency_difference(state, child)
            )
            _merge_subtree(parent.children[symbol], child)
        else:
            state_ids[child] = len(state_ids)

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        total = state.counts.total()
        return {
            symbol: (
                math.log(count / total),
                state_ids.get(state.children.get(symbol), 0),
            )
            for symbol, count in state.counts.items()
        }

    return Automaton([build_transitions(state) for state in state_ids])
