"""Probabilistic automata inferred from example strings.

Implements ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging Method",
1994): build a prefix tree from the examples, then merge states whose suffix distributions a Hoeffding test cannot
distinguish. High-frequency states are processed first, since the test has less power on rare states. If several
states are compatible, the closest is chosen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

END = 0
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables indexed by state and symbol. State 0 is initial; ``END`` ends a string.

    A symbol never seen in a state during training has a very low probability there and leaves the state unchanged.
    """

    successors: list[list[int]]
    log_probabilities: list[list[float]]

    def log_likelihood(self, symbols: Sequence[int]) -> float:
        """Return the base-2 log probability of this exact string."""
        state, log_prob = 0, 0.0
        for symbol in symbols:
            log_prob += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return log_prob + self.log_probabilities[state][END]


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[Sequence[int]], symbols: int, significance: float = 0.01
) -> Automaton:
    """Infer an automaton from strings over 1 to ``symbols`` - 1. A lower ``significance`` merges more states."""
    root = _build_prefix_tree(examples)
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    frontier = [(root, symbol) for symbol in sorted(root.children)]
    while frontier:
        frontier.sort(key=lambda edge: edge[0].counts[edge[1]])
        parent, symbol = frontier.pop()
        state = parent.children[symbol]
        distances = {
            other: _state_distance(other, state, tolerance) for other in state_ids
        }
        closest_state = min(distances, key=distances.get)
        if distances[closest_state] == math.inf:
            state_ids[state] = len(state_ids)
            frontier.extend(
                (state, next_symbol) for next_symbol in sorted(state.children)
            )
        else:
            parent.children[symbol] = closest_state
            frontier.extend(
                edge
                for edge in _merge_states(closest_state, state)
                if edge[0] in state_ids
            )
    successors = [
        [state_ids[state.children.get(symbol, state)] for symbol in range(symbols)]
        for state in state_ids
    ]
    counts = np.array(
        [[state.counts[symbol] for symbol in range(symbols)] for state in state_ids]
    )
    return Automaton(successors, _log_probabilities(counts + _PSEUDO_COUNT))


def build_markov_chain(transition_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain from symbol transition counts. The state is the last symbol read."""
    num_symbols = len(transition_counts)
    return Automaton(
        [list(range(num_symbols))] * num_symbols,
        _log_probabilities(transition_counts + 1.0),
    )


def _log_probabilities(counts: np.ndarray) -> list[list[float]]:
    return np.log2(counts / counts.sum(axis=1, keepdims=True)).tolist()


def _build_prefix_tree(examples: Iterable[Sequence[int]]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END] += 1
    return root


def _state_distance(target: _State, candidate: _State, tolerance: float) -> float:
    """Return the distance between two states as a weighted mean over all state pairs reached by the same symbols.

    The distance is infinite if any pair differs by more than the Hoeffding bound.
    """
    stack = [(target, candidate)]
    weighted_sum = 0.0
    total_weight = 0
    while stack:
        left, right = stack.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        symbols = left.counts.keys() | right.counts.keys()
        max_diff = max(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            for symbol in symbols
        )
        if max_diff > tolerance * (left_total**-0.5 + right_total**-0.5):
            return math.inf
        weighted_sum = weighted_sum + max_diff * right_total
        total_weight = total_weight + right_total
        shared_symbols = left.children.keys() & right.children.keys()
        stack.extend(
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        )
    return weighted_sum / total_weight


def _merge_states(target_root: _State, source_root: _State) -> list[tuple[_State, int]]:
    """Merge the subtree at ``source_root`` into the automaton at ``target_root`` and return the new transitions."""
    new_transitions = []
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
                new_transitions.append((target, symbol))
    return new_transitions
