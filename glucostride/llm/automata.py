"""Probabilistic automata over ASCII strings, inferred from examples by state merging (ALERGIA).

Transitions are keyed by character class, so a few hundred random strings are enough to learn a
format's structure. Each state also counts its outgoing characters, which captures literal text.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
_CHAR_CLASSES = [
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *string.punctuation,
    _END_SYMBOL,
]
_CHAR_TO_CLASS = {
    char: char_class
    for char_class in _CHAR_CLASSES
    for char in char_class or [_END_SYMBOL]
}

# Additive smoothing pseudocounts for each class, and for each character within its class.
_CLASS_PRIOR = 0.01
_CHARACTER_PRIOR = 0.5


@dataclass(eq=False)
class _State:
    following: dict[str, "_State"] = field(default_factory=dict)
    characters: Counter[str] = field(default_factory=Counter)

    def classes(self) -> Counter[str]:
        counts: Counter[str] = Counter()
        for char, count in self.characters.items():
            counts[_CHAR_TO_CLASS[char]] += count
        return counts


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables mapping each character to its log2 probability and next state.

    State 0 is the initial state. The last state is a sink for transitions not seen in training.
    """

    states: list[dict[str, tuple[float, int]]]

    def log2_probability(self, text: str) -> float:
        """Return the log2 probability of a complete string of printable ASCII without whitespace."""
        state, log_prob = 0, 0.0
        for char in text:
            char_log_prob, state = self.states[state][char]
            log_prob += char_log_prob
        return log_prob + self.states[state][_END_SYMBOL][0]


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    States are visited outwards from the root. Each is merged into the first red (retained) state
    with a compatible suffix distribution at the given significance, or promoted to red otherwise.
    """
    red_states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in sorted(state.following.items())
        if child not in red_states
    ]:
        parent, symbol = max(
            frontier, key=lambda edge: edge[0].following[edge[1]].characters.total()
        )
        child = parent.following[symbol]
        match = next(
            (
                state
                for state in red_states
                if _are_compatible(state, child, significance)
            ),
            None,
        )
        if match is None:
            red_states.append(child)
        else:
            parent.following[symbol] = match
            _merge_subtree(child, match)
    return Automaton(
        [
            _build_transition_table(state, red_states)
            for state in [*red_states, _State()]
        ]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.characters[char] += 1
            if _CHAR_TO_CLASS[char] not in state.following:
                state.following[_CHAR_TO_CLASS[char]] = _State()
            state = state.following[_CHAR_TO_CLASS[char]]
        state.characters[_END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Check that class frequencies agree within the Hoeffding bound for both states and their successors."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        left_counts, right_counts = left.classes(), right.classes()
        n, m = left_counts.total(), right_counts.total()
        bound = scale * (n**-0.5 + m**-0.5)
        if any(
            abs(left_counts[symbol] / n - right_counts[symbol] / m) > bound
            for symbol in left_counts | right_counts
        ):
            return False
        shared_symbols = left.following.keys() & right.following.keys()
        pairs.extend(
            (left.following[symbol], right.following[symbol])
            for symbol in shared_symbols
        )
    return True


def _merge_subtree(subtree: _State, destination: _State) -> None:
    pairs = [(subtree, destination)]
    while pairs:
        source, target = pairs.pop()
        target.characters.update(source.characters)
        for symbol, child in source.following.items():
            if symbol in target.following:
                pairs.append((child, target.following[symbol]))
            else:
                target.following[symbol] = child


def _build_transition_table(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    class_counts = state.classes()
    table = {}
    for char, char_class in _CHAR_TO_CLASS.items():
        class_count = class_counts[char_class]
        class_prob = (class_count + _CLASS_PRIOR) / (
            class_counts.total() + _CLASS_PRIOR * len(_CHAR_CLASSES)
        )
        smoothed_total = class_count + _CHARACTER_PRIOR * max(len(char_class), 1)
        conditional_prob = (state.characters[char] + _CHARACTER_PRIOR) / smoothed_total
        target = (
            states.index(state.following[char_class])
            if char_class in state.following
            else len(states)
        )
        table[char] = (math.log2(class_prob * conditional_prob), target)
    return table
