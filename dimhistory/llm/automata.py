"""Probabilistic automata for string formats, learned with ALERGIA (Carrasco and Oncina, 1994).

Each string is mapped to its *shape* by replacing letters and digits with their character class. The
training shapes form a prefix tree. States whose suffix distributions are indistinguishable under a
Hoeffding test are merged, so the random segments of a format become loops and its fixed parts remain chains.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

# Character classes: digits, hexadecimal letters, and all other letters.
CHAR_CLASSES = {
    "9": string.digits,
    "a": string.ascii_lowercase[:6],
    "A": string.ascii_uppercase[:6],
    "z": string.ascii_lowercase[6:],
    "Z": string.ascii_uppercase[6:],
}
SHAPE_TRANSLATION = str.maketrans(
    {char: symbol for symbol, chars in CHAR_CLASSES.items() for char in chars}
)

END_SYMBOL = ""
ALPHABET_SIZE = 12
SMOOTHING = 0.05


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton where ``arcs[state][symbol]`` is (next state, log-probability). State 0 is the start.

    A symbol with no arc gets the state's ``escapes`` log-probability, and all later symbols are scored uniformly.
    """

    arcs: list[dict[str, tuple[int, float]]]
    escapes: list[float]

    def log_likelihood(self, shape: str) -> float:
        state, total = 0, 0.0
        for position, symbol in enumerate([*shape, END_SYMBOL]):
            if symbol not in self.arcs[state]:
                return (
                    total
                    + self.escapes[state]
                    - (len(shape) - position) * math.log(ALPHABET_SIZE)
                )
            state, log_prob = self.arcs[state][symbol]
            total += log_prob
        return total


class _State:
    def __init__(self):
        self.counts = Counter()
        self.children = defaultdict(_State)

    def log_probability(self, symbol: str | None) -> float:
        return math.log(
            (self.counts[symbol] + SMOOTHING)
            / (self.counts.total() + SMOOTHING * ALPHABET_SIZE)
        )


def to_shape(text: str) -> str:
    return text.translate(SHAPE_TRANSLATION)


def infer_automaton(shapes: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from example shapes. A lower ``significance`` merges more states."""
    root = _State()
    for shape in sorted(shapes):
        state = root
        for symbol in shape:
            state.counts[symbol] += 1
            state = state.children[symbol]
        state.counts[END_SYMBOL] += 1

    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (state, *arc)
        for state in state_ids
        for arc in state.children.items()
        if arc[1] not in state_ids
    ]:
        parent, symbol, child = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
        if merge_target := next(
            (state for state in state_ids if _are_compatible(state, child, tolerance)),
            None,
        ):
            parent.children[symbol] = merge_target
            _merge_subtree(merge_target, child)
        else:
            state_ids[child] = len(state_ids)

    arcs = [
        {
            symbol: (
                state_ids.get(state.children.get(symbol), 0),
                state.log_probability(symbol),
            )
            for symbol in state.counts
        }
        for state in state_ids
    ]
    return Automaton(arcs, [state.log_probability(None) for state in state_ids])


def _are_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    """Check whether symbol frequencies agree within the Hoeffding bound along every shared path."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        symbols = left.counts | right.counts
        max_diff = max(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            for symbol in symbols
        )
        if max_diff > tolerance * (left_total**-0.5 + right_total**-0.5):
            return False
        # Skip branches with too few samples for any deeper difference to be significant.
        if right_total > tolerance**2:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
