"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are symbolic names, and a path's weight is the product of its arc weights. Numeric values are substituted
later, so the same paths can be used for both fitting and scoring.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

Weight = tuple[str, ...]
# (next state, output symbol, weight)
Arc = tuple[Hashable, str, Weight]
# A candidate input symbol for a word, with its lexical weight.
Reading = tuple[str, Weight]


@dataclass(frozen=True)
class Transducer:
    """A transition table of arcs keyed by (state, input symbol). State 0 is the start state."""

    alphabet: tuple[str, ...]
    arcs: dict[tuple[int, str], list[Arc]]
    finals: frozenset[int]

    @classmethod
    def build(
        cls,
        alphabet: tuple[str, ...],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        accepts: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer by evaluating `transition` on every state reachable from `start`."""
        states, state_ids, arcs = [start], {start: 0}, {}
        for state in states:
            for symbol in alphabet:
                outgoing_arcs = arcs[state_ids[state], symbol] = []
                for target, output, weight in transition(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    outgoing_arcs.append((state_ids[target], output, weight))
        return cls(
            alphabet,
            arcs,
            frozenset(state_ids[state] for state in states if accepts(state)),
        )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with `other`, which takes this one's output as its input."""

        def transition(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left_target, intermediate, left_weight in self.arcs[state[0], symbol]:
                for right_target, output, right_weight in other.arcs[
                    state[1], intermediate
                ]:
                    yield (
                        left_target,
                        right_target,
                    ), output, left_weight + right_weight

        return self.build(
            self.alphabet,
            (0, 0),
            transition,
            lambda pair: pair[0] in self.finals and pair[1] in other.finals,
        )

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer with the paths of both this one and `other`."""
        operands = (self, other)

        def transition(
            state: tuple[tuple[int, int], ...], symbol: str
        ) -> Iterable[Arc]:
            for index, substate in state:
                for target, output, weight in operands[index].arcs[substate, symbol]:
                    yield ((index, target),), output, weight

        def accepts(state: tuple[tuple[int, int], ...]) -> bool:
            return any(substate in operands[index].finals for index, substate in state)

        return self.build(self.alphabet, ((0, 0), (1, 0)), transition, accepts)

    def path_weights(self, words: Iterable[Sequence[Reading]]) -> set[Weight]:
        """Return the distinct weights of the accepting paths over all readings of the words."""
        active: set[tuple[int, Weight]] = {(0, ())}
        for readings in words:
            active = {
                (target, path_weight + lexical_weight + arc_weight)
                for state, path_weight in active
                for symbol, lexical_weight in readings
                for target, _, arc_weight in self.arcs[state, symbol]
            }
        return {weight for state, weight in active if state in self.finals}
