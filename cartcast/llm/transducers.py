"""Deterministic weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

# Maps (state, input symbol) to (next state, output symbol, arc weight).
TransitionFn = Callable[[Any, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer that emits one weighted symbol per input symbol. The initial state is 0."""

    arcs: list[dict[str, tuple[int, str, float]]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: TransitionFn, alphabet: Sequence[str]
    ) -> Transducer:
        """Build the transition table for all states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing_arcs = {}
            for symbol in alphabet:
                target, output, weight = transition(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                outgoing_arcs[symbol] = (state_ids[target], output, weight)
            arcs.append(outgoing_arcs)
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to `other` and multiplies the weights."""

        def transition(
            states: tuple[int, int], symbol: str
        ) -> tuple[Hashable, str, float]:
            self_state, intermediate_symbol, self_weight = self.arcs[states[0]][symbol]
            other_state, output, other_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (self_state, other_state), output, self_weight * other_weight

        return self.explore((0, 0), transition, list(self.arcs[0]))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
