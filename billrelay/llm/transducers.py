"""Deterministic weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

#: A transition: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """Emits one symbol and weight per input symbol, following ``arcs[state][symbol]`` from initial state 0."""

    arcs: Sequence[Mapping[str, Arc]]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        step: Callable[[Hashable, str], Arc],
    ) -> Transducer:
        """Build a transducer from all states reachable from ``start`` via the transition function ``step``."""
        alphabet = tuple(alphabet)
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other`` and multiplying their weights."""

        def step(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.explore(self.arcs[0], (0, 0), step)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
