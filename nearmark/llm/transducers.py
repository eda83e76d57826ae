"""Deterministic weighted finite-state transducers with additive path weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Arc = tuple[int, int, float]


@dataclass(frozen=True)
class Transducer:
    """Transition table where ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def of(
        cls,
        start: Hashable,
        n_symbols: int,
        transition: Callable[..., tuple[Hashable, int, float]],
    ) -> Transducer:
        """Build a transducer by tabulating ``transition(state, symbol)`` for every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing_arcs = []
            for symbol in range(n_symbols):
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                outgoing_arcs.append(
                    (state_ids[next_state], int(output_symbol), weight)
                )
            arcs.append(tuple(outgoing_arcs))
        return cls(tuple(arcs))

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to the output of this transducer."""

        def transition(
            state_pair: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[state_pair[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[state_pair[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight + second_weight,
            )

        return Transducer.of((0, 0), len(self.arcs[0]), transition)

    def run(self, symbols: Iterable[int]) -> tuple[list[int], float]:
        """Return the output symbols and total path weight for the input ``symbols``."""
        state, output, total_weight = 0, [], 0.0
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            output.append(output_symbol)
            total_weight += weight
        return output, total_weight
