"""Weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Reads symbols one by one, writes a symbol for each, and multiplies its weight by a factor.

    ``arcs`` lead from a state and the symbol read to the next state, the symbol written and the factor.  A
    symbol without an arc passes unchanged.  ``ends`` has the factor of an input for each state it may end in.
    """

    arcs: Mapping[tuple[int, str], tuple[int, str, float]]
    ends: tuple[float, ...] = (1.0,)

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def weigh(self, symbols: Iterable[tuple[str, float]]) -> float:
        """Weight of a whole input of symbols with their own weights: the sum over its arcs, times its end's factor."""
        state, total = 0, 0.0
        for symbol, weight in symbols:
            state, _, factor = self.step(state, symbol)
            total += factor * weight
        return total * self.ends[state]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the symbols that ``first`` writes."""
    alphabet = sorted({symbol for _, symbol in (*first.arcs, *second.arcs)})
    states = {(0, 0): 0}
    arcs, ends = {}, []
    for a, b in (reached := [(0, 0)]):  # grows while new pairs of states are met
        for symbol in alphabet:
            next_a, between, factor = first.step(a, symbol)
            next_b, written, more = second.step(b, between)
            pair = (next_a, next_b)
            if pair not in states:
                states[pair] = len(states)
                reached.append(pair)
            arcs[states[a, b], symbol] = (states[pair], written, factor * more)
        ends.append(first.ends[a] * second.ends[b])
    return Transducer(arcs, tuple(ends))
