"""A grammar of abusive clauses, composed from five weighted finite-state transducers.

Each transducer reads one symbol per word and emits an output symbol and a weight. The first two
detect insults and threats; the other three reweight matches that target the reader, are negated or
occur in reported speech. Weights are multiplied through the cascade and summed over a clause.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """The transducer alphabet: word classes, followed by the two match types."""

    WORD = 0
    FILLER = 1
    PAUSE = 2
    INSULT = 3
    INTENSIFIER = 4
    INTENT = 5
    HARM = 6
    TARGET = 7
    SELF = 8
    NEGATION = 9
    REPORT = 10
    ABUSE = 11
    THREAT = 12


MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)

# English cue words for each class except insults. Tokens split at apostrophes, so "t" matches "n't".
CUE_WORDS = {
    Symbol.FILLER: "a all an and are be being i is just re s so such the to very was we were",
    Symbol.PAUSE: "although but however yet",
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy fucking total utter",
    Symbol.INTENT: "going gonna ll shall should wanna want will would",
    Symbol.HARM: "choke hang harm hurt kill murder punch shoot stab strangle torture",
    Symbol.TARGET: "u ur ya you your",
    Symbol.SELF: "yourself yourselves",
    Symbol.NEGATION: "hardly neither never no nobody nor not t",
    Symbol.REPORT: "alleged called claimed quoted replied said says shouted told wrote yelled",
}

# Maximum number of ordinary words between a cue and the match it modifies.
TARGET_WINDOW = 2
NEGATION_WINDOW = 1

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic transducer whose ``step`` returns the next state, an output and a weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(states: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = other.step(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)


def _insult_step(intensified: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight after an intensifier."""
    if symbol == Symbol.INTENSIFIER:
        return True, Symbol.FILLER, 1
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, 1.5 if intensified else 1
    return False, symbol, 1


def _threat_step(seen: tuple[Symbol, ...], symbol: Symbol) -> Arc:
    """Emit ``THREAT`` for intent to harm the reader or for incitement to self-harm."""
    if symbol == Symbol.INTENT:
        return (symbol,), Symbol.FILLER, 1
    if symbol == Symbol.HARM:
        return (
            (Symbol.INTENT, symbol) if Symbol.INTENT in seen else (symbol,),
            Symbol.FILLER,
            1,
        )
    is_targeted = (
        symbol == Symbol.SELF or symbol == Symbol.TARGET and Symbol.INTENT in seen
    )
    if is_targeted and Symbol.HARM in seen:
        return (), Symbol.THREAT, 3
    return seen if symbol in (Symbol.FILLER, Symbol.NEGATION) else (), symbol, 1


def _target_step(reach: int, symbol: Symbol) -> Arc:
    """Upweight abuse that closely follows a word addressing the reader."""
    if symbol == Symbol.TARGET:
        return TARGET_WINDOW + 1, Symbol.FILLER, 1
    if symbol == Symbol.WORD:
        return max(reach - 1, 0), symbol, 1
    return reach, symbol, 2.5 if reach and symbol == Symbol.ABUSE else 1


def _negation_step(reach: int, symbol: Symbol) -> Arc:
    """Downweight a match that closely follows a negation, unless a pause separates them."""
    if symbol == Symbol.NEGATION:
        return NEGATION_WINDOW + 1, Symbol.FILLER, 1
    if symbol == Symbol.PAUSE:
        return 0, symbol, 1
    if symbol == Symbol.WORD:
        return max(reach - 1, 0), symbol, 1
    return reach, symbol, 0.1 if reach and symbol in MATCH_SYMBOLS else 1


def _reported_speech_step(is_reported: bool, symbol: Symbol) -> Arc:
    """Downweight all matches after a reporting verb in a clause, since they quote someone else."""
    weight = 0.2 if is_reported and symbol in MATCH_SYMBOLS else 1
    return is_reported or symbol == Symbol.REPORT, symbol, weight


CASCADE = (
    Transducer(False, _insult_step),
    Transducer((), _threat_step),
    Transducer(0, _target_step),
    Transducer(0, _negation_step),
    Transducer(False, _reported_speech_step),
)


class Grammar:
    """A transducer cascade compiled into a single transition table over its reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE) -> None:
        composed = reduce(Transducer.then, cascade)
        states = [composed.start]
        self._arcs: list[list[tuple[int, float]]] = []
        while len(self._arcs) < len(states):
            arcs = []
            for symbol in Symbol:
                state, output, weight = composed.step(states[len(self._arcs)], symbol)
                if state not in states:
                    states.append(state)
                arcs.append(
                    (states.index(state), weight if output in MATCH_SYMBOLS else 0)
                )
            self._arcs.append(arcs)

    def weigh(self, clause: Iterable[tuple[int, float]]) -> float:
        """Return the total weight of the matches in a clause of ``(symbol, weight)`` pairs."""
        state, total = 0, 0.0
        for symbol, symbol_weight in clause:
            state, weight = self._arcs[state][symbol]
            total += weight * symbol_weight
        return total
