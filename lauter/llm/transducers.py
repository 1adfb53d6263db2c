"""Deterministic finite-state transducers, five of which compose the abuse detection grammar.

The input is one symbol per token, assigned by a lexicon. Three transducers flag symbols as reported
speech, negated or targeted. Two more accept a clause containing an insult or a threat and emit a
match with its flags. A match's weight is the product of its flags' weights.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, IntFlag
from typing import NamedTuple


class TokenKind(IntEnum):
    OTHER = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATOR = 4
    REPORTER = 5
    QUOTE = 6
    PAUSE = 7
    END = 8
    MATCH = 9


class MatchFlag(IntFlag):
    """Properties of a match. A match without ``THREAT`` is an insult."""

    THREAT = 1
    AIMED = 2
    NEGATED = 4
    REPORTED = 8


N_PATTERNS = 2 ** len(MatchFlag)

# Window sizes in tokens. A negator applies forwards only; a target applies in both directions.
NEGATION_WINDOW = 3
TARGET_WINDOW = 5


class Symbol(NamedTuple):
    kind: TokenKind
    marks: MatchFlag = MatchFlag(0)


Arc = tuple[Hashable, tuple[Symbol, ...]]


class Transducer(NamedTuple):
    """A transducer whose ``step`` maps (state, input symbol) to (next state, output symbols)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that the output of each is the input to the next."""

    def step(states: tuple, symbol: Symbol) -> Arc:
        next_states, symbols = [], (symbol,)
        for transducer, state in zip(transducers, states):
            emitted = ()
            for input_symbol in symbols:
                state, output = transducer.step(state, input_symbol)
                emitted += output
            next_states.append(state)
            symbols = emitted
        return tuple(next_states), symbols

    return Transducer(tuple(transducer.start for transducer in transducers), step)


@dataclass(frozen=True)
class Automaton:
    """A transducer's transition table: ``arcs[state][kind]`` is (next state, flags per match)."""

    arcs: list[list[tuple[int, tuple[int, ...]]]]

    @classmethod
    def of(cls, transducer: Transducer) -> "Automaton":
        state_ids = {transducer.start: 0}
        states = [transducer.start]
        arcs = []
        for state in states:
            arcs.append([])
            for kind in range(TokenKind.MATCH):
                next_state, output = transducer.step(state, Symbol(TokenKind(kind)))
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                matches = tuple(
                    int(symbol.marks)
                    for symbol in output
                    if symbol.kind == TokenKind.MATCH
                )
                arcs[-1].append((state_ids[next_state], matches))
        return cls(arcs)

    def matches(self, kinds: Iterable[int]) -> list[tuple[int, int]]:
        """Return the clause end position and the flags of each match."""
        state, results = 0, []
        for position, kind in enumerate(kinds):
            state, output = self.arcs[state][kind]
            for flags in output:
                results.append((position, flags))
        return results


def _flag_symbol(symbol: Symbol, flag: MatchFlag, condition: object) -> tuple[Symbol]:
    return (symbol._replace(marks=symbol.marks | flag) if condition else symbol,)


def reported_speech_transducer() -> Transducer:
    """Flag tokens inside quotes or after a reporting verb, up to the end of the clause."""

    def step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
        in_quotes, after_reporter = state
        next_state = (
            in_quotes != (symbol.kind == TokenKind.QUOTE),
            after_reporter or symbol.kind == TokenKind.REPORTER,
        )
        output = _flag_symbol(symbol, MatchFlag.REPORTED, in_quotes or after_reporter)
        return (False, False) if symbol.kind == TokenKind.END else next_state, output

    return Transducer((False, False), step)


def _scope_transducer(
    trigger: TokenKind, window_size: int, terminators: set[TokenKind], flag: MatchFlag
) -> Transducer:
    def step(tokens_left: int, symbol: Symbol) -> Arc:
        next_state = 0 if symbol.kind in terminators else max(tokens_left - 1, 0)
        return window_size if symbol.kind == trigger else next_state, _flag_symbol(
            symbol, flag, tokens_left
        )

    return Transducer(0, step)


def negation_transducer() -> Transducer:
    """Flag tokens in the window after a negator, stopping at a comma or the end of the clause."""
    return _scope_transducer(
        TokenKind.NEGATOR,
        NEGATION_WINDOW,
        {TokenKind.PAUSE, TokenKind.END},
        MatchFlag.NEGATED,
    )


def target_transducer() -> Transducer:
    """Flag tokens in the window after a mention of a person or group."""
    return _scope_transducer(
        TokenKind.TARGET, TARGET_WINDOW, {TokenKind.END}, MatchFlag.AIMED
    )


def _attack_transducer(kind: TokenKind, flag: MatchFlag) -> Transducer:
    """Match a clause's most severe ``kind`` token, adding ``AIMED`` if a target closely follows."""

    def severity(flags: MatchFlag) -> tuple:
        return (
            MatchFlag.NEGATED not in flags,
            MatchFlag.REPORTED not in flags,
            MatchFlag.AIMED in flags,
        )

    def step(state: tuple[MatchFlag | None, int], symbol: Symbol) -> Arc:
        pending_flags, tokens_left = state
        if symbol.kind == TokenKind.END:
            matches = (
                ()
                if pending_flags is None
                else (Symbol(TokenKind.MATCH, pending_flags | flag),)
            )
            return (None, 0), (*matches, symbol)
        if symbol.kind == kind and (
            pending_flags is None or severity(symbol.marks) >= severity(pending_flags)
        ):
            return (symbol.marks, TARGET_WINDOW), (symbol,)
        if symbol.kind == TokenKind.TARGET and tokens_left:
            return (pending_flags | MatchFlag.AIMED, 0), (symbol,)
        return (pending_flags, max(tokens_left - 1, 0)), (symbol,)

    return Transducer((None, 0), step)


def insult_transducer() -> Transducer:
    return _attack_transducer(TokenKind.INSULT, MatchFlag(0))


def threat_transducer() -> Transducer:
    return _attack_transducer(TokenKind.THREAT, MatchFlag.THREAT)


def clause_grammar() -> Automaton:
    return Automaton.of(
        compose(
            reported_speech_transducer(),
            negation_transducer(),
            target_transducer(),
            insult_transducer(),
            threat_transducer(),
        )
    )
