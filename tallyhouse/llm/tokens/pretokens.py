r"""Vectorized pre-tokenization: split text into the slices that BPE merges within, without a regex engine.

The slices (pre-tokens) are the matches of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

They are found by a small finite-state machine over code point classes. Each code point maps to a
state transition function. Function composition is associative, so a parallel prefix scan computes the
state at every position at once.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import binary_array, flatten_bytes, flatten_code_points

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Symbol(IntEnum):
    """Code point class. The last four also encode what follows, so the state machine needs no lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3
    BLANK_BEFORE_WORD = 4
    OTHER_SPACE_BEFORE_WORD = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Which symbols can extend the current slice. The first four are runs of the ``Symbol`` with the same value."""

    OTHERS = 0
    LETTERS = 1
    NUMBERS = 2
    SPACES = 3
    ANY_RUN = 4
    NOTHING = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def step(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new slice."""
    if symbol == Symbol.LETTER and state == State.TWO_LETTERS:
        return State.ONE_LETTER, False
    if symbol == Symbol.LETTER and state == State.ONE_LETTER:
        return State.NOTHING, False
    if symbol in (Symbol.SHORT_CONTRACTION, Symbol.LONG_CONTRACTION) and state in (
        State.OTHERS,
        State.ANY_RUN,
    ):
        return State.OTHERS, False
    return State(symbol), symbol > Symbol.SPACE or state not in (
        State(symbol),
        State.ANY_RUN,
    )


class Pretokenizer:
    """Table-driven state machine. The tables take time to build, so create one instance and send it to the tasks."""

    def __init__(self):
        self._classes = _code_point_classes()
        self._begins = np.array(
            [[step(state, symbol)[1] for symbol in Symbol] for state in State]
        )

        # Index the transitions: each symbol's, then each symbol's at the start of a text, then all their compositions.
        transitions = [
            tuple(step(state, symbol)[0] for state in State) for symbol in Symbol
        ]
        transitions += [
            (step(State.NOTHING, symbol)[0],) * len(State) for symbol in Symbol
        ]
        base_transitions = transitions.copy()
        for first in transitions:
            transitions += sorted(
                {_compose_transitions(first, second) for second in base_transitions}
                - set(transitions)
            )
        compositions = [
            [
                transitions.index(_compose_transitions(first, second))
                for second in transitions
            ]
            for first in transitions
        ]
        self._products = np.array(compositions, np.uint16)
        self._is_constant = np.array(
            [len(set(transition)) == 1 for transition in transitions]
        )
        self._outcome = np.array(
            [transition[State.NOTHING] for transition in transitions], np.uint8
        )

    def slices(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of the slices of all texts, and the per-text offsets into it."""
        data, byte_offsets = flatten_bytes(texts)
        code_points, offsets = flatten_code_points(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        symbols = self._symbols(code_points, offsets)
        prev_states = np.roll(self._states(symbols, text_starts), 1)
        prev_states[text_starts] = State.NOTHING
        is_slice_start = self._begins.take(prev_states * len(Symbol) + symbols)
        slice_starts = np.flatnonzero((data & 0xC0) != 0x80)[is_slice_start]
        return binary_array(data, np.append(slice_starts, len(data))), np.searchsorted(
            slice_starts, byte_offsets
        )

    def _symbols(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_space = symbols == np.uint8(Symbol.SPACE)
        is_word = np.append(~is_space, False)
        is_word[offsets] = False
        spaces_before_word = np.flatnonzero(is_space & is_word[1:])
        is_literal_space = code_points[spaces_before_word] == ord(" ")
        symbols[spaces_before_word] = np.where(
            is_literal_space, Symbol.BLANK_BEFORE_WORD, Symbol.OTHER_SPACE_BEFORE_WORD
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            symbols[matches] = (
                Symbol.SHORT_CONTRACTION
                if len(suffix) == 1
                else Symbol.LONG_CONTRACTION
            )
        return symbols

    def _states(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute the state after each symbol with a Hillis-Steele prefix scan.

        Each pass doubles the span covered by a position's transition function. A constant transition
        no longer depends on earlier input, so the scan terminates after very few passes.
        """
        transitions = symbols.astype(np.uint16)
        transitions[text_starts] += len(Symbol)
        stride = 1
        while not self._is_constant.take(transitions).all():
            transitions[stride:] = self._products.take(
                transitions[:-stride] * len(self._products) + transitions[stride:]
            )
            stride *= 2
        return self._outcome.take(transitions)


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _code_point_classes() -> np.ndarray:
    """Classify every code point as OTHER, LETTER, NUMBER or SPACE using Arrow's Unicode tables."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(len(code_points), Symbol.OTHER, np.uint8)
    predicates = {
        Symbol.LETTER: pc.utf8_is_alpha,
        Symbol.NUMBER: pc.utf8_is_numeric,
        Symbol.SPACE: pc.utf8_is_space,
    }
    for symbol, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = symbol
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = Symbol.OTHER
    return classes
