r"""Pre-tokenization for byte-level BPE without a regular expression.

Text is split into the pieces matched by

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern looks at most two characters ahead. Once that look-ahead is encoded in each character's class, a small
finite automaton finds the piece boundaries. Each class is a state transition function, and function composition is
associative, so the states at all positions come from one prefix scan instead of a loop over the characters.
"""

from enum import IntEnum
from operator import itemgetter

import numpy as np

from orderlens.llm.kernels.text_blocks import (
    CODE_POINTS,
    Characters,
    TextBlock,
    decode_utf8,
)
from orderlens.llm.kernels.unicode_tables import WHITE_SPACE, letter_mask, numbers

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Class(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    SPACE = 3
    LAST_BLANK = 4  # a space (U+0020) directly before a non-whitespace character
    LAST_SPACE = 5  # any other whitespace in that position
    SHORT_APOSTROPHE = 6  # before a one-letter contraction
    LONG_APOSTROPHE = 7  # before a two-letter contraction


class State(IntEnum):
    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    SPACES = 3
    BETWEEN_PIECES = 4
    AFTER_BLANK = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


def _transition(state: State, char_class: Class) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if state == State.ONE_TO_GO:
        return State.BETWEEN_PIECES, False
    if char_class == Class.LAST_BLANK:
        return State.AFTER_BLANK, True
    if char_class == Class.LAST_SPACE:
        return State.BETWEEN_PIECES, True
    if char_class in (Class.SHORT_APOSTROPHE, Class.LONG_APOSTROPHE):
        if state in (State.OTHERS, State.AFTER_BLANK):
            return State.OTHERS, False
        return (
            State.ONE_TO_GO if char_class == Class.SHORT_APOSTROPHE else State.TWO_TO_GO
        ), True
    next_state = State(char_class)
    return next_state, state != next_state and state != State.AFTER_BLANK


def _close_under_composition(
    functions: list[tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the closure of ``functions`` under composition, and its composition table.

    The input functions keep their indices. ``table[i, j]`` is the index of function ``i`` followed by function ``j``.
    """
    closure = list(functions)
    index_of = {function: index for index, function in enumerate(functions)}
    for first in closure:
        for composed in map(itemgetter(*first), functions):
            if index_of.setdefault(composed, len(closure)) == len(closure):
                closure.append(composed)
    table = [
        [index_of[composed] for composed in map(itemgetter(*first), closure)]
        for first in closure
    ]
    return np.array(closure, np.uint8), np.array(table, np.int32)


def prefix_scan(items: np.ndarray, op_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive scan of ``items`` with an associative operator table, in O(n) work and O(log n) depth."""
    if len(items) < 2:
        return items
    pairs = prefix_scan(
        op_table.take(items[:-1:2] * len(op_table) + items[1::2]), op_table
    )
    scanned = items.copy()
    scanned[1::2] = pairs
    scanned[2::2] = op_table.take(
        pairs[: (len(items) - 1) // 2] * len(op_table) + items[2::2]
    )
    return scanned


class Pretokenizer:
    def __init__(self) -> None:
        self._classes = np.full(CODE_POINTS, Class.OTHER, np.uint8)
        self._classes[letter_mask()] = Class.LETTER
        self._classes[numbers()] = Class.NUMBER
        self._classes[WHITE_SPACE] = Class.SPACE

        # Each class has a second transition function for a text's first character, which ignores the previous state.
        transitions = [
            [_transition(state, char_class) for state in State] for char_class in Class
        ]
        transitions += [
            [_transition(State.BETWEEN_PIECES, char_class)] * len(State)
            for char_class in Class
        ]
        functions, self._compose = _close_under_composition(
            [tuple(state for state, _ in row) for row in transitions]
        )
        self._state_after = functions[:, State.BETWEEN_PIECES].copy()
        self._begins_piece = np.array(
            [[is_piece_start for _, is_piece_start in row] for row in transitions]
        )

    def _classify(self, text: Characters, is_text_start: np.ndarray) -> np.ndarray:
        classes = self._classes.take(text.points)
        is_space = classes == Class.SPACE.value
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        )
        classes[last_spaces] = np.where(
            text.points[last_spaces] == ord(" "), Class.LAST_BLANK, Class.LAST_SPACE
        )

        apostrophes = np.flatnonzero(text.points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[text.points[matches + distance] == ord(letter)]
            classes[matches] = (
                Class.SHORT_APOSTROPHE if len(suffix) == 1 else Class.LONG_APOSTROPHE
            )
        return classes

    def piece_offsets(self, block: TextBlock) -> np.ndarray:
        """Return the byte offsets of the pieces, which cover the whole block and never cross a text boundary."""
        text = decode_utf8(block)
        is_text_start = np.zeros(len(text.points) + 1, bool)
        is_text_start[text.offsets] = True
        function_ids = self._classify(text, is_text_start).astype(np.int32)
        function_ids[is_text_start[:-1]] += len(Class)

        prev_states = np.roll(
            self._state_after.take(prefix_scan(function_ids, self._compose)), 1
        )
        is_piece_start = self._begins_piece.take(
            function_ids * len(State) + prev_states
        )
        return np.append(text.byte_starts.compress(is_piece_start), len(block.data))
