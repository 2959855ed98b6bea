r"""Pre-tokenize text into the slices that byte-level BPE encodes separately, without a regex engine.

The boundaries match the standard pre-tokenization pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small
finite automaton. Function composition is associative, so a parallel prefix scan computes the state
after every character in a few array passes. The previous, current and next states determine whether
a character starts a slice.
"""

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardwatch.llm.arrays import Texts, to_binary_array

# SUFFIX is one of s, t, m and d, which complete a contraction on their own.
_Class = IntEnum(
    "_Class", "OTHER LETTER NUMBER SPACE WHITE QUOTE SUFFIX R_OR_V E L", start=0
)
# EDGE is the sentinel before and after a text. The QUOTE states track a possible contraction.
_State = IntEnum(
    "_State",
    "EDGE LETTERS NUMBERS OTHERS SPACE WHITE QUOTE QUOTE_R QUOTE_L CONTRACTED",
    start=0,
)

_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _Class.SUFFIX): _State.CONTRACTED,
    (_State.QUOTE, _Class.R_OR_V): _State.QUOTE_R,
    (_State.QUOTE, _Class.L): _State.QUOTE_L,
    (_State.QUOTE_R, _Class.E): _State.CONTRACTED,
    (_State.QUOTE_L, _Class.L): _State.CONTRACTED,
}
_DEFAULT_TRANSITIONS = {
    _Class.OTHER: _State.OTHERS,
    _Class.NUMBER: _State.NUMBERS,
    _Class.SPACE: _State.SPACE,
    _Class.WHITE: _State.WHITE,
}
# Maps each state to the previous states from which entering it continues the current slice.
_CONTINUATION_STATES = {
    _State.LETTERS: {_State.SPACE, _State.LETTERS, _State.QUOTE_R, _State.QUOTE_L},
    _State.NUMBERS: {_State.SPACE, _State.NUMBERS},
    _State.OTHERS: {_State.SPACE, _State.OTHERS, _State.QUOTE},
    _State.CONTRACTED: set(_State),
}
# Character class overrides. The pattern does not treat the four ASCII separators as whitespace.
_SPECIAL_CLASSES = {
    " ": _Class.SPACE,
    "'": _Class.QUOTE,
    "stmd": _Class.SUFFIX,
    "rv": _Class.R_OR_V,
    "e": _Class.E,
    "l": _Class.L,
    "\x1c\x1d\x1e\x1f": _Class.OTHER,
}


def find_slice_bounds(texts: Texts) -> np.ndarray:
    """Return slice start offsets in `texts.data` and the final end offset. Requires valid UTF-8."""
    is_lead_byte = (texts.data & 0xC0) != 0x80
    classes = _classify_chars(texts)[is_lead_byte]
    char_offsets = texts.offsets - np.searchsorted(
        np.flatnonzero(~is_lead_byte), texts.offsets
    )
    text_starts = char_offsets[:-1][np.diff(char_offsets) > 0]
    states = _scan(classes, text_starts)
    prev_states = np.roll(states, 1).astype(np.uint16)
    next_states = np.roll(states, -1)
    prev_states[text_starts] = next_states[text_starts - 1] = _State.EDGE
    is_boundary = np.ones(len(is_lead_byte) + 1, bool)
    is_boundary[:-1] = is_lead_byte
    state_triples = (prev_states * len(_State) + states) * len(_State) + next_states
    is_boundary[:-1][is_lead_byte] = _build_slice_start_table().take(state_triples)
    return np.flatnonzero(is_boundary)


def _step(state: _State, char_class: _Class) -> _State:
    if char_class == _Class.QUOTE:
        return (
            _State.OTHERS
            if state in _CONTINUATION_STATES[_State.OTHERS]
            else _State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, _State.LETTERS)
    )


def _starts_slice(prev_state: _State, state: _State, next_state: _State) -> bool:
    whitespace = {_State.SPACE, _State.WHITE}
    if state in whitespace:
        return prev_state not in whitespace or next_state not in {
            *whitespace,
            _State.EDGE,
        }
    if state in (_State.QUOTE_R, _State.QUOTE_L):
        return next_state != _State.CONTRACTED
    return prev_state not in _CONTINUATION_STATES.get(state, ())


@cache
def _build_slice_start_table() -> np.ndarray:
    return np.array([_starts_slice(*states) for states in product(_State, repeat=3)])


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each character class's transition function ID and the function composition table.

    Constant functions come first, and each one's ID equals its target state.
    """
    transitions = [
        tuple(_step(state, char_class) for state in _State) for char_class in _Class
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(_State) for state in _State), *transitions])
    )

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for function in functions:
        functions.extend(
            sorted(
                {compose(function, transition) for transition in transitions}
                - set(functions)
            )
        )
    composition_table = np.zeros((256, 256), np.uint8)
    for (row, first), (column, second) in product(enumerate(functions), repeat=2):
        composition_table[row, column] = functions.index(compose(first, second))
    return (
        np.array([functions.index(transition) for transition in transitions], np.uint8),
        composition_table.ravel(),
    )


def _scan(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each character, stopping once every prefix is a constant function."""
    function_by_class, composition_table = _build_transition_tables()
    function_ids = function_by_class.take(classes)
    function_ids[text_starts] = composition_table[256 * _State.EDGE :][
        function_ids[text_starts]
    ]
    stride = 1
    while function_ids.max(initial=0) >= len(_State):
        pairs = function_ids[:-stride].astype(np.uint16) << 8 | function_ids[stride:]
        function_ids[stride:] = composition_table.take(pairs)
        stride *= 2
    return function_ids


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    bounds = np.append(np.flatnonzero((encoded & 0xC0) != 0x80), len(encoded))
    characters = to_binary_array(encoded, bounds).cast(pa.string())
    table = np.full(len(code_points), _Class.OTHER, np.uint8)
    table[np.asarray(pc.utf8_is_alpha(characters))] = _Class.LETTER
    table[np.asarray(pc.utf8_is_numeric(characters))] = _Class.NUMBER
    table[np.asarray(pc.utf8_is_space(characters))] = _Class.WHITE
    for members, char_class in _SPECIAL_CLASSES.items():
        table[list(members.encode())] = char_class
    return table


def _classify_chars(texts: Texts) -> np.ndarray:
    """Return a per-byte array with each character's class at the position of its lead byte."""
    classes = _build_char_class_table().take(texts.data)
    multibyte_starts = np.flatnonzero(texts.data >= 0xC0)
    lead_byte, *next_bytes = (
        texts.octets[multibyte_starts]
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:4]
        .astype(np.int32)
    )
    n_continuation = 1 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
    code_points = lead_byte & (0x3F >> n_continuation)
    for byte in next_bytes:
        code_points = code_points << 6 | byte & 0x3F
    classes[multibyte_starts] = _build_char_class_table()[
        code_points >> 6 * (3 - n_continuation)
    ]
    return classes
