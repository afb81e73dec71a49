r"""Pre-tokenization for byte-level BPE, using a finite-state transducer.

Text is split into pieces (pre-tokens) according to the standard pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

compiled into a transition table. The pattern needs lookahead, so a transition may also emit a
boundary before the previous character. All chunks of a block are processed in parallel, as in
Mytkowicz et al. (2014), "Data-Parallel Finite-State Machines": each chunk yields a map from entry
state to exit state, and a prefix scan composes the maps.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from adlantern.llm.text_blocks import TextBlock

CHUNK_CHARS = 128

# Character classes. The first five are letters, distinguished by their role in contractions.
LETTER, S_T_M_D, R_V, E, L, DIGIT, SIGN, APOSTROPHE, BLANK, OTHER_SPACE = range(10)
N_KINDS = 10

# States describe the current piece. Whitespace states track its last character and whether it is a run.
FRESH, LETTERS, DIGITS, SIGNS, QUOTE, QUOTE_R_V, QUOTE_L = range(7)
ONE_BLANK, ONE_SPACE, RUN_BLANK, RUN_SPACE = range(7, 11)
N_STATES = 11

CUT_HERE, CUT_BEFORE_PREVIOUS = 1, 2


@dataclass(frozen=True)
class Pieces:
    """Piece `i` spans bytes `edges[i]:edges[i + 1]`, and text `i` spans pieces `bounds[i]:bounds[i + 1]`."""

    edges: np.ndarray
    bounds: np.ndarray
    special: np.ndarray


class PieceSplitter:
    """The compiled transducer. Each special token forms a single piece and acts as a text boundary."""

    def __init__(self, specials: Iterable[bytes] = ()):
        self._kinds = _character_kinds()
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # An input symbol is a character class, offset by N_KINDS for the first character of a text.
        transitions = [
            [
                _transition(FRESH if is_first else state, char_class)
                for state in range(N_STATES)
            ]
            for is_first in (False, True)
            for char_class in range(N_KINDS)
        ]
        self._targets, self._cuts = (
            np.array(transitions, np.uint8).transpose(2, 0, 1).copy()
        )
        self._maps, self._composed, self._symbol_maps = _build_state_maps(self._targets)

    def split(self, block: TextBlock) -> Pieces:
        """Split a block of valid UTF-8 into pieces, recording the indices of the special tokens."""
        offsets = np.flatnonzero(np.append((block.data & 0xC0) != 0x80, True))
        symbols, special_starts = self._symbols(block, offsets)
        boundary_flags = self._run(symbols)
        is_piece_start = np.append((boundary_flags & CUT_HERE) > 0, True)
        is_piece_start[:-2] |= boundary_flags[1:] >= CUT_BEFORE_PREVIOUS
        edges = offsets.take(np.flatnonzero(is_piece_start))
        return Pieces(
            edges,
            np.searchsorted(edges, block.bounds),
            np.searchsorted(edges, special_starts),
        )

    def _symbols(
        self, block: TextBlock, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data = block.data.tobytes()
        symbols = self._kinds.take(
            np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        )
        matches = (
            match
            for text_span in pairwise(block.bounds)
            for match in self._specials.finditer(data, *text_span)
        )
        spans = np.array([match.span() for match in matches], np.int64).reshape(-1, 2)
        for start, stop in np.searchsorted(offsets, spans):
            symbols[start:stop] = SIGN
        segment_starts = np.searchsorted(offsets, np.append(block.bounds, spans))
        symbols[np.setdiff1d(segment_starts, len(symbols))] += N_KINDS
        return symbols, spans[:, 0]

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the boundary flags emitted for each symbol. Each step advances all chunks by one character."""
        padded = np.pad(symbols, (0, -len(symbols) % CHUNK_CHARS))
        steps = np.ascontiguousarray(padded.reshape(-1, CHUNK_CHARS).T)
        map_transitions = self._composed[:, self._symbol_maps].ravel()
        map_ids = np.zeros(steps.shape[1], np.intp)
        for step in steps:
            map_ids = map_transitions.take(map_ids * len(self._symbol_maps) + step)
        states = self._maps[prefix_scan(map_ids, self._composed), FRESH]
        boundary_flags = np.empty_like(steps)
        for step, output in zip(steps * np.uint8(N_STATES), boundary_flags):
            transition_ids = (step + states).astype(np.intp)
            output[:], states = self._cuts.take(transition_ids), self._targets.take(
                transition_ids
            )
        return boundary_flags.T.ravel()[: len(symbols)]


def prefix_scan(map_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Return, for each chunk, the composition of all preceding chunks' state maps. Map 0 is the identity.

    Uses a Hillis-Steele scan, in which every pass doubles the number of chunks that a map covers.
    """
    map_ids, stride = np.insert(map_ids, 0, 0)[:-1], 1
    while stride < len(map_ids):
        map_ids[stride:] = composition_table[map_ids[:-stride], map_ids[stride:]]
        stride *= 2
    return map_ids


def _build_state_maps(
    next_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all reachable state-to-state maps, their composition table and each symbol's map id.

    There are only a few dozen maps, so a chunk stores one map id instead of an exit state per entry state.
    """
    maps = [tuple(range(N_STATES))]
    for current_map in maps:
        maps += sorted(
            {tuple(row) for row in next_states[:, current_map].tolist()} - set(maps)
        )
    map_to_id = {state_map: i for i, state_map in enumerate(maps)}
    composition_table = [
        [map_to_id[tuple(second[state] for state in first)] for second in maps]
        for first in maps
    ]
    symbol_map_ids = [map_to_id[tuple(row)] for row in next_states.tolist()]
    return (
        np.array(maps, np.uint8),
        np.array(composition_table),
        np.array(symbol_map_ids),
    )


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the boundary flags emitted for a character of this class."""
    if (state, char_class) in ((QUOTE, S_T_M_D), (QUOTE_R_V, E), (QUOTE_L, L)):
        return FRESH, 0
    if state == QUOTE:
        return {R_V: (QUOTE_R_V, 0), L: (QUOTE_L, 0)}.get(char_class) or _transition(
            SIGNS, char_class
        )
    is_space = char_class in (BLANK, OTHER_SPACE)
    if is_space and state in (ONE_BLANK, ONE_SPACE, RUN_BLANK, RUN_SPACE):
        return (RUN_BLANK if char_class == BLANK else RUN_SPACE), 0
    # The last character of an incomplete contraction or a whitespace run starts the next piece.
    fallback_states = {
        QUOTE_R_V: LETTERS,
        QUOTE_L: LETTERS,
        RUN_BLANK: ONE_BLANK,
        RUN_SPACE: ONE_SPACE,
    }
    if state in fallback_states:
        next_state, boundary_flags = _transition(fallback_states[state], char_class)
        return next_state, boundary_flags | CUT_BEFORE_PREVIOUS
    if is_space:
        return (ONE_BLANK if char_class == BLANK else ONE_SPACE), CUT_HERE
    run_state = {DIGIT: DIGITS, SIGN: SIGNS, APOSTROPHE: SIGNS}.get(char_class, LETTERS)
    if state in (run_state, ONE_BLANK):
        return run_state, 0
    return (QUOTE if char_class == APOSTROPHE else run_state), CUT_HERE


def _character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), SIGN, np.uint8)
    patterns = {
        LETTER: r"\p{L}",
        DIGIT: r"\p{N}",
        OTHER_SPACE: r"\p{White_Space}",
        BLANK: " ",
    }
    patterns |= {APOSTROPHE: "'", S_T_M_D: "[stmd]", R_V: "[rv]", E: "e", L: "l"}
    for char_class, pattern in patterns.items():
        for match in regex.finditer(f"{pattern}+", all_chars):
            char_classes[match.start() : match.end()] = char_class
    # Unicode versions can differ, so a recently added letter or digit only counts if `tokenizers` agrees.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, reference_char in ((LETTER, "a"), (DIGIT, "0")):
        for character in map(chr, np.flatnonzero(char_classes == char_class).tolist()):
            is_unassigned = unicodedata.category(character) == "Cn"
            if (
                is_unassigned
                and len(pre_tokenizer.pre_tokenize_str(reference_char + character)) > 1
            ):
                char_classes[ord(character)] = SIGN
    return char_classes
