"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), on sequences of hashed words."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque

import numpy as np

from adlantern.llm.text_blocks import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches (tiles) as (pattern start, text start, length).

    Each pass finds the length of the longest match among unmarked words by binary search with
    Karp-Rabin hashes, then marks the matches of that length from left to right. Tiles may appear in any
    order in the text, so reordered passages are still detected.
    """
    pattern_seq = _TiledSequence(pattern)
    text_seq = _TiledSequence(text)
    tiles = []
    upper_bound = min(len(pattern), len(text)) + 1

    def has_no_match(length: int) -> bool:
        return set(pattern_seq.free_windows(length)[1]).isdisjoint(
            text_seq.free_windows(length)[1]
        )

    while n_matching_lengths := bisect_left(
        range(min_length, upper_bound), True, key=has_no_match
    ):
        length = upper_bound = min_length + n_matching_lengths - 1
        starts_by_hash = defaultdict(deque)
        for text_start, digest in zip(*text_seq.free_windows(length)):
            starts_by_hash[digest].append(text_start)
        for pattern_start, digest in zip(*pattern_seq.free_windows(length)):
            pattern_span = slice(pattern_start, pattern_start + length)
            while starts_by_hash[digest] and not pattern_seq.marked[pattern_span].any():
                text_start = starts_by_hash[digest].popleft()
                text_span = slice(text_start, text_start + length)
                if not text_seq.marked[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                    tiles.append((pattern_start, text_start, length))
    return tiles


class _TiledSequence:
    """Tracks which words are covered by a tile, with prefix sums for computing any window's hash."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._sums = np.cumulative_sum(
            words * np.full(len(words), HASH_BASE).cumprod(), include_initial=True
        )
        self._shifts_back = np.full(len(words), _INVERSE_BASE).cumprod()

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all windows of this length that contain no marked word."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        hashes = (self._sums[starts + length] - self._sums[starts]) * self._shifts_back[
            starts
        ]
        return starts.tolist(), hashes.tolist()
