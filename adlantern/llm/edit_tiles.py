"""Find words at edit distance 1 within a task, using dense blockwise comparison of code points.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to at
least the longer word's length minus one. The edit can then be placed at the end of the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Number of words along each side of a comparison tile.
BLOCK_WORDS = 128
# Groups are batched into one matrix until it reaches this many cells.
MATRIX_CELLS = 1 << 16

_PADDING = 0xFFFFFFFF


class Member(NamedTuple):
    """A word in a candidate `group` covering edit positions [`start`, `stop`) in words of `size` code points."""

    size: int
    group: int
    start: int
    stop: int
    word: str
    n: int


def near_words(rows: Iterable[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """Yield (word, match count, first match, its `n`) for each member with a one-edit match in its group.

    Rows are `Member` tuples sorted by size and group. Pairs are counted per tile and never enumerated.
    """
    for members in _batch_groups(map(Member._make, rows)):
        counts = np.zeros(len(members), np.int64)
        first_matches = np.full(len(members), len(members))
        for left, right, tile in _compare_tiles(members):
            for source, target, is_match in (
                (left, right, tile),
                (right, left, tile.T),
            ):
                n_matches = np.count_nonzero(is_match, axis=1)
                counts[source] += n_matches
                np.minimum(
                    first_matches[source],
                    target.start + is_match.argmax(axis=1),
                    out=first_matches[source],
                    where=n_matches > 0,
                )
        for member, count, first_match in zip(
            members, counts.tolist(), first_matches.tolist()
        ):
            if count:
                yield member.word, count, members[first_match].word, members[
                    first_match
                ].n


def _batch_groups(members: Iterable[Member]) -> Iterator[list[Member]]:
    for size, same_size in groupby(members, attrgetter("size")):
        batch = []
        for _, group in groupby(same_size, attrgetter("group")):
            if len(batch) * size >= MATRIX_CELLS:
                yield batch
                batch = []
            batch.extend(group)
        yield batch


def _compare_tiles(
    members: Sequence[Member],
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each pair of blocks that share a group, with a mask marking each one-edit word pair once."""
    (size, *_), groups, starts, stops, words, _ = zip(*members)
    groups, starts, stops = map(np.array, (groups, starts, stops))
    lengths = np.array(list(map(len, words)))
    indices = np.arange(len(words), dtype=np.int32)
    forward, backward = (
        _to_padded_matrix(strings, lengths, size)
        for strings in (words, [word[::-1] for word in words])
    )
    boundaries = np.append(
        np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(words)
    ).astype(np.int32)
    group_ends = boundaries[np.searchsorted(boundaries, indices, "right")]
    is_full_length = lengths == size

    for left_start in range(0, len(words), BLOCK_WORDS):
        left = slice(left_start, left_start + BLOCK_WORDS)
        right_limit = int(group_ends[left][-1])
        for right_start in range(left_start, right_limit, BLOCK_WORDS):
            right = slice(right_start, min(right_start + BLOCK_WORDS, right_limit))
            pair_mask = (indices[left, None] < indices[right]) & (
                indices[right] < group_ends[left, None]
            )
            pair_mask &= is_full_length[left, None] | is_full_length[right]
            prefix_lengths = _common_prefix_lengths(
                forward[:, left], forward[:, right], pair_mask
            )
            pair_mask &= (starts[left, None] <= prefix_lengths) & (
                prefix_lengths < stops[left, None]
            )
            suffix_lengths = _common_prefix_lengths(
                backward[:, left], backward[:, right], pair_mask
            )
            yield left, right, pair_mask & (prefix_lengths + suffix_lengths >= size - 1)


def _to_padded_matrix(
    words: Sequence[str], lengths: np.ndarray, size: int
) -> np.ndarray:
    """Build a padded matrix of code points with one column per word."""
    matrix = np.full((len(words), size), _PADDING, np.uint32)
    matrix[np.arange(size) < lengths[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<u4"
    )
    return np.ascontiguousarray(matrix.T)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of columns selected by `pair_mask`."""
    lengths = np.zeros(pair_mask.shape, np.min_scalar_type(2 * len(left)))
    still_matching = pair_mask.copy()
    for left_chars, right_chars in zip(left, right):
        still_matching &= left_chars[:, None] == right_chars
        if not still_matching.any():
            break
        lengths += still_matching.view(np.uint8)
    return lengths
