"""Task-level operations on a sparse suffix array: selecting suffixes and comparing them within a bucket.

A *window* is a substring of the minimum repeat length. Sorting the suffix at every byte offset would
shuffle hundreds of times the corpus size. Instead, each window selects an *anchor* (its minimizer): the
position where the next few bytes, the *lead*, have the lowest hash. This depends only on the window's
content, so equal windows select the same offset and adjacent windows usually share an anchor. Only
suffixes at anchors are sorted, each with its *context*: the surrounding bytes that its windows cover. Two
windows are equal if and only if they match from the anchor forward to their end and back to their start.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from adlantern.llm.multikey_sort import (
    common_prefix_lengths,
    multikey_quicksort,
    adjacent_prefix_lengths,
)

MAX_LEAD_BYTES = 32
WINDOW_BATCH_SIZE = 1 << 16

# Mixing constants for hashing leads. They affect which suffixes are sorted, but not the result.
_HASH_MASK = 0x5BD1E995
_HASH_FACTOR = 0x9E3779B1
_FINAL_FACTOR = 0x85EBCA6B


class Comparison(NamedTuple):
    """The comparison result for one bucket, as suffix indices and offsets into their contexts.

    `repeats` has (suffix, start, stop) rows for bytes covered by windows duplicated within the bucket.
    `crossing` has a (suffix, start) row for each distinct window that may also occur in another bucket.
    """

    repeats: np.ndarray
    crossing: np.ndarray


def lead_bytes(window: int) -> int:
    """Return the lead length: a power of two, at most half the window unless the window is one byte."""
    return min(MAX_LEAD_BYTES, 1 << max(window.bit_length() - 2, 0))


def anchored_suffixes(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, anchor, stop) for each run of windows sharing an anchor, covering `text[start:stop]`."""
    lead_length = lead_bytes(window)
    n_candidates = window - lead_length + 1
    for offset in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
        hashes = np.frombuffer(
            text[offset : offset + WINDOW_BATCH_SIZE + window - 1], np.uint8
        ).astype(np.uint32)
        for level in range(lead_length.bit_length() - 1):
            half = 1 << level
            hashes = (hashes[:-half] ^ _HASH_MASK) * _HASH_FACTOR + hashes[half:]
        # Pack the position into the low bits so that ties go to the leftmost lead.
        minima = (hashes * _FINAL_FACTOR).astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
        for start, anchor, end in zip(
            starts, minima[starts].tolist(), [*starts[1:], len(minima)]
        ):
            yield offset + start, offset + (
                anchor & 0xFFFFFFFF
            ), offset + end - 1 + window


def compare_suffixes(
    contexts: Sequence[bytes],
    anchors: np.ndarray,
    window: int,
    splitters: Sequence[bytes],
) -> Comparison:
    """Sort a bucket's suffixes, given as contexts and anchor offsets, and find duplicate windows.

    `splitters` holds the leading bytes of the one or two suffixes that bound the bucket's range.
    """
    offsets = anchors.tolist()
    forward = _to_byte_matrix(
        [context[anchor:] for context, anchor in zip(contexts, offsets)], window
    )
    order = multikey_quicksort(forward)
    forward = forward[order]
    forward_lcp = adjacent_prefix_lengths(forward)
    splitter_lcp = _splitter_prefix_lengths(forward, splitters)

    # A duplicate requires a longest common prefix (LCP) with a neighbour or splitter that covers the lead.
    max_lcp = np.maximum.reduce([forward_lcp, np.roll(forward_lcp, -1), splitter_lcp])
    is_candidate = max_lcp >= lead_bytes(window)
    order, forward_lcp, splitter_lcp = (
        order[is_candidate],
        forward_lcp[is_candidate],
        splitter_lcp[is_candidate],
    )
    backward = _to_byte_matrix(
        [contexts[suffix][: offsets[suffix]][::-1] for suffix in order.tolist()], window
    )
    backward_order = multikey_quicksort(backward)
    backward_lcp = adjacent_prefix_lengths(backward[backward_order])
    backward_rank = np.argsort(backward_order)

    # A suffix's windows start between `min_lookback` and `max_lookback` bytes before its anchor.
    max_lookback = anchors[order]
    min_lookback = (
        max_lookback + window - np.fromiter(map(len, contexts), np.int64)[order]
    )
    min_match = np.full(len(order), window)
    max_match = np.full(len(order), -1)
    crossing = []
    for lookback in range(window - lead_bytes(window) + 1):
        active = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        forward_group = np.cumsum(forward_lcp < window - lookback)[active]
        backward_group = np.cumsum(backward_lcp < lookback)[backward_rank[active]]
        _, first_indices, group_ids, counts = np.unique_all(
            forward_group << 32 | backward_group
        )
        duplicates = active[counts[group_ids] > 1]
        distinct = active[first_indices]
        min_match[duplicates], max_match[duplicates] = (
            np.minimum(min_match[duplicates], lookback),
            lookback,
        )
        boundary_rows = distinct[splitter_lcp[distinct] >= window - lookback]
        crossing.append(
            np.column_stack(
                [order[boundary_rows], max_lookback[boundary_rows] - lookback]
            )
        )
    repeats = np.column_stack(
        [order, max_lookback - max_match, max_lookback - min_match + window]
    )[max_match >= 0]
    return Comparison(repeats, np.concatenate(crossing))


def _to_byte_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    width += -width % 8
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)


def _splitter_prefix_lengths(
    suffixes: np.ndarray, splitters: Sequence[bytes]
) -> np.ndarray:
    """Return an upper bound on each suffix's LCP with any suffix in another bucket.

    The bound holds because a splitter always sorts between the two suffixes.
    """
    bound = np.zeros(len(suffixes), np.int64)
    for splitter in splitters:
        prefix = np.frombuffer(splitter[: suffixes.shape[1]], np.uint8)
        lcp = common_prefix_lengths(suffixes[:, : len(prefix)], prefix)
        bound = np.maximum(bound, np.where(lcp == len(prefix), suffixes.shape[1], lcp))
    return bound
