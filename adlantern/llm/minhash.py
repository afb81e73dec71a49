"""Compute word shingles and circulant MinHash signatures for the texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np

from adlantern.llm.text_blocks import (
    TextBlock,
    find_words,
    lowercase_block,
    non_whitespace_mask,
    window_hashes,
)

UNIVERSE_BITS = 22
SHINGLE_BATCH_SIZE = 256


def shingle_sets(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words
    produces one shingle, or none if it has no words.
    """
    words = find_words(lowercase_block(block), non_whitespace_mask(block.data))
    ngram_hashes = window_hashes(words.hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            yield window_hashes(words.hashes[start:stop], max(stop - start, 1))
        else:
            shingles = np.sort(ngram_hashes[start : stop - width + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


class CirculantMinHash:
    """C-MinHash (Li and Li 2022), which derives all signature coordinates from two permutations.

    The first permutation removes any structure in the input set. Coordinate `k` is then the set's minimum
    under the second permutation, shifted circularly by `k`. A shingle's values for all coordinates are
    therefore contiguous in memory, and no per-coordinate hashing is needed.
    """

    def __init__(self, bands: int, band_width: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << UNIVERSE_BITS, dtype=np.uint32)
        self._coordinates = bands * band_width
        self._initial = rng.permutation(universe)
        self._circulant = np.pad(
            rng.permutation(universe), (0, self._coordinates), "wrap"
        )
        self._band_weights = (
            rng.integers(2**64, size=(bands, band_width), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set.

        Two sets match at each coordinate with probability equal to their Jaccard similarity.
        """
        shape = len(self._initial), self._coordinates
        shifts = np.ndarray(shape, np.uint32, self._circulant, strides=(4, 4))
        indices = self._initial[shingles >> (64 - UNIVERSE_BITS)]
        batches = (
            indices[i : i + SHINGLE_BATCH_SIZE]
            for i in range(0, len(indices), SHINGLE_BATCH_SIZE)
        )
        return reduce(np.minimum, (shifts[batch].min(axis=0) for batch in batches))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, using a different hash for each. An empty set has no buckets."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._band_weights.shape)
        return (bands * self._band_weights).sum(axis=1).view(np.int64)
