"""Process a task's texts as byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import DataType

from adlantern.llm.frames import WHITE_SPACE
from adlantern.llm.tasks import nondeterministic_arrow_udf, release_freed_memory

BLOCK_BYTES = 1 << 20

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_NOT_SPACE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)

# Unicode ranges of scripts written without spaces: Thai to Myanmar, Khmer, kana, and three CJK ranges.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
# Punctuation and symbols among the full-width forms.
_FULLWIDTH_PUNCTUATION_RANGES = (
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass(frozen=True)
class Words:
    """Byte ranges and hashes of the words in a block. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def as_block(texts: pa.Array) -> TextBlock:
    """Convert an Arrow array of texts to a `TextBlock`. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return TextBlock(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Yield the texts in order, in blocks of at most `block_bytes`. A longer text gets its own block."""
    batch, first = as_block(texts), 0
    while first < len(batch):
        start = batch.bounds[first]
        last = max(
            first + 1, np.searchsorted(batch.bounds, start + block_bytes, "right") - 1
        )
        yield TextBlock(
            batch.data[start : batch.bounds[last]],
            batch.bounds[first : last + 1] - start,
        )
        first = last


def map_blocks(
    texts: Column, func: Callable[[TextBlock], pa.Array], result_type: DataType | str
) -> Column:
    """Apply `func` to each block of texts and return a column with one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, text_blocks(batch))
        release_freed_memory()

    return nondeterministic_arrow_udf(apply, result_type)(texts)


def lowercase_block(block: TextBlock) -> TextBlock:
    """Return the block with ASCII letters lowercased."""
    return TextBlock(
        np.frombuffer(block.data.tobytes().lower(), np.uint8), block.bounds
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return _NOT_SPACE.take(data)


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, excluding whitespace, ASCII symbols and common Unicode punctuation."""
    mask = _LETTER_OR_DIGIT.take(data)
    multibyte = np.flatnonzero(data[:-1] >= 0xC2)
    lead = data[multibyte]
    second = data[multibyte + 1]
    latin_punct = multibyte[lead == 0xC2]
    general_and_cjk_punct = multibyte[
        ((lead == 0xE2) & (second <= 0x81)) | ((lead == 0xE3) & (second == 0x80))
    ]
    for starts, width in ((latin_punct, 2), (general_and_cjk_punct, 3)):
        mask[np.minimum(starts[:, None] + np.arange(width), len(data) - 1)] = False
    return mask


def find_multilingual_words(block: TextBlock) -> Words:
    """Tokenize into alphanumeric runs, with one word per character in scripts written without spaces."""
    mask = word_byte_mask(block.data)
    starts = np.flatnonzero(block.data >= 0xE0)
    lead, *rest = (
        block.data.take(starts + offset, mode="clip").astype(int) for offset in range(4)
    )
    code_points, widths = (lead & 0x0F) << 12 | (rest[0] & 0x3F) << 6 | rest[
        1
    ] & 0x3F, 3 + (lead >= 0xF0)
    code_points = np.where(widths == 4, code_points << 6 | rest[2] & 0x3F, code_points)
    boundary_counts = (
        np.searchsorted(np.ravel(ranges), code_points, "right")
        for ranges in (_FULLWIDTH_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
    )
    is_punct, is_unspaced = (count % 2 == 1 for count in boundary_counts)
    np.put(mask, starts[is_punct, None] + np.arange(3), False, mode="clip")
    return find_words(
        block,
        mask,
        starts[is_unspaced],
        np.minimum(starts + widths, len(mask))[is_unspaced],
    )


def find_words(block: TextBlock, mask: np.ndarray, *breaks: np.ndarray) -> Words:
    """Tokenize into maximal runs of bytes set in `mask`, splitting at text boundaries and `breaks` offsets."""
    mid_word = np.zeros(len(mask) + 1, bool)
    mid_word[1:-1] = mask[:-1] & mask[1:]
    mid_word[np.concatenate([block.bounds, *breaks])] = False
    starts = np.flatnonzero(mask & ~mid_word[:-1])
    stops = np.flatnonzero(mask & ~mid_word[1:]) + 1
    return Words(
        starts,
        stops,
        hash_ranges(block.data, starts, stops),
        np.searchsorted(starts, block.bounds),
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    n_chunks = (stops - starts + 7) >> 3
    chunk_offsets = np.cumsum(n_chunks) - n_chunks
    positions = np.repeat(starts - 8 * chunk_offsets, n_chunks) + np.arange(
        0, 8 * n_chunks.sum(), 8
    )
    remaining = (np.repeat(stops, n_chunks) - positions).view(np.uint64)
    values = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        splitmix64_finalize(splitmix64_finalize(values) + remaining), chunk_offsets
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words. Intended for small widths."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= HASH_BASE
        windows += hashes[offset : offset + n_windows]
    return windows


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit integers in which each bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
