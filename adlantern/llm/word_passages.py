"""Apply the `suffix_dedup` suffix array at word level, to find repeated passages of many words but few bytes.

Each word is hashed to a fixed-width code, so a word n-gram becomes a byte sequence. Most texts contain no
duplicates and need no suffix sorting, so they are filtered out by winnowing. An n-gram's fingerprint is the
minimum hash over its shingles of a third of its length, which depends only on the n-gram's own words.
A text is skipped only if all its fingerprints are unique, so no duplicate is missed.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, struct, zeroifnull

from adlantern.llm.frames import (
    row_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
    join_findings,
)
from adlantern.llm.suffix_dedup import merge_spans, find_repeated_spans
from adlantern.llm.tasks import list_array, map_values, struct_array
from adlantern.llm.text_blocks import (
    TextBlock,
    Words,
    find_words,
    map_blocks,
    non_whitespace_mask,
    window_hashes,
)
from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import create_scratch_folder, scratch_scope

CODE_BYTES = 3

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def count_repeated_words(
    docs: DataFrame, min_words: int = 51, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Add `n_repeated_words`, the number of words covered by `min_words`-grams that also occur elsewhere.

    Words are separated by any run of ASCII whitespace. There are no false negatives, but two distinct
    words collide on the same code with a probability of about 1 in 16 million.

    Null text has no words. Each row is a separate document regardless of id, so duplicate rows count as
    repeats of each other. Long texts are not truncated, and empty input gives empty output. Other columns
    are preserved, except that an existing `n_repeated_words` is replaced.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    scratch_dir = create_scratch_folder(docs.sparkSession)
    # Release the encoded corpus as soon as the counts are written.
    with scratch_scope():
        _count_repeated_words(docs, min_words, bucket_bytes).write.parquet(
            scratch_dir, "append"
        )
    counts = docs.sparkSession.read.schema("key binary, n long").parquet(scratch_dir)
    return join_findings(
        docs, counts, lambda row: struct(zeroifnull(row.n).alias("n_repeated_words"))
    )


def _count_repeated_words(
    docs: DataFrame, min_words: int, bucket_bytes: int
) -> DataFrame:
    schema = "text binary, marks array<long>"
    encoded_col = map_blocks(
        text_or_empty(), lambda block: _encode_words(block, min_words), schema
    )
    encoded_docs = checkpoint_and_release_shuffles(
        docs.select(row_key(), encoded_col.alias("coded")).select("key", "coded.*")
    )
    fingerprints = encoded_docs.select("key", explode("marks").alias("mark"))
    candidates = lookup_join(
        fingerprints,
        fingerprints.groupBy("mark").count().filter("count > 1"),
        "mark",
        "inner",
    )
    texts = checkpoint_and_release_shuffles(
        lookup_join(
            encoded_docs.select("key", "text"),
            candidates.select("key").distinct(),
            "key",
            "inner",
        )
    )
    spans = find_repeated_spans(texts, CODE_BYTES * min_words, bucket_bytes)
    return spans.select(
        "key", map_values(_count_complete_codes, pa.int64())("spans").alias("n")
    )


def _encode_words(block: TextBlock, min_words: int) -> pa.Array:
    words = find_words(block, non_whitespace_mask(block.data))
    codes = words.hashes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
    texts = pa.array(
        [codes[start:stop].tobytes() for start, stop in pairwise(words.bounds)],
        pa.binary(),
    )
    return struct_array(text=texts, marks=_select_fingerprints(words, min_words))


def _select_fingerprints(words: Words, min_words: int) -> pa.Array:
    """Return each text's fingerprints. Adjacent n-grams that select the same position share one fingerprint."""
    shingle_size = ceil(min_words / 3)
    shingle_hashes = window_hashes(words.hashes, shingle_size)
    window_size = min_words - shingle_size + 1
    # Pack the position into the low bits so that ties go to the leftmost shingle.
    min_hashes = shingle_hashes & ~_POSITION_MASK | np.arange(
        len(shingle_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    text_indices = words.owners()
    is_selected = np.zeros(len(shingle_hashes), bool)
    is_selected[
        min_hashes[text_indices[: len(min_hashes)] == text_indices[min_words - 1 :]]
        & _POSITION_MASK
    ] = True
    positions = np.flatnonzero(is_selected)
    return list_array(
        np.searchsorted(positions, words.bounds),
        shingle_hashes[positions].view(np.int64),
    )


def _count_complete_codes(found: list[dict]) -> int:
    spans = merge_spans((span["start"], span["stop"]) for span in found)
    return sum(stop // CODE_BYTES - ceil(start / CODE_BYTES) for start, stop in spans)
