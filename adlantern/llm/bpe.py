"""Byte-pair encoding (BPE) and decoding between text and token ids. Neither requires a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from adlantern.llm.frames import text_or_empty, with_struct_fields
from adlantern.llm.piece_splitter import PieceSplitter
from adlantern.llm.tasks import (
    ROW_BATCH_SIZE,
    list_array,
    broadcast_per_worker,
    struct_array,
)
from adlantern.llm.text_blocks import TextBlock, map_blocks
from adlantern.llm.vocabulary import Vocabulary

# Limits of the per-worker token id cache: number of cached pieces, and bytes per cached piece.
REMEMBERED_PIECES, REMEMBERED_BYTES = 600_000, 32

_MERGED_SENTINEL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding `token_ids` and the token count `n_tokens`.

    No BOS or EOS token is added; special token strings in the text map to their ids. Null or empty text
    produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    regardless of id, and are never truncated. Empty input produces empty output. Other columns pass
    through unless a result column of the same name overwrites them.
    """
    codec = broadcast_per_worker(docs.sparkSession, BytePairCodec(vocabulary))
    ids = map_blocks(
        make_valid_utf8(text_or_empty()),
        lambda block: codec().encode(block),
        "array<int>",
    )
    return _with_token_count(docs.withColumn("token_ids", ids))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, into a `decoded_text` column.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Rows are decoded independently and are never truncated. Empty input produces
    empty output. Other columns pass through, but an existing `decoded_text` is overwritten.
    """
    codec = broadcast_per_worker(rows.sparkSession, BytePairCodec(vocabulary))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), ROW_BATCH_SIZE):
                yield codec().decode(batch.slice(offset, ROW_BATCH_SIZE))

    decoded = arrow_udf(decode_batches, "string")(col("token_ids").cast("array<int>"))
    return rows.withColumn("decoded_text", decoded)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, cache_size: int | None = None
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two.

    Each worker caches the token ids of `cache_size` pieces, trading memory for speed.

    Null or empty text produces no tokens and decodes to an empty string. Rows are processed independently,
    regardless of id, and are never truncated. Empty input produces empty output. Other columns pass
    through unless a result column of the same name overwrites them.
    """
    codec = broadcast_per_worker(
        docs.sparkSession, BytePairCodec(vocabulary, cache_size)
    )

    def round_trip(block: TextBlock) -> pa.Array:
        ids = codec().encode(block)
        return struct_array(token_ids=ids, decoded_text=codec().decode(ids))

    schema = "token_ids array<int>, decoded_text string"
    result = map_blocks(make_valid_utf8(text_or_empty()), round_trip, schema)
    return _with_token_count(with_struct_fields(docs, result))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


class BytePairCodec:
    """BPE codec that encodes each distinct piece in a block once and caches results across blocks."""

    def __init__(self, vocabulary: Vocabulary, cache_size: int | None = None):
        self._capacity = cache_size or REMEMBERED_PIECES
        self._splitter = PieceSplitter(vocabulary.specials)
        self._byte_ids = vocabulary.byte_ids
        self._specials = vocabulary.specials
        self._ranks = [*vocabulary.ranks(), {}]
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self._strings = pa.array([*vocabulary.tokens, b""], pa.binary())
        self._remembered: dict[bytes, bytes] = {}

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        unknown_id = len(self._strings) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        joined = pc.binary_join(list_array(offsets, self._strings.take(ids)), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encode(self, block: TextBlock) -> pa.ListArray:
        """Encode each text in a block into a list of token ids."""
        # Evict the newest entries, since frequent pieces tend to be cached first.
        if len(self._remembered) > self._capacity:
            while len(self._remembered) > self._capacity * 3 // 4:
                self._remembered.popitem()
        pieces = self._splitter.split(block)
        buffers = [None, pa.py_buffer(pieces.edges), pa.py_buffer(block.data)]
        indexed = pa.Array.from_buffers(
            pa.large_binary(), len(pieces.edges) - 1, buffers
        ).dictionary_encode()
        get_cached = self._remembered.get
        distinct = indexed.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = [get_cached(piece) or self._packed_ids(piece) for piece in distinct]
        ids = np.frombuffer(b"".join(packed), np.int32)
        piece_ids = list_array(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        ).take(indexed.indices)
        return list_array(piece_ids.offsets.to_numpy()[pieces.bounds], piece_ids.values)

    def merge(self, piece: bytes) -> list[int]:
        """Return a piece's token ids, merging the lowest-ranked pair first and the leftmost on ties.

        Symbols form a doubly linked list. Candidate merges are kept in a heap, with rank and position
        packed into one integer. An entry becomes stale when either symbol is merged elsewhere and is
        skipped when popped, so a piece of n bytes takes O(n log n).
        """
        ranks, merged_ids = self._ranks, self._merged
        # The trailing sentinel never merges and guards both ends of the list.
        symbols = [*map(self._byte_ids.__getitem__, piece), _MERGED_SENTINEL]
        prev_links = list(range(-1, len(piece)))
        next_links = list(range(1, len(piece) + 2))
        heap = [
            rank << 32 | left
            for left in range(len(piece) - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = merged_ids[rank]
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            symbols[left], symbols[right] = merged, _MERGED_SENTINEL
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank << 32 | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank << 32 | left)
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def _packed_ids(self, piece: bytes) -> bytes:
        special_id = self._specials.get(piece)
        packed = array(
            "i", self.merge(piece) if special_id is None else [special_id]
        ).tobytes()
        if len(piece) <= REMEMBERED_BYTES:
            self._remembered[piece] = packed
        return packed
