"""Exact substring deduplication of long passages using a distributed sparse suffix array.

1. Sample the corpus to choose splitters that range-partition the suffixes into equal-sized buckets.
2. Assign each suffix to a bucket by its leading bytes. Equal suffixes are salted with a hash of their
   origin to avoid skew, so a passage found in a third of all documents is spread across many buckets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes (`suffix_buckets`).
4. Windows that match a splitter's prefix may have a duplicate across that bucket boundary. Compare
   only those again, using 128-bit digests.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from adlantern.llm.frames import (
    row_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
    join_findings,
)
from adlantern.llm.suffix_buckets import anchored_suffixes, compare_suffixes
from adlantern.llm.tasks import (
    map_rows,
    map_values,
    broadcast_per_worker,
    to_spark_type,
)
from adlantern.operators.ranking import with_running_totals
from adlantern.session import shuffle_partitions

# Bound the splitter broadcast: at most MAX_BUCKETS splitters, each LEADING_BYTES long plus a tie-breaker.
MAX_BUCKETS, LEADING_BYTES = 1 << 20, 128
# Maximum buckets sorted per task, even if the session is configured with few shuffle partitions.
BUCKETS_PER_TASK = 8
# Approximate number of text chunks sampled per bucket, and the number of windows per chunk.
STRETCHES_PER_BUCKET, STRETCH_WINDOWS = 16, 1024
# Overlapping contexts total three times the corpus size, so they are dictionary-compressed for the shuffle.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 2000

_RANGE = {"start": pa.int32(), "stop": pa.int32()}
_SAMPLE = pa.schema({"sort_key": pa.binary(), "context": pa.binary()})
_SPANS = pa.schema({"key": pa.binary(), **_RANGE})
_SUFFIXES = pa.schema(
    [("bucket", pa.int32()), *_SPANS, ("anchor", pa.int32()), ("context", pa.binary())]
)
_SPANS_AND_CROSSINGS = pa.schema(
    [*_SPANS, ("slot", pa.int32()), ("windows", pa.binary())]
)
_CROSSING_WINDOW = np.dtype([("digest", "V16"), ("key", "V16"), ("start", "<i4")])
_RESULT = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct(_RANGE)),
        "kept_bytes": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Adds `n_bytes`,
    `n_removed`, `removed_spans` (maximal spans, as byte offsets) and `kept_bytes`, which is binary
    because a span may split a multi-byte character. Each bucket covers up to roughly `bucket_bytes` of text.
    Once `MAX_BUCKETS` is reached, buckets grow with the corpus and the result remains exact.

    Nothing is removed from null texts or texts shorter than `min_bytes`. Each row is a separate document
    regardless of its ID, so duplicate rows match each other and have all their text removed. Long texts
    are not truncated, and empty input produces empty output. Other columns pass through unless an
    output column of the same name replaces them.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    return join_findings(
        docs, find_repeated_spans(texts, min_bytes, bucket_bytes), _dedup_fields
    )


def find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the sorted `spans` of repeated bytes for each `key` whose `text` has any. Spans may overlap."""
    spark = texts.sparkSession
    texts = texts.filter(length("text") >= min_bytes)
    layout = _sample_layout(texts, min_bytes, bucket_bytes)
    get_layout = broadcast_per_worker(spark, layout)
    n_partitions = max(
        shuffle_partitions(spark), ceil(len(layout.splitters) / BUCKETS_PER_TASK)
    )
    bucket_results = checkpoint_and_release_shuffles(
        map_rows(texts, lambda rows: get_layout().route(rows), _SUFFIXES)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda suffixes: get_layout().compare(suffixes),
            to_spark_type(_SPANS_AND_CROSSINGS),
        )
    )
    cross_bucket_spans = (
        bucket_results.filter("slot IS NOT NULL")
        .repartitionById(n_partitions, "slot")
        .groupBy("slot")
        .applyInArrow(
            lambda candidates: _compare_across_buckets(candidates, min_bytes),
            to_spark_type(_SPANS),
        )
    )
    return (
        bucket_results.filter("slot IS NULL")
        .select(*_SPANS.names)
        .unionByName(cross_bucket_spans)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))
    )


def _dedup_fields(found: Column) -> Column:
    """Build the result struct. Only texts with spans to remove are serialized to Python."""
    text = text_or_empty().cast("binary")
    has_repeats = found.isNotNull()
    deduped = map_values(_remove_spans, _RESULT)(
        when(has_repeats, text).otherwise(lit(b"")), found.spans
    )
    unchanged = struct(length(text), lit(0), array(), text).cast(to_spark_type(_RESULT))
    return when(has_repeats, deduped).otherwise(unchanged)


@dataclass(frozen=True)
class _BucketLayout:
    """Bucketing settings shared by all tasks. Bucket `i` holds sort keys from splitter `i - 1` up to `i`."""

    window: int
    splitters: list[bytes]
    dictionary: bytes

    def route(self, rows: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple]:
        """Yield each text's suffixes with their assigned buckets.

        A suffix repeated within a text (e.g. a text of one repeated word) is emitted only once. The
        byte ranges covered by its occurrences are emitted as spans with a null context.
        """
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            level=1, dict_data=dictionary, write_dict_id=False
        ).compress
        seen_keys = set()
        for key, text in rows:
            if key in seen_keys:
                suffixes, repeats = {}, [(0, len(text))]
            else:
                suffixes, repeats = _distinct_suffixes(text, self.window)
                seen_keys.add(key)
            for (context, anchor), start in suffixes.items():
                bucket = bisect_right(
                    self.splitters, _sort_key(context, anchor, key, start)
                )
                yield bucket, key, start, start + len(context), anchor, compress(
                    context
                )
            for start, stop in repeats:
                yield xxhash.xxh3_64_intdigest(key) % (
                    len(self.splitters) + 1
                ), key, start, stop, None, None

    def compare(self, suffixes: pa.Table) -> pa.Table:
        """Return one bucket's repeated spans and the digests of windows that may repeat in other buckets."""
        bucket = suffixes["bucket"][0].as_py()
        known_spans = suffixes.filter(suffixes["context"].is_null())
        suffixes = suffixes.drop_null()
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
        contexts = list(map(decompress, suffixes["context"].to_numpy()))
        bounds = [
            splitter[:LEADING_BYTES]
            for splitter in self.splitters[max(bucket - 1, 0) : bucket + 1]
        ]
        repeats, crossing = compare_suffixes(
            contexts, suffixes["anchor"].to_numpy(), self.window, bounds
        )

        keys = np.array(suffixes["key"].to_pylist(), "V16")
        starts = suffixes["start"].to_numpy()
        indices, start, stop = repeats.T
        spans = pa.table(
            [keys[indices].tolist(), starts[indices] + start, starts[indices] + stop],
            schema=_SPANS,
        )
        indices, start = crossing.T
        windows = np.empty(len(crossing), _CROSSING_WINDOW)
        windows["key"], windows["start"] = keys[indices], starts[indices] + start
        contents = (
            contexts[suffix][offset : offset + self.window]
            for suffix, offset in zip(indices, start)
        )
        windows["digest"] = np.fromiter(
            map(xxhash.xxh3_128_digest, contents), "V16", len(crossing)
        )
        parts = [known_spans.select(_SPANS.names), spans, self._deal_out(windows)]
        return pa.concat_tables(parts, promote_options="permissive").cast(
            _SPANS_AND_CROSSINGS
        )

    def _deal_out(self, windows: np.ndarray) -> pa.Table:
        """Hash-partition windows into one payload per slot. A bucket emits each digest once, limiting skew."""
        slots = np.frombuffer(windows["digest"].tobytes(), "<u4")[::4] % (
            len(self.splitters) + 1
        )
        order = np.argsort(slots)
        used_slots, offsets = np.unique(slots[order], return_index=True)
        payloads = [group.tobytes() for group in np.split(windows[order], offsets)[1:]]
        return pa.table(
            {
                "slot": pa.array(used_slots, pa.int32()),
                "windows": pa.array(payloads, pa.binary()),
            }
        )


def _sample_layout(texts: DataFrame, window: int, bucket_bytes: int) -> _BucketLayout:
    """Sample text chunks and range-partition their suffixes evenly, with the same bucket count per task."""
    n_windows = length("text") - window + 1
    n_chunks = F.ceil(n_windows / STRETCH_WINDOWS)
    total_windows, total_chunks = (
        texts.agg(F.sum(n_windows), F.sum(n_chunks)).fillna(1).first()
    )
    n_tasks = shuffle_partitions(texts.sparkSession)
    n_buckets = min(n_tasks * ceil(total_windows / bucket_bytes / n_tasks), MAX_BUCKETS)
    sample_interval = max(1, total_chunks // (n_buckets * STRETCHES_PER_BUCKET))
    chunks = (
        texts.withColumn(
            "at", explode(sequence(lit(1), n_windows, lit(STRETCH_WINDOWS)))
        )
        .filter(pmod(xxhash64("key", "at"), sample_interval) == 0)
        .select("key", substring("text", col("at"), STRETCH_WINDOWS + window - 1))
    )
    sample = checkpoint_and_release_shuffles(
        map_rows(chunks, partial(_sample_suffixes, window=window), _SAMPLE)
    )
    sample_size = sample.count()
    subsample_id = pmod(xxhash64("sort_key"), sample_size // DICTIONARY_SAMPLES + 1)
    contexts = (
        sample.filter(subsample_id == 0)
        .select("context")
        .limit(DICTIONARY_SAMPLES)
        .toArrow()[0]
    )
    splitters = _select_splitters(sample, ceil(sample_size / n_buckets) or 1)
    return _BucketLayout(window, splitters, _train_dictionary(contexts.to_pylist()))


def _select_splitters(sample: DataFrame, stride: int) -> list[bytes]:
    """Return the sort keys that split the sorted sample into ranges of `stride` rows."""
    ranked = with_running_totals(
        sample.select("sort_key"), [], ["sort_key"], rank=lit(1)
    )
    splitters = ranked.filter(
        f"running_rank % {stride} = 0 AND running_rank < total_rank"
    )
    return sorted(splitters.select("sort_key").toArrow()[0].to_pylist())


def _sample_suffixes(
    rows: Iterator[tuple[bytes, bytes]], window: int
) -> Iterator[tuple[bytes, bytes]]:
    for key, chunk in rows:
        suffixes, _ = _distinct_suffixes(chunk, window)
        for (context, anchor), start in suffixes.items():
            yield _sort_key(context, anchor, key, start), context


def _train_dictionary(contexts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, contexts, k=256, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train a dictionary, so there is also too little for compression to matter.
        return b""


def _distinct_suffixes(
    text: bytes, window: int
) -> tuple[dict[tuple[bytes, int], int], list[list[int]]]:
    """Return the first start of each distinct (context, anchor offset) pair, and the spans of repeated pairs."""
    first_starts = {}

    def iter_repeated_spans() -> Iterator[tuple[int, int]]:
        first_spans = set()
        for start, anchor, stop in anchored_suffixes(text, window):
            if (
                first := first_starts.setdefault(
                    (text[start:stop], anchor - start), start
                )
            ) != start:
                first_spans.add((first, first + stop - start))
                yield start, stop
        yield from first_spans

    return first_starts, merge_spans(sorted(merge_spans(iter_repeated_spans())))


def merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge each span into the previous one if it starts inside it or immediately after it."""
    merged = []
    for start, stop in spans:
        if merged and merged[-1][0] <= start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _sort_key(context: bytes, anchor: int, key: bytes, start: int) -> bytes:
    prefix = context[anchor : anchor + LEADING_BYTES].ljust(LEADING_BYTES, b"\0")
    return prefix + xxhash.xxh3_64_digest(key, start)


def _compare_across_buckets(candidates: pa.Table, window: int) -> pa.Table:
    windows = np.frombuffer(
        b"".join(candidates["windows"].to_numpy()), _CROSSING_WINDOW
    )
    digests = pa.array(
        np.ascontiguousarray(windows["digest"]).view("S16"), pa.binary(16)
    )
    digest_ids = digests.dictionary_encode().indices
    repeats = windows[np.bincount(digest_ids)[digest_ids] > 1]
    return pa.table(
        [repeats["key"].tolist(), repeats["start"].tolist(), repeats["start"] + window],
        schema=_SPANS,
    )


def _remove_spans(text: bytes, found: list[dict] | None) -> tuple:
    spans = merge_spans((span["start"], span["stop"]) for span in found or ())
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    kept_bytes = b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    return len(text), len(text) - len(kept_bytes), list(map(tuple, spans)), kept_bytes
