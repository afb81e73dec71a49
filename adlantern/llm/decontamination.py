"""Detect documents that contain benchmark items, including items that were split up and reordered.

A single scan extracts the corpus seeds (word n-gram hashes) that pass a Bloom filter of benchmark seeds.
These are joined to the seeds from `build_benchmark_patterns`, and greedy string tiling runs on each
document-pattern pair with enough matches. Tiles consist of shared seeds, so tiling needs only their
positions and no text is shuffled for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from adlantern.llm.benchmark_patterns import (
    LeakRule,
    build_benchmark_patterns,
    comparable_text,
    insert_gap_markers,
)
from adlantern.llm.frames import row_key, checkpoint_and_release_shuffles, join_findings
from adlantern.llm.string_tiling import greedy_tiles
from adlantern.llm.tasks import (
    list_array,
    map_values,
    broadcast_per_worker,
    struct_array,
)
from adlantern.llm.text_blocks import (
    TextBlock,
    map_blocks,
    window_hashes,
    find_multilingual_words,
)
from adlantern.operators.joins import lookup_join

# Gives a false positive rate of about 0.1%, unless the filter reaches its size limit.
_FILTER_BYTES_PER_SEED = 128

_LEAK = pa.struct(
    {
        "coverage": pa.float64(),
        "item_id": pa.int64(),
        "n_tiles": pa.int32(),
        "longest_tile": pa.int32(),
        "n_items": pa.int64(),
    }
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tile_words: int = 4,
    passage_words: int = 8,
    crowd: int = 16,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add `leaks`: the benchmark items that each document largely contains or quotes verbatim.

    An item has leaked if tiles cover `min_coverage` of its words, or if one tile has at least `passage_words`
    words, regardless of item length. An item shorter than a tile must match in full. Words are lowercased
    runs of letters and digits; in scripts without spaces, each character is a word.

    `benchmark` has `item_id` and `text`. Each leak has `coverage`, `item_id`, `n_tiles`, `longest_tile` and
    `n_items`, and leaks are sorted by these fields in descending order. A document with any leak is
    `contaminated`. Items with identical words are reported as one leak under their smallest id. Text shared
    by more than `crowd` items is also one leak, attributed to the shortest item; its count excludes items
    that the document matches individually.

    Items and documents that are null or have no words match nothing. Duplicate items count once, while
    different texts with the same or a null id count separately. Each document row is evaluated independently.
    Long texts are read in full, and empty input produces empty output. Other columns pass through unless
    an output column of the same name replaces them.

    Only the filter is broadcast, and its size is capped at `filter_bytes`. If the benchmark is too large
    for that, more false positives reach the join but the result is unchanged.
    """
    rule = LeakRule(min_coverage, min_tile_words, passage_words)
    patterns = build_benchmark_patterns(benchmark, rule, crowd)
    patterns = patterns.withColumn("width", least(size("words"), lit(min_tile_words)))
    seeds = patterns.select("pattern", "width", "length", inline("seeds"))
    seed_filter = broadcast_per_worker(
        docs.sparkSession, _SeedFilter(seeds, filter_bytes)
    )
    hits_col = map_blocks(
        comparable_text(), lambda block: seed_filter().hits(block), _SeedFilter.HITS
    )
    hits = checkpoint_and_release_shuffles(
        docs.select(row_key(), hits_col.alias("hits")).select("key", inline("hits"))
    )

    n_matches = size("matches")
    width = col("width")
    is_candidate = (n_matches * width / col("length") >= min_coverage) | (
        n_matches + width > passage_words
    )
    pairs = checkpoint_and_release_shuffles(_match_seeds(hits, seeds))
    individual_counts = _count_individual_matches(pairs, patterns)
    pairs = (
        pairs.filter(is_candidate)
        .drop("length")
        .join(individual_counts, ["key", "pattern"], "left")
    )
    leak_udf = map_values(lambda *args: _detect_leak(rule, *args), _LEAK)
    leaks = (
        lookup_join(pairs, patterns, "pattern", "inner")
        .withColumn("n_items", col("n_items") - zeroifnull("n_single"))
        .filter("n_items > 0")
        .select(
            "key",
            leak_udf("matches", "words", "length", "item_id", "n_items").alias("leak"),
        )
        .filter("leak IS NOT NULL")
        .groupBy("key")
        .agg(sort_array(collect_list("leak"), asc=False).alias("leaks"))
    )
    return join_findings(
        docs, checkpoint_and_release_shuffles(leaks), _contamination_fields
    )


def _contamination_fields(found: Column) -> Column:
    leaks = coalesce(found.leaks, array())
    return struct(leaks.alias("leaks"), found.isNotNull().alias("contaminated"))


def _match_seeds(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Collect seed `matches` per candidate document-pattern pair. Common seeds join only existing pairs."""
    candidates = lookup_join(hits, seeds.filter("finds"), "seed", "inner")
    common_seeds = lookup_join(
        candidates.select("key", "pattern").distinct(),
        seeds.filter("NOT finds"),
        "pattern",
        "inner",
    )
    return (
        candidates.unionByName(common_seeds.join(hits, ["key", "seed"]))
        .groupBy("key", "pattern", "width", "length")
        .agg(collect_set(array("place", "offset")).alias("matches"))
    )


def _count_individual_matches(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each document and shared pattern, count the member items matched through their own seeds."""
    members = patterns.select("pattern", "n_items", explode("shares").alias("shared"))
    matched = lookup_join(pairs.select("key", "pattern"), members, "pattern", "inner")
    return matched.groupBy("key", col("shared").alias("pattern")).agg(
        F.sum("n_items").alias("n_single")
    )


def _detect_leak(
    rule: LeakRule,
    matches: list[list[int]],
    words: list[int],
    length: int,
    item_id: int | None,
    n_items: int,
) -> tuple | None:
    """Tile a pattern against document words reconstructed from shared seeds, and return the leak or None."""
    pattern = np.array(words).view(np.uint64)
    width = min(rule.tile_words, len(words))
    positions, offsets = (
        np.add.outer(starts, np.arange(width)).ravel() for starts in zip(*matches)
    )
    positions, first_indices = np.unique(positions, return_index=True)
    tiles = greedy_tiles(
        pattern,
        insert_gap_markers(pattern[offsets[first_indices]], positions, gap=0),
        width,
    )
    lengths = [tile_length for *_, tile_length in tiles]
    if lengths and (
        sum(lengths) / length >= rule.min_coverage or lengths[0] >= rule.passage_words
    ):
        return sum(lengths) / length, item_id, len(lengths), lengths[0], n_items
    return None


class _SeedFilter:
    """Single-hash Bloom filter indexed by each seed's leading bits. The bitmap is aggregated in Spark."""

    HITS = "array<struct<place: int, seed: long>>"

    def __init__(self, seeds: DataFrame, max_bytes: int):
        n_seeds, widths = seeds.agg(count("*"), collect_set("width")).first()
        n_bytes = max(8, min(max_bytes, n_seeds * _FILTER_BYTES_PER_SEED))
        self._widths = widths or [1]
        self._shift = 64 - (n_bytes.bit_length() + 2)
        bits = seeds.select(shiftrightunsigned("seed", self._shift).alias("bit"))
        bitmask = expr("bit_or(shiftleft(1L, int(bit % 64)))")
        cells = bits.groupBy(expr("bit div 64")).agg(bitmask).toArrow()
        self._cells = np.zeros(1 << (58 - self._shift), np.uint64)
        self._cells[cells[0].to_numpy()] = cells[1].to_numpy().view(np.uint64)

    def hits(self, block: TextBlock) -> pa.Array:
        """Return each text's seeds that pass the filter, with their starting word positions."""
        words = find_multilingual_words(block)
        text_indices = words.owners()
        starts = []
        seeds = []
        for width in self._widths:
            ngram_hashes = window_hashes(words.hashes, width)
            bits = ngram_hashes >> self._shift
            candidates = np.flatnonzero(
                self._cells.take((bits >> 6).view(np.int64)) >> (bits & 63) & 1
            )
            starts.append(
                candidates[
                    text_indices[candidates] == text_indices[candidates + width - 1]
                ]
            )
            seeds.append(ngram_hashes[starts[-1]].view(np.int64))
        order = np.argsort(np.concatenate(starts))
        starts = np.concatenate(starts)[order]
        seeds = np.concatenate(seeds)[order]
        positions = (starts - words.bounds[text_indices[starts]]).astype(np.int32)
        return list_array(
            np.searchsorted(starts, words.bounds),
            struct_array(place=positions, seed=seeds),
        )
