"""Convert benchmark items into string-tiling patterns, indexed by seeds for candidate matching.

A seed is a hashed word n-gram of the minimum tile length, or an entire item if the item is shorter. Items
are looked up only by their rare seeds. Text shared by many items, such as a preamble, is extracted into
a separate pattern that represents all of them. A document containing only the preamble is therefore
tiled once instead of once per item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lower,
    monotonically_increasing_id,
    struct,
)

from adlantern.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from adlantern.llm.tasks import list_array, to_list_array, map_rows, struct_array
from adlantern.llm.text_blocks import (
    TextBlock,
    map_blocks,
    window_hashes,
    find_multilingual_words,
)
from adlantern.operators.joins import lookup_join

_SEEDS = pa.list_(
    pa.struct({"seed": pa.int64(), "offset": pa.int32(), "finds": pa.bool_()})
)
_PATTERNS = pa.schema(
    {
        "pattern": pa.int64(),
        "words": pa.list_(pa.int64()),
        "seeds": _SEEDS,
        "shares": pa.list_(pa.int64()),
        **dict.fromkeys(("length", "item_id", "n_items"), pa.int64()),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting benchmark contamination.

    A tile is a matching run of at least `tile_words` words. An item counts as leaked if tiles cover
    at least `min_coverage` of it, or if any tile has at least `passage_words` words.
    """

    min_coverage: float
    tile_words: int
    passage_words: int


def comparable_text() -> Column:
    """Normalize `text` for matching documents to items: lowercase it and treat null as empty."""
    return lower(text_or_empty())


def insert_gap_markers(
    words: np.ndarray, positions: np.ndarray, gap: int
) -> np.ndarray:
    """Insert `gap` between words whose original `positions`, in ascending order, aren't consecutive."""
    return np.insert(words, np.flatnonzero(np.diff(positions) > 1) + 1, gap)


def build_benchmark_patterns(
    benchmark: DataFrame, rule: LeakRule, max_freq: int
) -> DataFrame:
    """Return one row per `pattern`, with its hashed `words` and distinct `seeds`.

    Seeds flagged `finds` are the pattern's lookup keys. A pattern represents `n_items` items and takes
    its `length` and `item_id` from the shortest. A seed is common if it occurs in more than `max_freq`
    distinct texts. An item's own pattern lists the ids of its shared patterns in `shares`.
    """
    hashed = map_blocks(
        col("text"),
        lambda block: _hash_words_and_seeds(block, rule.tile_words),
        "words array<long>, seeds array<long>",
    )
    items = checkpoint_and_release_shuffles(
        benchmark.select(col("item_id").cast("long"), comparable_text().alias("text"))
        .distinct()
        .select("item_id", hashed.alias("hashed"))
        .filter("size(hashed.words) > 0")
        .groupBy("hashed.words", "hashed.seeds")
        .agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
        .withColumn("item", monotonically_increasing_id())
    )
    seeds = items.select("item", explode(array_distinct("seeds")).alias("seed"))
    common = lookup_join(
        seeds,
        seeds.groupBy("seed").count().filter(col("count") > max_freq),
        "seed",
        "inner",
    )
    items = items.join(
        common.groupBy("item").agg(collect_list("seed")), "item", "left"
    ).drop("item")
    return checkpoint_and_release_shuffles(
        map_rows(items, lambda rows: _generate_patterns(rows, rule), _PATTERNS)
        .groupBy("pattern", "words", "seeds", "shares")
        .agg(
            F.min(struct("length", "item_id")).alias("shortest"),
            F.sum("n_items").alias("n_items"),
        )
        .select("pattern", "words", "seeds", "shares", "shortest.*", "n_items")
    )


def _compute_seeds(words: np.ndarray, ngram_size: int) -> np.ndarray:
    return window_hashes(
        words.view(np.uint64), max(1, min(ngram_size, len(words)))
    ).view(np.int64)


def _hash_words_and_seeds(block: TextBlock, ngram_size: int) -> pa.Array:
    words = find_multilingual_words(block)
    seeds = [
        _compute_seeds(words.hashes[start:stop], ngram_size)
        for start, stop in pairwise(words.bounds)
    ]
    return struct_array(
        words=list_array(words.bounds, words.hashes.view(np.int64)),
        seeds=to_list_array(seeds),
    )


def _generate_patterns(items: Iterable[tuple], rule: LeakRule) -> Iterator[tuple]:
    for words, seeds, item_id, n_items, common_seeds in items:
        common_seeds, metadata = set(common_seeds or ()), (len(words), item_id, n_items)
        starts = np.flatnonzero([seed in common_seeds for seed in seeds])
        shared_patterns = (
            dict(_shared_parts(np.array(words), starts, rule)) if common_seeds else {}
        )
        for pattern_id, shared_words in shared_patterns.items():
            offsets = _seed_offsets(
                _compute_seeds(shared_words, rule.tile_words).tolist()
            )
            shared_seeds = [
                (seed, pos, True)
                for seed, pos in offsets.items()
                if seed in common_seeds
            ]
            yield pattern_id, shared_words, shared_seeds, [], *metadata
        if not common_seeds.issuperset(seeds):
            item_seeds = [
                (seed, pos, seed not in common_seeds)
                for seed, pos in _seed_offsets(seeds).items()
            ]
            yield _pattern_id(np.array(words), "item"), words, item_seeds, list(
                shared_patterns
            ), *metadata


def _pattern_id(words: np.ndarray, kind: str) -> int:
    return xxhash.xxh3_64_intdigest(kind.encode() + words.tobytes()) - 2**63


def _seed_offsets(seeds: list[int]) -> dict[int, int]:
    return {seed: offset for offset, seed in enumerate(seeds)}


def _shared_parts(
    words: np.ndarray, starts: np.ndarray, rule: LeakRule
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield shared patterns built from the words covered by an item's common seeds.

    If those words reach `min_coverage`, they form a single template. Otherwise, each contiguous run of
    at least `passage_words` forms a passage. Coverage depends on item length, so only items of the same
    length share a template.
    """
    positions = np.unique(starts[:, None] + np.arange(min(rule.tile_words, len(words))))
    if len(positions) / len(words) >= rule.min_coverage:
        template = insert_gap_markers(words[positions], positions, gap=1)
        yield _pattern_id(template, f"template of {len(words)}"), template
        return
    for run in np.split(words[positions], np.flatnonzero(np.diff(positions) > 1) + 1):
        if len(run) >= rule.passage_words:
            yield _pattern_id(run, "passage"), run
