"""Segment concatenated names, such as `cheappills`, into words using a unigram model.

The model is a table of the full corpus vocabulary, with no size limit. Each distinct name is joined
to the words it contains, then segmented once using only those entries.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
)

from adlantern.llm.frames import checkpoint_and_release_shuffles, text_key
from adlantern.llm.tasks import map_values
from adlantern.operators.joins import lookup_join

MAX_WORD_LENGTH = 24

# Most short words are in the vocabulary, so out-of-vocabulary words are scored as at least this long.
USUAL_UNKNOWN_LENGTH = 5

# Probability floor for words that must be in the vocabulary.
KNOWN_WORD_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Unigrams:
    """Unigram model: a table of each `word` and its `cost`, defined as `-log(count / total)`."""

    costs: DataFrame
    total: float


@dataclass(frozen=True)
class WordSegmenter:
    """Viterbi word segmenter. An out-of-vocabulary word is ten times less likely per letter."""

    costs: Mapping[str, float]
    total: float

    def cost(self, word: str) -> float:
        """Return the word's negative log probability."""
        if word in self.costs:
            return self.costs[word]
        return log(self.total) + max(len(word), USUAL_UNKNOWN_LENGTH) * log(10)

    def words(self, name: str) -> list[str]:
        """Return the minimum-cost segmentation of `name`."""
        # For each prefix: the cost of its best segmentation and the start index of the last word.
        best = [(0.0, 0)]
        for stop in range(1, len(name) + 1):
            starts = range(max(stop - MAX_WORD_LENGTH, 0), stop)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:stop]), start)
                    for start in starts
                )
            )
        words, stop = [], len(name)
        while stop:
            start = best[stop][1]
            words.append(name[start:stop])
            stop = start
        return words[::-1]


def extract_names(text: Column) -> Column:
    """Extract every run of letters from the lowercased text."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def count_unigrams(texts: DataFrame, known_words: Collection[str] = ()) -> Unigrams:
    """Build a unigram model from `text`. Runs over `MAX_WORD_LENGTH` letters are skipped as non-words."""
    counts = checkpoint_and_release_shuffles(
        texts.select(explode(extract_names(col("text"))).alias("word"))
        .filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1 / KNOWN_WORD_PROBABILITY)
    known = texts.sparkSession.tvf.explode(
        lit(sorted(known_words)).cast("array<string>")
    ).toDF("word")
    all_counts = counts.unionByName(
        known.withColumn("count", lit(total * KNOWN_WORD_PROBABILITY))
    )
    return Unigrams(
        checkpoint_and_release_shuffles(
            all_counts.groupBy("word").agg(F.log(total / F.max("count")).alias("cost"))
        ),
        total,
    )


def segment_texts(texts: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return the `text_key` and `splits` (one word list per name) of each distinct `text` with a letter."""
    text = col("text")
    distinct_texts = (
        texts.select("text")
        .distinct()
        .select(text_key(text), extract_names(text).alias("names"))
    )
    names = checkpoint_and_release_shuffles(
        distinct_texts.select("key", posexplode("names").alias("position", "name"))
    )
    splits = checkpoint_and_release_shuffles(
        _segment_names(
            checkpoint_and_release_shuffles(names.select("name").distinct()), unigrams
        )
    )
    sorted_splits = sort_array(collect_list(struct("position", "words")))
    return (
        lookup_join(names, splits, "name")
        .groupBy("key")
        .agg(sorted_splits.words.alias("splits"))
    )


def _segment_names(names: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Segment each distinct `name` into `words`. Names can be long, so substring rows carry a hash key."""
    total = unigrams.total

    def segment(name: str, vocabulary: list[dict] | None) -> list[str]:
        return WordSegmenter(
            {entry["word"]: entry["cost"] for entry in vocabulary or ()}, total
        ).words(name)

    names = names.select(text_key(col("name")), "name")
    char_windows = regexp_extract_all(
        "name", lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1
    )
    substrings = (
        names.select("key", explode(char_windows).alias("ahead"))
        .select(
            "key", "ahead", explode(sequence(lit(1), length("ahead"))).alias("length")
        )
        .select("key", left("ahead", "length").alias("word"))
    )
    matched_words = (
        lookup_join(substrings, unigrams.costs, "word", "inner")
        .groupBy("key")
        .agg(collect_set(struct("word", "cost")).alias("known"))
    )
    segment_udf = map_values(segment, pa.list_(pa.string()))
    return names.join(matched_words, "key", "left").select(
        "name", segment_udf("name", "known").alias("words")
    )
