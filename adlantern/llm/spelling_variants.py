"""Group rare spellings under a more frequent word at edit distance 1.

Words are compared in dense tiles (`edit_tiles`), but only within candidate groups. If the edit falls in
one half of the longer word, both words share the other half, so that half serves as a blocking key.
Oversized groups are split by bisecting the edit range again. No word is skipped, and each pair of
neighbours is found in exactly one group: the one whose range contains their first mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adlantern.llm.edit_tiles import Member, near_words
from adlantern.llm.frames import (
    lower_ascii,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from adlantern.llm.tasks import map_rows
from adlantern.operators.joins import lookup_join

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_NEAR_WORDS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return one (`doc_id`, `word`) row per match in each full text, with ASCII letters lowercased.

    Null or empty texts produce no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    matches = regexp_extract_all(lower_ascii(text_or_empty()), lit(pattern), 0)
    return docs.select("doc_id", explode(matches).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` rows."""
    counts = (
        words.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_spelling_variants(
    counts: DataFrame, min_ratio: int = 2, group_words: int = 512
) -> DataFrame:
    """Return each `word` with its `form`, `root`, count `n`, neighbour count `n_near`, and `form_n`.

    Neighbours differ by one inserted, deleted or substituted code point. A word's form is its most frequent
    neighbour (lexicographically smallest on ties), provided that neighbour is more frequent than the word
    and has at least `min_ratio` times its count; otherwise `form` and `form_n` are null. The root is the
    last word in the chain of forms.

    Counts of duplicate words are summed, null counts are treated as 0, and null words and other columns are
    ignored. Empty and very long words get no special handling. Empty input produces empty output.

    `group_words` affects only the execution plan. It caps the size of a comparison group, except for groups
    whose words all differ at the same position, which are bounded by the alphabet size.
    """
    words = checkpoint_and_release_shuffles(
        counts.groupBy(make_valid_utf8("word").alias("word"))
        .agg(zeroifnull(F.sum(col("n").cast("long"))).alias("n"))
        .filter("word IS NOT NULL")
    )
    members = reduce(DataFrame.union, _build_candidate_groups(words, group_words))
    sorted_members = members.repartition("group").sortWithinPartitions(
        "size", "group", desc("n"), "word"
    )
    neighbour_stats = (
        map_rows(sorted_members, near_words, _NEAR_WORDS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            min_by("best", struct(-col("best_n"), "best")).alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )
    is_variant = (col("best_n") > col("n")) & (col("best_n") >= min_ratio * col("n"))
    word_forms = checkpoint_and_release_shuffles(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            when(is_variant, col("best")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_variant, col("best_n")).alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_candidate_groups(words: DataFrame, group_words: int) -> Iterator[DataFrame]:
    """Yield the `Member` rows of all groups. A word may be the longer of a pair or one code point shorter."""
    size = explode(array(length("word"), length("word") + 1))
    to_split = words.withColumn("size", size).withColumns(
        {"start": lit(0), "stop": col("size")}
    )
    needs_split = (col("n_members") > group_words) & (col("stop") - col("start") > 1)
    while True:
        halves = _bisect_edit_ranges(to_split)
        groups = halves.groupBy("group").agg(
            count("*").alias("n_members"),
            bool_or(length("word") == col("size")).alias("has_long"),
        )
        members = checkpoint_and_release_shuffles(
            lookup_join(
                halves, groups.filter("n_members > 1 AND has_long"), "group", "inner"
            )
        )
        yield members.filter(~needs_split).select(*Member._fields)
        if (to_split := members.filter(needs_split)).isEmpty():
            return


def _bisect_edit_ranges(members: DataFrame) -> DataFrame:
    """Emit one row per half of each member's edit range, keyed by the characters outside that half."""
    midpoint = expr("start + shiftright(stop - start, 1)")
    halves = array(
        struct("start", midpoint.alias("stop")), struct(midpoint.alias("start"), "stop")
    )
    affixes = left("word", "start"), right("word", col("size") - col("stop"))
    return (
        members.select("word", "n", "size", inline(halves))
        .filter("start < stop")
        .withColumn("group", xxhash64("size", "start", "stop", *affixes))
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each word that has a form by pointer jumping, doubling the hop count each pass."""
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = checkpoint_and_release_shuffles(
            lookup_join(links, links.toDF("root", "further"), "root")
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return links
        links = next_hops.select("word", coalesce("further", "root").alias("root"))
