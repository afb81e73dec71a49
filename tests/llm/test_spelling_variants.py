"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from adlantern.llm.spelling_variants import (
    _build_candidate_groups,
    count_words,
    group_spelling_variants,
    extract_words,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    short, long = sorted((left, right), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def brute_force_variants(counts, adjacency=None):
    neighbours = adjacency or {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: form for word, form in best.items() if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return in_any_order(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("group_words", [2, 512])
def test_dense_vocabulary_matches_brute_force(spark, spread_out, group_words):
    rng = random.Random(group_words)
    words = [
        "".join(rng.choices("abé😀\0", [9, 9, 2, 1, 1], k=rng.randint(0, 9)))
        for _ in range(1200)
    ]
    words += ["stemstem" + "".join(suffix) for suffix in product("abc", repeat=5)]
    counts = {word: rng.choice([1, 1, 2, 3, 5, 8, 40, 100]) for word in words}
    grouped = group_spelling_variants(
        spark.createDataFrame(counts.items(), WORD_COUNTS_SCHEMA),
        group_words=group_words,
    )
    assert in_any_order(grouped.collect()) == brute_force_variants(counts)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 41)}
    grouped = group_spelling_variants(
        spark.createDataFrame(counts.items(), WORD_COUNTS_SCHEMA)
    ).collect()
    assert {row.root for row in grouped} == {"a" * 40}
    assert in_any_order(grouped) == brute_force_variants(counts)


def test_candidate_group_size_is_bounded_for_words_with_a_common_prefix(spark):
    rows = [
        ("samebeginning" + "".join(suffix), 3)
        for suffix in product("abcdefgh", repeat=4)
    ]
    levels = _build_candidate_groups(
        spark.createDataFrame(rows, WORD_COUNTS_SCHEMA), group_words=100
    )
    group_sizes = Counter(row.group for members in levels for row in members.collect())
    assert 1 < max(group_sizes.values()) <= 100


def test_handles_edge_case_word_counts(spark):
    long_word = "xy" * 20_000
    rows = [
        (None, 9),
        ("", 1),
        ("a", None),
        ("b", 1),
        ("b", 1),
        ("c", None),
        (long_word, 1),
        (long_word + "z", 2),
    ]
    counts = spark.createDataFrame(rows, WORD_COUNTS_SCHEMA).withColumns(
        dict.fromkeys(["form", "size"], lit("theirs"))
    )
    grouped = group_spelling_variants(counts)
    empty_result = group_spelling_variants(counts.limit(0))
    assert in_any_order(grouped.collect()) == in_any_order(
        [
            ("", "b", "b", 1, 3, 2),
            ("a", "b", "b", 0, 3, 2),
            ("b", None, "b", 2, 3, None),
            ("c", "b", "b", 0, 3, 2),
            (long_word, long_word + "z", long_word + "z", 1, 1, 2),
            (long_word + "z", None, long_word + "z", 2, 1, None),
        ]
    )
    assert (empty_result.collect(), empty_result.dtypes) == ([], grouped.dtypes)


def test_words_with_zero_or_null_counts_do_not_map_to_each_other(spark):
    grouped = group_spelling_variants(
        spark.createDataFrame([("a", 0), ("b", None)], WORD_COUNTS_SCHEMA)
    )
    assert in_any_order(grouped.collect()) == [
        ("a", None, "a", 0, 1, None),
        ("b", None, "b", 0, 1, None),
    ]


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [(1, "ÉCOLE École-école, twice2TWICE"), *EDGE_CASE_ROWS]
    ).withColumn("word", lit("x"))
    counts = count_words(extract_words(docs), min_count=2)
    assert in_any_order(counts.collect()) == [("comes", 2), ("twice", 4), ("École", 2)]
