"""Tests for greedy string tiling against a brute-force reference, and leak detection in synthetic documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlantern.llm.decontamination import flag_contamination
from adlantern.llm.string_tiling import greedy_tiles
from adlantern.llm.text_blocks import splitmix64_finalize
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order, words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_tiles(pattern, text, min_length):
    pattern, text = list(pattern), list(text)
    for length in range(len(pattern), min_length - 1, -1):
        for start in range(len(pattern) - length + 1):
            for offset in range(len(text) - length + 1):
                if pattern[start : start + length] == text[offset : offset + length]:
                    pattern[start : start + length], text[offset : offset + length] = (
                        "p" * length,
                        "t" * length,
                    )
                    yield start, offset, length


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiles_are_longest_non_overlapping_matches(pattern, text, min_length):
    hashed = (
        splitmix64_finalize(np.array(sequence, np.uint64))
        for sequence in (pattern, text)
    )
    assert greedy_tiles(*hashed, min_length) == list(
        brute_force_tiles(pattern, text, min_length)
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64])
def test_detects_full_reordered_and_partial_leaks(spark, filter_bytes):
    item = words(1, 40)
    other_item = words(2, 20)
    filler = words(3, 40_000)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, " ".join(other_item)),
        (3, None),
        (4, "a row that"),
    ]
    texts = {
        1: filler + item + filler,
        2: [*item[30:], "x", *item[10:30], *item[:10]],
        3: [f"“{word[:-1]}{word[-1].replace('é', 'É')}”," for word in item],
        4: item[:20],
        5: item[:19] * 3,
        6: [
            word
            for start in range(0, 39, 3)
            for word in (*item[start : start + 3], "x")
        ],
        7: item[5:35] + other_item,
        8: filler[:100] + item[:15],
        9: item[15:30] + filler[:100],
    }
    docs = documents(
        spark, [*((n, " ".join(text)) for n, text in texts.items()), *EDGE_CASE_ROWS]
    )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    flagged = flag_contamination(docs, benchmark, filter_bytes=filter_bytes).collect()
    assert len(flagged) == len(texts) + len(EDGE_CASE_ROWS)
    assert all(row.contaminated == (row.leaks != []) for row in flagged)
    assert {
        row.doc_id: list(map(tuple, row.leaks)) for row in flagged if row.contaminated
    } == {
        1: [(1.0, 1, 1, 40, 1)],
        2: [(1.0, 1, 3, 20, 1)],
        3: [(1.0, 1, 1, 40, 1)],
        4: [(0.5, 1, 1, 20, 1)],
        5: [(0.475, 1, 1, 19, 1)],
        7: [(1.0, None, 1, 20, 1), (0.75, 1, 1, 30, 1)],
        8: [(0.375, 1, 1, 15, 1)],
        9: [(0.375, 1, 1, 15, 1)],
        903: [(1.0, 4, 1, 3, 1)],
    }


def test_leak_requires_one_long_match_or_half_item_coverage(spark):
    item, long_item = words(1, 40), words(2, 1000)
    fragments = [
        word for start in range(0, 40, 10) for word in (*item[start : start + 5], "x")
    ]
    texts = {
        1: long_item[500:508],
        2: long_item[500:507],
        3: fragments,
        4: fragments[1:],
    }
    docs = documents(spark, [(n, " ".join(text)) for n, text in texts.items()])
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(long_item))], BENCHMARK_SCHEMA
    )
    leaks = {
        row.doc_id: list(map(tuple, row.leaks))
        for row in flag_contamination(docs, benchmark).collect()
    }
    assert leaks == {1: [(0.008, 2, 1, 8, 1)], 2: [], 3: [(0.5, 1, 4, 5, 1)], 4: []}


def test_empty_benchmark_flags_nothing(spark):
    flagged = flag_contamination(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert [row.contaminated for row in flagged.collect()] == [False] * len(
        EDGE_CASE_ROWS
    )


def get_leaks(spark, texts, items, **options):
    docs = documents(spark, list(enumerate(texts)))
    benchmark = documents(spark, items).toDF("item_id", "text")
    rows = flag_contamination(docs, benchmark, **options).collect()
    return [
        list(map(tuple, row.leaks)) for row in sorted(rows, key=lambda row: row.doc_id)
    ]


def brute_force_leaks(text, items):
    for item_id, item in items:
        pattern = item.split()
        lengths = [
            length
            for *_, length in brute_force_tiles(
                pattern, text.split(), min(4, len(pattern))
            )
        ]
        if lengths and (2 * sum(lengths) >= len(pattern) or lengths[0] >= 8):
            yield sum(lengths) / len(pattern), item_id, len(lengths), lengths[0], 1


@pytest.mark.parametrize(("crowd", "filter_bytes"), [(100, 1 << 20), (100, 8), (1, 64)])
def test_leaks_match_brute_force_on_random_corpora(
    spark, spread_out, crowd, filter_bytes
):
    rng = random.Random(5)

    def make_random_text(min_words, max_words):
        return " ".join(
            rng.choices("abcde", [6, 4, 2, 1, 1], k=rng.randint(min_words, max_words))
        )

    questions = sorted({"e d e", *(make_random_text(9, 22) for _ in range(25))})
    items = [(rng.choice([None, 1, 2, 3]), question) for question in questions]
    texts = [make_random_text(0, 22) for _ in range(150)]
    actual = get_leaks(spark, texts, items * 2, crowd=crowd, filter_bytes=filter_bytes)
    expected = [list(brute_force_leaks(text, items)) for text in texts]
    assert list(map(bool, actual)) == list(map(bool, expected))
    assert 30 < sum(map(bool, actual)) < 120
    if crowd > len(items):
        assert list(map(in_any_order, actual)) == list(map(in_any_order, expected))


def test_handles_short_items_and_scripts_without_spaces(spark):
    question = "下列哪一个城市，是\U00020bb7国的首都？"
    items = [
        (1, "Name three planets."),
        (2, question),
        (3, "?!"),
        (4, "NAME three planets"),
    ]
    items += [(1, "Count ten")]
    texts = [
        "so: name three planets, count ten",
        "name three big planets",
        f"他问{question}我不知道",
        "城市很大?!",
    ]
    tied_leaks = [(1.0, 1, 1, 3, 2), (1.0, 1, 1, 2, 1)]
    assert get_leaks(spark, texts, items) == [tied_leaks, [], [(1.0, 2, 1, 13, 1)], []]


@pytest.mark.parametrize("own_words", [6, 30])
def test_preamble_shared_by_many_items_is_reported_as_one_leak(spark, own_words):
    preamble = " ".join(words(0, 10))
    length = 10 + own_words
    items = [(n, " ".join([preamble, *words(n, own_words)])) for n in range(1, 2001)]
    preamble_leak = (10 / length, 1, 1, 10)
    full_leak = (1.0, 7, 1, length, 1)
    texts = [f"just the {preamble} alone", items[6][1], " ".join(words(0, 7))]
    assert get_leaks(spark, texts, items) == [
        [(*preamble_leak, 2000)],
        [full_leak, (*preamble_leak, 1999)],
        [],
    ]
