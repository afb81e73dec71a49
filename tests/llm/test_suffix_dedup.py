"""Test duplicate passage removal against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from adlantern.llm.jobs import repeated_passage_report
from adlantern.llm.multikey_sort import multikey_quicksort
from adlantern.llm.suffix_buckets import anchored_suffixes
from adlantern.llm.suffix_dedup import (
    _distinct_suffixes,
    _sample_layout,
    remove_repeated_passages,
)
from adlantern.llm.word_passages import count_repeated_words
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order, generate_text


def brute_force_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = [False] * len(text)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, len(text), sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = result.select(
        "doc_id", "n_bytes", "n_removed", size("removed_spans"), "kept_bytes"
    ).collect()
    assert in_any_order(actual) == in_any_order(brute_force_suffix_dedup(rows, window))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 8, b"abcdefgh", b"\xff" * 8]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    strings = [b"".join(row) for row in rows]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert sorted(order) == list(range(len(rows)))
    assert [strings[i] for i in order] == sorted(strings)


def test_anchored_suffixes_are_sparse_and_cover_each_window_once():
    text = generate_text(1, 20_000).encode()
    suffixes = list(anchored_suffixes(text, 400))
    assert [i for start, _, stop in suffixes for i in range(start, stop - 399)] == list(
        range(len(text) - 399)
    )
    assert len(suffixes) < len(text) / 150


def test_single_repeated_word_emits_few_suffixes():
    suffixes, repeats = _distinct_suffixes(b"spam " * 100_000, 400)
    assert len(suffixes) < 20 and len(repeats) < 20


def test_handles_length_boundary_overlaps_and_edge_cases(spark):
    passage = generate_text(2, 300).replace("é", "e").replace("ß", "s")
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, f"{passage[1000:1500]} twice in one text {passage[1000:1500]}!"),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, "ab " * 500 + "cd " * 100),
        (9, f"é{passage[1600:2100]}é"),
        (10, f"©{passage[1600:2100]}è"),
        (11, generate_text(3, 20_000)),
        (12, generate_text(3, 20_000)[60_000:70_000]),
        *[(13, generate_text(4, 100))] * 2,
        (13, generate_text(5, 100)),
        (None, generate_text(6, 100)),
        (None, generate_text(6, 100)[200:]),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, 400, bucket_bytes=10_000)


@pytest.mark.parametrize(
    ("window", "letters"),
    [(1, "abcdefgh"), (13, "a\0"), (150, ["x" * 40, "y" * 35, "z"])],
)
def test_partial_matches_across_many_bucket_boundaries(
    spark, spread_out, window, letters
):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices(letters, k=rng.randrange(60))) + chr(200 + n))
        for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=10 * window + 50)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, spread_out):
    rows = [
        (
            n,
            f"{generate_text(n, 3)} {generate_text(0, 70)} {generate_text(-n - 0.5, 3)}",
        )
        for n in range(1, 400)
    ]
    assert_matches_brute_force(spark, rows, 400, bucket_bytes=5000)

    keyed_rows = [(n.to_bytes(16), text.encode()) for n, text in rows]
    layout = _sample_layout(
        spark.createDataFrame(keyed_rows, "key binary, text binary"), 400, 5000
    )
    bucket_sizes = Counter(bucket for bucket, *_ in layout.route(iter(keyed_rows)))
    assert max(bucket_sizes.values()) < bucket_sizes.total() / 8


def test_repeated_word_counts_match_brute_force_regardless_of_byte_length(
    spark, spread_out
):
    rng = random.Random(3)
    first_run, second_run = (rng.choices("abcdefg", k=70) for _ in range(2))
    runs = [
        first_run[:51],
        first_run,
        first_run[10:],
        second_run[:50],
        second_run[:50],
        ["again"] * 60,
    ]
    rows = [
        (n, " \n"[n % 2].join([generate_text(n, 30), *run, generate_text(50 + n, 30)]))
        for n, run in enumerate(runs)
    ]
    rows += [
        *[(7, generate_text(7, 60))] * 2,
        (8, generate_text(8, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    tokens_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(tokens[i : i + 51]) for i in range(len(tokens) - 50)]
        for tokens in tokens_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = [
        (
            doc_id,
            len(
                {
                    i + offset
                    for i, ngram in enumerate(ngrams)
                    if counts[ngram] > 1
                    for offset in range(51)
                }
            ),
        )
        for (doc_id, _), ngrams in zip(rows, ngrams_by_doc)
    ]
    actual = (
        count_repeated_words(documents(spark, rows))
        .select("doc_id", "n_repeated_words")
        .collect()
    )
    assert in_any_order(actual) == in_any_order(expected)
    assert {doc_id for doc_id, count in actual if count} >= {0, 1, 2, 5, 7}


def test_report_flags_duplicate_passages_by_word_or_byte_threshold(spark, tmp_path):
    passages = [" ".join(map(str, range(60))), "x" * 200 + "y" * 200, "neither"]
    rows = [(n, f"a{n} {passages[n // 2]} {n}z") for n in range(6)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = repeated_passage_report(spark, str(tmp_path)).sort("doc_id").collect()
    actual = [
        (row.n_removed, row.n_repeated_words, row.has_duplicate_passage)
        for row in report
    ]
    assert actual == [(0, 60, True)] * 2 + [(402, 0, True)] * 2 + [(0, 0, False)] * 2
    assert all(row.n_kept == row.n_bytes - row.n_removed for row in report)
