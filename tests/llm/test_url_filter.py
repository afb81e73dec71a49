"""Test hostname segmentation and URL classification. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise
from math import log

import pytest
from pyspark.sql.functions import col, lit

from adlantern.llm.host_words import WordSegmenter, count_unigrams
from adlantern.llm.jobs import URL_RULES, url_verdict_report
from adlantern.llm.url_filter import (
    SPAM_WORDS,
    fit_url_model,
    classify_urls,
    tokenize_urls,
)
from tests.llm.samples import generate_text, words

SHADY = ["lucky", "spin", "bonus", "cash", "win"]
PLAIN = ["garden", "river", "school", "news", "book"]


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def get_unigram_counts(spark, texts=(), known_words=()):
    return count_unigrams(pages(spark, texts).toDF("text"), known_words)


def make_segmenter(counts):
    total = max(sum(counts.values()), 10_000)
    return WordSegmenter(
        {word: log(total / count) for word, count in counts.items()}, total
    )


def test_viterbi_finds_minimum_cost_segmentation():
    segmenter = make_segmenter(
        {"a": 900, "ab": 5000, "ba": 300, "abb": 2000, "bab": 70}
    )
    rng = random.Random(1)
    for name in ("".join(rng.choices("abc", [5, 5, 1], k=9)) for _ in range(50)):
        splits = (split for n in range(9) for split in combinations(range(1, 9), n))
        min_cost = min(
            sum(segmenter.cost(name[a:b]) for a, b in pairwise((0, *split, 9)))
            for split in splits
        )
        assert "".join(segmenter.words(name)) == name
        assert sum(map(segmenter.cost, segmenter.words(name))) == pytest.approx(
            min_cost
        )


def test_short_unknown_word_is_not_split_on_a_common_substring():
    segmenter = make_segmenter({"in": 9000, "big": 1000})
    assert segmenter.words("win") + segmenter.words("biginbig") == [
        "win",
        "big",
        "in",
        "big",
    ]


def test_rare_word_segmentation_matches_full_model_on_large_vocabulary(
    spark, spread_out
):
    vocabulary = [*words(1, 300_000), "𐐨𐐩", "w" * 24]
    rng = random.Random(3)
    names = ["".join(rng.sample(vocabulary, 2)) for _ in range(200)] + [
        "𐐨𐐩" + "w" * 24 + "𐐨𐐩"
    ]
    counts = Counter(vocabulary)
    model = get_unigram_counts(spark, [" ".join(vocabulary)])
    reference = make_segmenter(counts)
    assert model.costs.count() == len(counts) > 250_000
    tokenized = tokenize_urls(
        pages(spark, [f"http://{name}" for name in names]), model
    ).collect()
    assert sorted("".join(row.host_words) for row in tokenized) == sorted(names)
    for row in tokenized:
        assert set(row.host_words) <= counts.keys()
        cost, min_cost = (
            sum(map(reference.cost, parts))
            for parts in (row.host_words, reference.words(row.host))
        )
        assert cost == pytest.approx(min_cost)


def test_tokenization_preserves_host_and_path_word_order(spark):
    expected = {
        "http://LuckySpin24-unheardof.test": (
            ["lucky", "spin", "unheardof", "test"],
            [],
        ),
        "http://10.0.0.1/spin/casinospin?cash": ([], ["spin", "casino", "spin"]),
        "http://win.winwin/"
        + "cashbonus" * 2000: (["win"] * 3, ["cash", "bonus"] * 2000),
        None: ([], []),
    }
    tokenized = tokenize_urls(
        pages(spark, expected), get_unigram_counts(spark, SHADY, ["casino"])
    ).collect()
    assert {row.url: (row.host_words, row.path_words) for row in tokenized} == expected


def test_held_out_hosts_are_classified_by_their_tokens(spark):
    unigrams = get_unigram_counts(spark, [" ".join(SHADY + PLAIN).title(), None])
    rng = random.Random(2)
    urls = sorted(
        {
            f"http://{''.join(rng.sample(vocab, 3))}.test/a"
            for vocab in [SHADY, PLAIN, PLAIN] * 40
        }
    )
    is_spam = col("url").rlike("|".join(SHADY))
    train, held_out = (
        tokenize_urls(pages(spark, urls[offset::2]), unigrams) for offset in (0, 1)
    )
    classified = classify_urls(
        held_out, [], fit_url_model(train, blocked=is_spam)
    ).select(is_spam, "verdict")
    assert set(map(tuple, classified.collect())) == {(True, "block"), (False, "allow")}


def test_seed_words_label_urls_and_token_counts_determine_log_odds(spark):
    pages_df = pages(spark, ["http://casino-win/"] * 3 + ["http://school/news"] * 5)
    tokenized = tokenize_urls(pages_df, get_unigram_counts(spark))
    model = fit_url_model(tokenized, seed_words=["casino"], seed_count=4, smoothing=2)
    odds = {
        "http://unseen/": 4 / 6,
        "http://win-win/casino/news": 4 / 6 * 4 * 4 * 8 / 6,
        "http://1/": 4 / 6,
    }
    classified = classify_urls(
        tokenize_urls(pages(spark, odds), get_unigram_counts(spark)), [], model
    ).collect()
    expected = {url: log(ratio) for url, ratio in odds.items()}
    assert {row.url: row.block_log_odds for row in classified} == pytest.approx(
        expected
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://internet/a\nb://org/fr/": ("internet", "/a\nb://org/fr/", None, "allow"),
        "://ÉCOLE.org/fr/#": ("École.org", "/fr/", "org/fr/", "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://casino.org/en/": ("casino.org", "/en/", None, "block"),
        "http://" + "a" * 5000: ("a" * 5000, "", None, "allow"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow")),
    }
    colliding_columns = dict.fromkeys(
        ["host", "Rule", "key", "text", "features", "path_words"], lit(1)
    )
    pages_df = pages(spark, [*expected, *expected]).withColumns(colliding_columns)
    tokenized = tokenize_urls(pages_df, get_unigram_counts(spark))
    classified = classify_urls(tokenized, URL_RULES, fit_url_model(tokenized)).collect()
    assert len(classified) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == expected


def test_empty_input_returns_no_verdicts(spark):
    tokenized = tokenize_urls(pages(spark, []), get_unigram_counts(spark))
    assert classify_urls(tokenized, URL_RULES, fit_url_model(tokenized)).isEmpty()


def test_verdicts_match_python_reference_and_generalize_to_single_page_hosts(
    spark, tmp_path
):
    rng = random.Random(4)
    names = sorted({"".join(rng.sample(vocab, 3)) for vocab in [SHADY, PLAIN] * 20})
    labelled, held_out = names[::2], names[1::2]
    spam_hosts = {name for name in names if name.startswith(tuple(SHADY))}
    clean_text = f"{generate_text(1, 30)} {' '.join(PLAIN + SHADY)}"
    spam_text = " $$$ ".join(SHADY)
    rows = [
        (name, spam_text if name in spam_hosts else clean_text)
        for name in labelled * 10
    ]
    rows += [(name, clean_text) for name in [*held_out, "garden-casino"]]
    html = "<script>var a = '<p>';</script><!-- $$$ --><p>{}</p>"
    page_rows = [
        (n, f"http://{name}.test/news", html.format(text))
        for n, (name, text) in enumerate(rows)
    ]
    spark.createDataFrame(page_rows, ["page_id", "url", "html"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    counts = Counter(
        re.findall(
            r"[^\W\d]+", " ".join(["garden casino", *(text for _, text in rows)])
        )
    )
    segmenter = make_segmenter(counts | Counter(SPAM_WORDS))
    url_parts = [(*name.split("-"), "test", "news") for name, _ in rows]
    url_tokens = [
        [word for part in parts for word in segmenter.words(part)]
        for parts in url_parts
    ]
    labels = [text == spam_text or "casino" in name for name, text in rows]
    token_counts = [Counter(), Counter(dict.fromkeys(SPAM_WORDS, 10))]
    for tokens, label in zip(url_tokens, labels):
        token_counts[label].update(tokens)
    totals = [counter.total() + 1 for counter in token_counts]

    def log_likelihood(tokens, label):
        smoothed = (
            token_counts[label][word] / totals[label] + 1 / sum(totals)
            for word in tokens
        )
        return log(labels.count(label) + 1) + sum(map(log, smoothed))

    expected = [
        log_likelihood(tokens, True) - log_likelihood(tokens, False)
        for tokens in url_tokens
    ]
    report = url_verdict_report(spark, str(tmp_path)).sort("page_id").collect()
    assert [row.block_log_odds for row in report] == pytest.approx(expected, abs=1e-4)
    assert [row.verdict == "block" for row in report] == [
        log_odds > 0 for log_odds in expected
    ]
    blocked = {
        row.host.removesuffix(".test") for row in report if row.verdict == "block"
    }
    assert blocked & set(held_out) == spam_hosts & set(held_out) != set()
    assert not any(word in name for name in held_out for word in SPAM_WORDS)
