"""Test quality rule counts against a pure Python reference, and each rule on a text that violates it."""

import random
from collections import Counter

from adlantern.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    in_any_order,
    generate_text,
    words,
)


def brute_force_counts(doc_id, text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force_on_random_long_and_edge_case_rows(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A\n",
        "ab",
        " ",
        "\n",
        "\r",
        "#é ",
        "😀\v",
        "\u2028",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)]
    rows += [
        (400, "a a a a"),
        (401, "a a a"),
        (402, generate_text(1, 60_000) + generate_text(1, 5000)),
        *EDGE_CASE_ROWS,
    ]
    result = apply_quality_rules(documents(spark, rows))
    actual = result.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert in_any_order(actual.collect()) == in_any_order(
        brute_force_counts(*row) for row in rows
    )


def test_partial_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about a dozen pairs collide on 33 hash bits by chance.
    text = "\t\f".join(map(str, [*range(500_000), 7, 8, 9]))
    (row,) = (
        apply_quality_rules(documents(spark, [(1, text)]))
        .select("n_words", "n_repeat_words")
        .collect()
    )
    assert tuple(row) == (500_003, 6)


def test_each_rule_rejects_text_that_violates_it(spark):
    # All low-quality samples are synthetic.
    clean_text = generate_text(2, 80)
    lines = [generate_text(n, 10) for n in range(10, 20)]
    passage = " ".join(clean_text.split()[:25])
    expected_failures = {
        clean_text: [],
        " ".join(clean_text.split()[:50]): [],
        " ".join(clean_text.split()[:49]): ["n_words"],
        " ".join([passage, passage, *words(3, 50)]): [],
        " ".join([passage, passage, *words(3, 49)]): ["repeat_word_share"],
        clean_text + " " + "x" * 2000: ["mean_word_length"],
        clean_text.replace(" ", "# "): ["symbols_per_word", "stop_word_share"],
        " ".join(words(4, 80)): ["stop_word_share"],
        clean_text.upper(): ["capital_share"],
        clean_text + "\nmenu" * 4: ["duplicate_line_share"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
        None: ["n_words"],
    }
    result = apply_quality_rules(
        documents(spark, list(enumerate(expected_failures)))
    ).collect()
    assert {row.text: row.failed_rules for row in result} == expected_failures
    assert all(row.kept == (not row.failed_rules) for row in result)


def test_custom_rules_run_without_python_udfs_or_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "repeat('word ', id) AS text")
    result = apply_quality_rules(docs, [Rule("n_words", 1, 1)])
    assert [row.kept for row in result.collect()] == [False, True, False]
    assert all(row.kept for row in apply_quality_rules(docs, []).collect())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
