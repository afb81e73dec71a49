"""Classify pages by URL, using explicit rules first and falling back to naive Bayes over the URL's words."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adlantern.llm.frames import (
    lower_ascii,
    checkpoint_and_release_shuffles,
    text_key,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from adlantern.llm.host_words import Unigrams, extract_names, segment_texts
from adlantern.llm.quality_rules import PROSE_RULES, apply_quality_rules
from adlantern.llm.tasks import nondeterministic_arrow_udf, broadcast_per_worker

# Number of feature hashing buckets. Bounds the model size regardless of the number of URLs.
N_FEATURES = 1 << 20

# Words typical of gambling, pharmacy, adult, spam and ad-tracking sites.
SPAM_WORDS = frozenset("""
    bets betting casino jackpot poker roulette slots
    cialis pills viagra
    adult escort porn xxx
    payday spam warez
    ads adserver
    """.split())


@dataclass(frozen=True)
class UrlRule:
    """An allow or block `verdict` for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes model, stored as prior log odds of blocking and a weight per hashed word."""

    prior: float
    weights: np.ndarray

    def log_odds(self, features: pa.Array) -> pa.Array:
        """Return the log odds for each URL's list of hashed words. Positive values favour blocking."""
        row_indices = features.value_parent_indices().to_numpy()
        feature_ids = features.flatten().to_numpy()
        return pa.array(
            self.prior
            + np.bincount(row_indices, self.weights[feature_ids], len(features))
        )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Return each page's `host` and full `text`, stripping scripts, styles, comments and tags from `html`.

    A null `url` gives an empty host, and null `html` gives empty text. Other columns are ignored.
    """
    markup_pattern = (
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)"
    )
    text = regexp_replace(text_or_empty("html"), markup_pattern, "\n")
    return pages.select(_extract_host().alias("host"), text.alias("text"))


def build_unigram_corpus(texts: DataFrame) -> DataFrame:
    """Prepend hyphenated host labels to the texts from `extract_page_texts`, as hyphens mark word boundaries."""
    hyphenated_labels = F.filter(
        split("host", r"\."), lambda label: label.contains("-")
    )
    return texts.select(concat_ws(" ", hyphenated_labels, "text").alias("text"))


def label_by_content(
    urls: DataFrame, texts: DataFrame, min_pages: int = 10, min_junk_ratio: float = 0.6
) -> DataFrame:
    """Add `junk_host`, true for hosts with at least `min_pages` pages and a junk ratio of `min_junk_ratio` or more.

    `texts` comes from `extract_page_texts`. A page is junk if it fails any quality rule other than length.
    Other hosts are labelled null rather than false, because a well-written site may still be unwanted.
    All rows and other columns are preserved.
    """
    quality_results = apply_quality_rules(
        texts, [rule for rule in PROSE_RULES if rule.measure != "n_words"]
    )
    is_junk_host = (count("*") >= min_pages) & (
        avg(expr("int(NOT kept)")) >= min_junk_ratio
    )
    junk_hosts = (
        quality_results.groupBy(text_key(col("host")))
        .agg(is_junk_host.alias("junk"))
        .filter("junk")
    )
    return join_findings(
        urls,
        checkpoint_and_release_shuffles(junk_hosts),
        lambda host: struct(host.junk.alias("junk_host")),
        text_key(col("host")),
    )


def tokenize_urls(pages: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Parse each `url` into `host` and `path`, and segment those into `host_words` and `path_words`.

    The host is the text between the first `://` and the next `/`, `?` or `#`, with ASCII letters lower-cased.
    A URL that is null or lacks `://` has an empty host and path, and no words. Duplicate rows are kept, long
    URLs are not truncated, and empty input gives empty output. Other columns are preserved unless an output
    column has the same name. They are shuffled once, so drop any large ones first.
    """

    def build_word_columns(segmented: Column) -> Column:
        splits = coalesce(segmented.splits, array())
        n_host_names = size(extract_names(col("host")))
        return struct(
            flatten(F.slice(splits, 1, n_host_names)).alias("host_words"),
            flatten(F.slice(splits, n_host_names + 1, size(splits))).alias(
                "path_words"
            ),
        )

    pages = pages.withColumns({"host": _extract_host(), "path": _extract_path()})
    host_and_path = concat("host", "path")
    segmentations = segment_texts(pages.select(host_and_path.alias("text")), unigrams)
    return join_findings(
        pages, segmentations, build_word_columns, text_key(host_and_path)
    )


def fit_url_model(
    urls: DataFrame,
    blocked: Column | None = None,
    seed_words: Collection[str] = SPAM_WORDS,
    seed_count: float = 10,
    smoothing: float = 1,
) -> UrlModel:
    """Fit a naive Bayes model on per-class counts of the host and path words from `tokenize_urls`.

    `blocked` supplies the class for labelled pages or hosts. An unlabelled URL counts as blocked if it
    contains any of `seed_words`, so the model also learns the words that co-occur with them. Each seed
    word gets a pseudocount of `seed_count`. Smoothing is proportional to class size, so an unseen word
    favours neither class.

    Duplicate rows each count, and rows without words only affect the prior. Long URLs are not truncated,
    and other columns are ignored. Empty input gives a model based on the seed words alone.
    """
    seeds = lit(sorted(set(seed_words))).cast("array<string>")
    label = coalesce(
        lit(blocked).cast("boolean"), arrays_overlap(_url_words(), seeds)
    ).cast("int")
    seed_features = (
        urls.sparkSession.range(0, 1, 1, 1).select(_hash_features(seeds)).first()[0]
    )
    # Append a sentinel feature to every URL to count the rows in each class.
    features = array_append(_hash_features(_url_words()), N_FEATURES)
    feature_counts = (
        urls.select(label.alias("blocked"), features.alias("features"))
        .select("blocked", explode("features").alias("feature"))
        .groupBy("blocked", "feature")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, N_FEATURES + 1))
    counts[
        feature_counts["blocked"].to_numpy(), feature_counts["feature"].to_numpy()
    ] = feature_counts["count"].to_numpy()
    counts, urls = counts[:, :-1], counts[:, -1] + 1
    counts[1, seed_features] += seed_count
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    allow_weights, block_weights = np.log1p(
        counts / (smoothing * class_totals / class_totals.sum())
    )
    prior = float(np.log(urls[1] / urls[0]))
    return UrlModel(prior, np.float32(block_weights - allow_weights))


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add `block_log_odds`, the matching `rule` and the `verdict` to each row from `tokenize_urls`.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule matches, the
    model decides, using only its prior for a URL without words. Rows are classified independently, without
    a shuffle. Rules are inlined into the query plan, so they are intended to be a manually curated list.

    Long URLs are not truncated, and empty input gives empty output. Other columns are preserved unless an
    output column has the same name.
    """
    get_model = broadcast_per_worker(urls.sparkSession, model)
    log_odds_udf = nondeterministic_arrow_udf(
        lambda features: get_model().log_odds(features), "double"
    )
    scored = urls.withColumn(
        "block_log_odds", log_odds_udf(_hash_features(_url_words()))
    )
    rule_verdicts = [
        when(
            _matches_rule(rule),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    prediction = when(col("block_log_odds") > 0, "block").otherwise("allow")
    model_verdict = struct(
        lit(None).cast("string").alias("rule"), prediction.alias("verdict")
    )
    return with_struct_fields(scored, coalesce(*rule_verdicts, model_verdict))


def _matches_rule(rule: UrlRule) -> Column:
    host = col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
        "path"
    ).startswith(rule.path)


def _extract_host() -> Column:
    return lower_ascii(regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))


def _extract_path() -> Column:
    return regexp_extract(text_or_empty("url"), "://[^/?#]*([^?#]*)", 1)


def _url_words() -> Column:
    return concat("host_words", "path_words")


def _hash_features(words: Column) -> Column:
    return transform(words, lambda word: pmod(xxhash64(word), N_FEATURES).cast("int"))
