"""Jobs that run each operator on its full input table with production settings.

Each job returns a compact report, with digests in place of long texts, so that two runs or two
implementations can be compared cheaply. Call the operators directly to get the full texts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    expr,
    get,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from adlantern.llm import bpe
from adlantern.llm.chat_format import format_conversations, parse_and_digest_examples
from adlantern.llm.conversation_repair import repair_conversations, summarize_repairs
from adlantern.llm.decontamination import flag_contamination
from adlantern.llm.frames import row_key, checkpoint_and_release_shuffles
from adlantern.llm.host_words import count_unigrams
from adlantern.llm.line_dedup import drop_repeated_lines
from adlantern.llm.near_dedup import group_near_duplicates
from adlantern.llm.quality_classifier import (
    fit_quality_model,
    grades_from_labels,
    score_quality,
)
from adlantern.llm.quality_rules import BASE_RULES, apply_quality_rules
from adlantern.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    extract_words,
)
from adlantern.llm.suffix_dedup import remove_repeated_passages
from adlantern.llm.token_counts import count_tokens
from adlantern.llm.url_filter import (
    SPAM_WORDS,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_content,
    extract_page_texts,
    tokenize_urls,
    build_unigram_corpus,
)
from adlantern.llm.vocabulary import load_vocabulary
from adlantern.llm.warc_reader import read_warc, resolve_revisits
from adlantern.llm.warc_writer import write_warc
from adlantern.llm.word_passages import count_repeated_words
from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import create_scratch_folder

# Pages have no fetch timestamp, and jobs never read the system clock.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's removed duplicate passages (400+ bytes) and its repeats of over 50 words."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    word_stats = (
        count_repeated_words(docs)
        .filter("n_repeated_words > 0")
        .select(row_key(), "n_repeated_words")
    )
    byte_stats = remove_repeated_passages(docs).select(
        row_key(),
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        length("kept_bytes").cast("long").alias("n_kept"),
    )
    report = (
        lookup_join(byte_stats, word_stats.distinct(), "key")
        .drop("key")
        .fillna(0, "n_repeated_words")
    )
    return report.withColumn(
        "has_duplicate_passage", expr("n_removed > 0 OR n_repeated_words > 0")
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the retained representative."""
    grouped = group_near_duplicates(read_corpus_table(spark, corpus_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def bpe_round_trip_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return bpe.encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_count_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    token_counts = count_tokens(
        read_corpus_table(spark, corpus_dir, "documents"), load_vocabulary()
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report line deduplication per document, keeping duplicates only in the first document that has them."""
    return drop_repeated_lines(
        read_corpus_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdict_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each page's URL verdict, using a vocabulary and labels derived from the page texts."""
    pages = read_corpus_table(spark, corpus_dir, "pages")
    texts = extract_page_texts(pages)
    tokenized_urls = tokenize_urls(
        pages.select("page_id", "url"),
        count_unigrams(build_unigram_corpus(texts), SPAM_WORDS),
    )
    labeled_urls = checkpoint_and_release_shuffles(
        label_by_content(tokenized_urls, texts)
    )
    return classify_urls(
        labeled_urls, URL_RULES, fit_url_model(labeled_urls, col("junk_host"))
    ).select(
        *("page_id", "host", "path", "rule", "verdict", "block_log_odds"),
        array_join("host_words", " ").alias("host_words"),
    )


def quality_grade_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's expected grade and whether it is likely to be well written and non-toxic."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = fit_quality_model(
        docs, grades_from_labels(read_corpus_table(spark, corpus_dir, "labels"))
    )
    return score_quality(docs, model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing half or a passage of a benchmark item, and report the top leak by coverage."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    top_leak = get("leaks", 0)
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_leaks"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "coverage", "n_tiles", "n_items")
        ),
    )


def quality_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and all rule results."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return apply_quality_rules(
        read_corpus_table(spark, corpus_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def chat_format_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report digests of each conversation's turns and loss text, parsed back from its formatted text."""
    return parse_and_digest_examples(
        format_conversations(read_corpus_table(spark, corpus_dir, "conversations"))
    )


def conversation_repair_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each conversation's faults, its minimum-cost repair edits and a digest of the result."""
    return summarize_repairs(
        repair_conversations(read_corpus_table(spark, corpus_dir, "conversations"))
    )


def warc_round_trip_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each page's payload size, payload digest and revisit target after a WARC round trip."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(
        read_corpus_table(spark, corpus_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    warc_records = read_warc(spark, archive_dir).withColumns(payload_cols)
    records = checkpoint_and_release_shuffles(
        warc_records.select(
            "page_id", *payload_cols, "record_type", "record_id", "refers_to"
        )
    )
    return resolve_revisits(records, list(payload_cols)).selectExpr(
        "page_id", *payload_cols, "record_type", "original_page_id AS refers_to"
    )


def spelling_variant_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each recurring word in the documents with the more frequent spelling it is a variant of."""
    return group_spelling_variants(
        count_words(extract_words(read_corpus_table(spark, corpus_dir, "documents")))
    )


REPORTS = (
    repeated_passage_report,
    near_duplicate_report,
    bpe_round_trip_report,
    token_count_report,
    repeated_line_report,
    url_verdict_report,
    quality_grade_report,
    contamination_report,
    quality_rule_report,
    chat_format_report,
    conversation_repair_report,
    warc_round_trip_report,
    spelling_variant_report,
)
