"""Test reports on the sample corpus against reference SQL, corpus labels and benchmark items."""

import duckdb
import pyarrow.parquet as pq
import pytest

from adlantern.llm import jobs
from adlantern.llm.url_filter import SPAM_WORDS
from adlantern.plain_sql import plain_sql
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "report", [jobs.repeated_line_report, jobs.near_duplicate_report]
)
def test_report_matches_reference_sql(spark, corpus_dir, report):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(plain_sql(report.__name__))
        result = report(spark, corpus_dir)
        assert result.columns == expected.columns
        assert_same_rows(rows_of(result), expected.fetchall())


def test_flags_all_contaminated_documents_with_few_false_positives(spark, corpus_dir):
    docs, benchmark = (
        pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    items = benchmark["text"].to_pylist()
    contaminated = {
        (doc["doc_id"],)
        for doc in docs.to_pylist()
        if any(item in doc["text"] for item in items)
    }
    flagged = set(
        rows_of(
            jobs.contamination_report(spark, corpus_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert contaminated and contaminated <= flagged
    assert len(flagged) <= 1.1 * len(contaminated)


def test_quality_rules_match_labels_and_minimum_word_count(spark, corpus_dir):
    labels = jobs.read_corpus_table(spark, corpus_dir, "labels")
    labelled_rows = (
        jobs.quality_rule_report(spark, corpus_dir).join(labels, "doc_id").collect()
    )
    assert labelled_rows
    for row in labelled_rows:
        assert row.kept == (row.quality == 1 and row.n_words >= 50)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )


def test_blocks_only_hosts_with_spam_words_when_no_rule_matches(spark, corpus_dir):
    verdicts = rows_of(
        jobs.url_verdict_report(spark, corpus_dir).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    assert {
        (any(word in host for word in SPAM_WORDS), verdict)
        for host, verdict in verdicts
    } == {
        (True, "block"),
        (False, "allow"),
    }
