"""Test that every document operator preserves extra columns and returns no rows for empty input."""

import pytest
from pyspark.sql.functions import lit

from adlantern.llm import bpe
from adlantern.llm.decontamination import flag_contamination
from adlantern.llm.line_dedup import drop_repeated_lines
from adlantern.llm.near_dedup import group_near_duplicates
from adlantern.llm.quality_classifier import fit_quality_model, score_quality
from adlantern.llm.quality_rules import apply_quality_rules
from adlantern.llm.suffix_dedup import remove_repeated_passages
from adlantern.llm.token_counts import count_tokens
from adlantern.llm.vocabulary import load_vocabulary
from adlantern.llm.word_passages import count_repeated_words
from tests.llm.samples import documents

TEXT = " ".join(f"w{number:03d}" for number in range(100))
INTERNAL_COLUMN_NAMES = [
    "key",
    "_work0",
    "_WORK1",
    "size",
    "node",
    "line",
    "position",
    "spans",
    "grade",
    "a.b",
]


def round_trip(docs):
    vocabulary = load_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def graded(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.select("doc_id", lit(2).alias("grade")))
    )


# Each entry is (operator, output column, expected values for two identical documents).
OPERATORS = {
    "passages": (remove_repeated_passages, "n_removed", [499, 499]),
    "word_runs": (count_repeated_words, "n_repeated_words", [100, 100]),
    "near_copies": (group_near_duplicates, "kept", [True, False]),
    "encoding": (round_trip, "decoded_text", [TEXT, TEXT]),
    "counting": (
        lambda docs: count_tokens(docs, load_vocabulary()),
        "n_bytes",
        [499, 499],
    ),
    "lines": (drop_repeated_lines, "n_dropped", [0, 1]),
    "grades": (graded, "kept", [True, True]),
    "leaks": (
        lambda docs: flag_contamination(docs, docs.withColumn("item_id", lit(1))),
        "contaminated",
        [True, True],
    ),
    "rules": (apply_quality_rules, "n_words", [100, 100]),
}


@pytest.mark.parametrize(
    ("operator", "finding", "expected"), OPERATORS.values(), ids=OPERATORS
)
def test_handles_column_name_collisions_and_empty_input(
    spark, operator, finding, expected
):
    extra_columns = dict.fromkeys([*INTERNAL_COLUMN_NAMES, finding], lit("theirs"))
    docs = documents(spark, [(1, TEXT), (2, TEXT)]).withColumns(extra_columns)
    result = operator(docs)
    empty_result = operator(docs.filter("doc_id < 0"))
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row[finding] for row in rows] == expected
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"theirs"}
    assert result.columns[: len(docs.columns)] == docs.columns
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)
