"""Filter documents on both their current text and their source text from before line removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    explode,
    octet_length,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adlantern.llm.frames import (
    MAX_BROADCAST_KEYS,
    row_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from adlantern.operators.joins import broadcast_if_small, lookup_join


def with_source_texts(docs: DataFrame, source: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `text`, plus a row for its text in `source` if that differs.

    Both versions carry the document's row key in `row`. Documents are matched to `source` on their id and
    longest line, which also handles null and duplicate ids. If the match is missing or ambiguous, only the
    current text is returned.
    """
    lines = split(text_or_empty(), "\n")
    longest_line = array_max(
        transform(lines, lambda line: struct(octet_length(line), _anchor(line)))
    )
    doc_anchors = docs.select(
        row_key().alias("row"), longest_line["anchor"].alias("anchor")
    )
    source_anchors = (
        source.select(row_key(), transform(lines, _anchor).alias("anchors"))
        .select("key", explode(array_distinct("anchors")).alias("anchor"))
        .groupBy("anchor")
        .agg(when(F.min("key") == F.max("key"), F.min("key")).alias("origin"))
    )
    changed_keys = (
        lookup_join(doc_anchors, source_anchors, "anchor", "inner")
        .filter("origin != row")
        .select("row", "origin")
    )
    changed_keys = broadcast_if_small(
        checkpoint_and_release_shuffles(changed_keys.distinct()), MAX_BROADCAST_KEYS
    )
    source_texts = source.select(row_key().alias("origin"), "doc_id", "text").join(
        changed_keys, "origin"
    )
    return docs.select("doc_id", "text", row_key().alias("row")).unionByName(
        checkpoint_and_release_shuffles(source_texts.drop("origin"))
    )


def drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents that have any `with_source_texts` version in `rejected`, preserving all columns."""
    rejected_keys = broadcast_if_small(
        checkpoint_and_release_shuffles(rejected.select("row").distinct()),
        MAX_BROADCAST_KEYS,
    )
    return docs.join(rejected_keys, row_key() == rejected_keys["row"], "left_anti")


def _anchor(line: Column) -> Column:
    return xxhash64("doc_id", line).alias("anchor")
