"""Deduplicate lines across documents, such as menus and licence notices, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
)

from adlantern.llm.frames import (
    WHITE_SPACE,
    let,
    lower_ascii,
    row_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
    join_findings,
)
from adlantern.operators.joins import lookup_join


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping them in the smallest `doc_id`.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing A to Z.
    Trimmed lines shorter than `min_length` code points are always kept, as are repeats within the
    document that retains a line. Adds `n_lines`, `n_dropped` and `kept_text`.

    Null or empty text counts as one empty line. Rows with the same id count as one document but are all
    returned. The same applies to null ids, which sort last. Long texts are read in full, and empty input
    produces empty output. Other columns pass through unless an output column of the same name replaces them.

    Duplicates are found using only 128-bit hashes and positions, so each text is shuffled once, to join
    it to the positions to drop. Counting a line common to most documents is spread across all tasks.
    """
    lines = checkpoint_and_release_shuffles(_hash_lines(docs, min_length))
    duplicate_lines = (
        lines.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents)
    )
    dropped_positions = (
        lookup_join(lines, duplicate_lines, "line_hash", "inner")
        .filter("NOT doc_id <=> keeper")
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )
    return join_findings(
        docs,
        dropped_positions,
        lambda match: _reassemble(coalesce(match.positions, array())),
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed_lines = transform(_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))
    return (
        docs.select(row_key(), "doc_id", "text")
        .select("key", "doc_id", posexplode(trimmed_lines).alias("position", "line"))
        .filter(length("line") >= min_length)
        .select(
            "key",
            "doc_id",
            "position",
            unhex(md5(lower_ascii(col("line")))).alias("line_hash"),
        )
    )


def _reassemble(dropped_positions: Column) -> Column:
    def build_fields(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size(dropped_positions).cast("long").alias("n_dropped"),
            array_join(
                transform(kept_positions, lambda position: lines[position]), "\n"
            ).alias("kept_text"),
        )

    return let(_lines(), build_fields)
