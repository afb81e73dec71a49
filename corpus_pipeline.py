"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one, and all but the last preserve their input columns,
regardless of column names. Texts are never truncated, and an empty input produces an empty output at
every stage.

Line deduplication removes exactly the lines that identify a document as a duplicate or as contaminated.
The next two stages therefore check both the current text and the original source text of each row.

Shuffles fill the executor heaps and leave little memory for Python workers, so texts are sent to them
in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json, when

from adlantern.llm import bpe
from adlantern.llm.decontamination import flag_contamination
from adlantern.llm.frames import (
    WHITE_SPACE,
    compute_in_small_batches,
    row_key,
    small_batches,
    text_or_empty,
)
from adlantern.llm.jobs import read_corpus_table
from adlantern.llm.line_dedup import drop_repeated_lines
from adlantern.llm.near_dedup import group_near_duplicates
from adlantern.llm.quality_classifier import (
    fit_quality_model,
    grades_from_labels,
    score_quality,
)
from adlantern.llm.text_versions import with_source_texts, drop_rejected_docs
from adlantern.llm.vocabulary import load_vocabulary
from adlantern.sources.scratch import create_scratch_folder, scratch_scope

# Encoder cache size. By the last stage, shuffles have filled the executor heaps, leaving less memory for it.
REMEMBERED_PIECES = 150_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those that a model trained on `labels` rates as low quality or toxic.

    Duplicate rows and rows with a null id are scored like any other row.
    """
    with small_batches(spark):
        model = fit_quality_model(
            docs, grades_from_labels(read_corpus_table(spark, sf_dir, "labels"))
        )
        scored = score_quality(
            docs.select("doc_id", "text", row_key().alias("row")), model
        )
        return drop_rejected_docs(docs, scored.filter("NOT kept"))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and update `n_chars`.

    Rows that become blank are dropped. Rows with no removed lines are unchanged, including nulls.
    """
    is_changed = col("n_dropped") > 0
    is_blank = ~col("kept_text").rlike(f"[^{WHITE_SPACE}]")
    stripped = drop_repeated_lines(_pack_passthrough_columns(docs)).filter(
        ~(is_changed & is_blank)
    )
    updates = {"text": when(is_changed, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        passthrough = col("others")
        updates["others"] = when(
            is_changed, passthrough.withField("n_chars", length)
        ).otherwise(passthrough)
    return _restore_columns(stripped.withColumns(updates), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, then deduplicate on id and text.

    A row is dropped if its current or original text is a duplicate. Texts without words never count as
    near duplicates. Ties on id and text keep the row whose other columns sort first as JSON.
    """
    texts = with_source_texts(docs, read_corpus_table(spark, sf_dir, "documents"))
    with small_batches(spark):
        deduped = drop_rejected_docs(
            docs, group_near_duplicates(texts, versions=True).filter("NOT kept")
        )
    # Duplicate ids are rare, so check the ids first to avoid shuffling the texts again.
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    if ids_are_unique:
        return deduped
    min_others = min_by("others", to_json("others")).alias("others")
    return _restore_columns(
        _pack_passthrough_columns(deduped).groupBy("doc_id", "text").agg(min_others),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a `benchmark` item, or eight consecutive words from one.

    Both the current and the original text are checked. Null and empty texts are kept.
    """
    texts = with_source_texts(docs, read_corpus_table(spark, sf_dir, "documents"))
    with small_batches(spark):
        flagged = flag_contamination(
            texts, read_corpus_table(spark, sf_dir, "benchmark")
        )
        return drop_rejected_docs(docs, flagged.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. A null text has no tokens."""
    decoded = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_vocabulary(), REMEMBERED_PIECES
    )
    round_trip = col("decoded_text") == text_or_empty()
    return compute_in_small_batches(
        decoded.select(
            "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared scratch folder.

    A stage's intermediate tables are released as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope(), small_batches(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_dir, "append")
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack non-text columns into `others` so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the `others` struct to restore the columns of `docs`."""
    return packed.select(
        [
            name if name == "text" else packed.others[name].alias(name)
            for name in docs.columns
        ]
    )
