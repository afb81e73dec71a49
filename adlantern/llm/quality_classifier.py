"""Text quality classification by ordinal regression on hashed word features, trained on graded examples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from adlantern.llm.frames import text_or_empty, with_struct_fields
from adlantern.llm.ordinal_regression import (
    Examples,
    OrdinalModel,
    SparseRows,
    fit_ordinal_model,
)
from adlantern.llm.tasks import list_array, broadcast_per_worker, struct_array
from adlantern.llm.text_blocks import (
    TextBlock,
    find_words,
    hash_ranges,
    word_byte_mask,
    lowercase_block,
    map_blocks,
)

FEATURE_BITS = 20
STEM_BYTES = 5
EXAMPLES_PER_BATCH = 2000

# Indices of the two word-shape features: all caps, and a repeat of the previous word.
_IN_CAPITALS, _SAME_AS_PREVIOUS = 0, 1


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Compute a `grade` per row: one point each for `quality` = 1 and `toxic` = 0, or null if either is null."""
    return labels.selectExpr("doc_id", "int(quality) + 1 - int(toxic) AS grade")


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, n_grades: int = 3, max_examples: int = 20_000
) -> OrdinalModel:
    """Train a model on `ratings`, which map `doc_id` to a `grade` from 0 (worst) to `n_grades` - 1.

    At most `max_examples` rated documents are sampled by id hash. Features are extracted from the full
    texts on the executors, so the texts themselves are never collected to the driver.

    Ratings that are null, out of range or have no matching document are ignored. If a document has
    several, the lowest is used. With no training examples, the model gives every text the highest grade.
    """
    sample = (
        ratings.filter(col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min(col("grade").cast("int")).alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = map_blocks(
        col("text"), _feature_lists, "columns array<int>, values array<float>"
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select("grade", features.alias("features"))
        .select("grade", "features.*")
        .toArrow()
    )
    if not examples:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), np.full(n_grades - 1, -np.inf))
    batches = [
        _as_examples(*batch.columns)
        for batch in examples.to_batches(EXAMPLES_PER_BATCH)
    ]
    return fit_ordinal_model(batches, n_grades, 1 << FEATURE_BITS)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.8,
) -> DataFrame:
    """Score each text, adding `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept`.

    `min_grade` defaults to the highest grade. A text is kept if its tail probability is at least
    `min_probability`. The default assumes keeping a bad text costs four times as much as dropping a good one.

    Null or blank texts are never kept, and both of their scores are 0. Rows are scored independently,
    regardless of id, with no shuffle. Long texts are not truncated, and empty input yields empty output.
    Other columns pass through unless an output column of the same name overwrites them.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    get_model = broadcast_per_worker(docs.sparkSession, model)

    def score_block(block: TextBlock) -> pa.Array:
        features = extract_text_features(block)
        has_content = np.diff(features.bounds) > 0
        tail_probs = get_model().tail_probabilities(features) * has_content[:, None]
        min_grade_prob = tail_probs[:, min_grade - 1].copy()
        keep_mask = has_content & (min_grade_prob >= min_probability)
        return struct_array(
            expected_grade=tail_probs.sum(axis=1),
            tail_probability=min_grade_prob,
            kept=keep_mask,
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(docs, map_blocks(text_or_empty(), score_block, schema))


def extract_text_features(block: TextBlock) -> SparseRows:
    """Extract each text's hashed word, stem and punctuation features, plus its word-shape features.

    Each value is the square root of the length-normalized term frequency, so that a few informative
    words carry about as much weight in a long text as in a short one.
    """
    lowered = lowercase_block(block)
    word_mask = word_byte_mask(block.data)
    words = find_words(lowered, word_mask)
    punctuation = find_words(block, ~word_mask & (block.data > ord(" ")))
    word_rows = words.owners()
    has_stem = words.stops - words.starts > STEM_BYTES
    stem_hashes = ~hash_ranges(
        lowered.data, words.starts[has_stem], words.starts[has_stem] + STEM_BYTES
    )
    is_upper = block.data != lowered.data
    is_all_caps = (
        is_upper[words.starts]
        & is_upper[words.stops - 1]
        & (words.stops - words.starts > 1)
    )
    same_as_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )

    hashed_terms = (
        (word_rows, words.hashes),
        (word_rows[has_stem], stem_hashes),
        (punctuation.owners(), punctuation.hashes),
    )
    occurrences = [
        (rows, (hashes >> (64 - FEATURE_BITS)).view(np.int64))
        for rows, hashes in hashed_terms
    ]
    occurrences += [
        (word_rows[is_all_caps], _IN_CAPITALS),
        (word_rows[1:][same_as_previous], _SAME_AS_PREVIOUS),
    ]
    packed_keys = np.concatenate(
        [rows << FEATURE_BITS | feature for rows, feature in occurrences]
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    columns = unique_keys & ((1 << FEATURE_BITS) - 1)
    lengths = np.maximum(np.diff(words.bounds), np.diff(punctuation.bounds))
    values = np.sqrt(counts / lengths[rows], dtype=np.float32)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(block) + 1)),
        columns.astype(np.int32),
        values,
    )


def _feature_lists(block: TextBlock) -> pa.Array:
    features = extract_text_features(block)
    columns, values = (
        list_array(features.bounds, entries)
        for entries in (features.columns, features.values)
    )
    return struct_array(columns=columns, values=values)


def _as_examples(
    grades: pa.Array, columns: pa.ListArray, values: pa.ListArray
) -> Examples:
    offsets = columns.offsets.to_numpy()
    features = SparseRows(
        offsets - offsets[0], columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return features, grades.to_numpy()
