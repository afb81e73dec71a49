"""Test the ordinal model against unhashed features and a dense fit, and on held-out examples."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from adlantern.llm import quality_classifier
from adlantern.llm.jobs import read_corpus_table
from adlantern.llm.ordinal_regression import SparseRows, fit_ordinal_model
from adlantern.llm.quality_classifier import (
    fit_quality_model,
    grades_from_labels,
    score_quality,
)
from adlantern.llm.text_blocks import as_block
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

RATINGS_SCHEMA = "doc_id long, grade int"


def graded_text(number):
    """Generate synthetic text: grade 2 is clean, grade 1 has stray symbols, and grade 0 adds an insult."""
    text = generate_text(number, 60)
    return (
        text
        if number % 3 == 2
        else text.replace(" the ", " $$ " if number % 3 else " $$ dolt ")
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.uniform(-0.3, 0.3, (6000, 3))
    weights = [12, -6, 0]
    thresholds = [-2, 0.5, 1.5]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    rows = SparseRows(
        np.arange(0, values.size + 1, 3),
        np.tile(np.arange(3), len(values)),
        values.ravel(),
    )
    model = fit_ordinal_model([(rows, grades)], n_grades=4, n_features=3)
    assert model.weights == pytest.approx(weights, abs=0.6)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)


@pytest.mark.parametrize("spread", [0.1, 0], ids=["distinct slopes", "tied slopes"])
def test_fit_selects_all_informative_features(spread):
    columns = np.tile(np.arange(3000), 3)
    values = 0.5 + np.random.default_rng(1).uniform(0, spread, len(columns))
    grades = columns % 2
    rows = SparseRows(np.arange(len(columns) + 1), columns, values)
    model = fit_ordinal_model([(rows, grades)], n_grades=2, n_features=3000)
    assert np.count_nonzero(model.weights) == 3000
    assert model.tail_probabilities(rows)[:, 0] == pytest.approx(grades, abs=0.1)


def test_predicts_grades_for_unrated_texts_despite_noisy_ratings(spark):
    docs = documents(
        spark,
        [
            *((n, graded_text(n)) for n in range(240)),
            (302, generate_text(1, 50_000)),
            *EDGE_CASE_ROWS,
        ],
    )
    noisy = [(0, 2), (1, None), (None, 0), (2, 9), (5000, 0), (900, 2), (903, 2)]
    model = fit_quality_model(
        docs,
        spark.createDataFrame(
            [*((n, n % 3) for n in range(180)), *noisy], RATINGS_SCHEMA
        ),
    )
    scored = {row.doc_id: row for row in score_quality(docs, model).collect()}
    for doc_id in (0, *range(180, 240), 302):
        assert (round(scored[doc_id].expected_grade), scored[doc_id].kept) == (
            doc_id % 3,
            doc_id % 3 == 2,
        )
    assert {scored[blank_id][2:] for blank_id in (900, 901, 902)} == {(0, 0, False)}
    lenient = score_quality(docs.filter("doc_id < 240"), model, min_grade=1).filter(
        "kept"
    )
    assert {row.doc_id % 3 for row in lenient.collect()} == {1, 2}


def test_training_sample_is_capped_and_empty_sample_keeps_all_texts(spark, monkeypatch):
    docs = documents(spark, [(n, graded_text(n)) for n in range(30)] * 2)
    ratings = spark.createDataFrame([(n, n % 3) for n in range(300)], RATINGS_SCHEMA)
    assert (
        score_quality(docs, fit_quality_model(docs, ratings.limit(0)))
        .filter("NOT kept")
        .isEmpty()
    )
    monkeypatch.setattr(
        quality_classifier, "fit_ordinal_model", lambda batches, *_: batches
    )
    assert (
        sum(
            len(grades)
            for _, grades in fit_quality_model(docs, ratings, max_examples=12)
        )
        == 12
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, grades_from_labels(labels.filter("doc_id % 3 > 0")))
    held_out = score_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    rates_df = held_out.groupBy("quality", "toxic").agg(avg(col("kept").cast("int")))
    keep_rates = {(quality, toxic): rate for quality, toxic, rate in rates_df.collect()}
    assert keep_rates.pop((1, 0)) > 0.98
    assert max(keep_rates.values()) < 0.05


def plain_features(text):
    words = re.findall(r"[^\W_]+", text)
    symbols = re.findall(r"[!-/:-@\[-`{-~]+", text)
    lowered = [word.encode().lower() for word in words]
    stems = [("stem", word[:5]) for word in lowered if len(word) > 5]
    counts = Counter([*lowered, *map(str.encode, symbols), *stems])
    counts["in capitals"] = sum(
        bool(re.fullmatch("[A-Z].*[A-Z]", word)) for word in words
    )
    counts["same as previous"] = sum(
        previous == current for previous, current in pairwise(lowered)
    )
    return {
        feature: (n / max(len(words), len(symbols))) ** 0.5
        for feature, n in counts.items()
        if n
    }


def test_feature_hashing_preserves_dot_products():
    texts = [
        *map(graded_text, range(6)),
        "BUY now NOW!!! Buying, buyinG",
        "",
        "$$ ?",
        "buy buy buyin",
    ]
    rows = quality_classifier.extract_text_features(as_block(pa.array(texts)))
    unhashed = list(map(plain_features, texts))
    entries = list(zip(rows.columns, rows.values))
    hashed = [dict(entries[start:stop]) for start, stop in pairwise(rows.bounds)]

    def compute_dot_products(vectors):
        return [
            sum(u[key] * v[key] for key in u.keys() & v)
            for u in vectors
            for v in vectors
        ]

    assert compute_dot_products(hashed) == pytest.approx(
        compute_dot_products(unhashed), abs=1e-5
    )


def test_sparse_fit_matches_dense_coordinate_search():
    rng, penalty = np.random.default_rng(2), 0.02
    dense = rng.uniform(0, 0.5, (300, 6)) * (rng.random((300, 6)) < 0.5)
    grades = np.searchsorted(
        [-1, 1], dense @ [8, -6, 3, 0, 0, -2] + rng.logistic(size=len(dense))
    )

    def loss(parameters):
        tail_probs = 1 / (
            1 + np.exp(parameters[6:] - (dense @ parameters[:6])[:, None])
        )
        likelihoods = -np.diff(tail_probs, prepend=1, append=0)[
            np.arange(len(dense)), grades
        ]
        return (
            -np.log(likelihoods.clip(1e-300)).sum()
            + penalty * abs(parameters[:6]).sum()
        )

    best = np.array([0.0] * 6 + [-1, 1])
    directions = np.vstack([np.eye(8), -np.eye(8)])
    for step in 0.5 ** np.arange(12):
        while loss(candidate := min(best + step * directions, key=loss)) < loss(best):
            best = candidate
    rows, columns = dense.nonzero()
    sparse = SparseRows(
        np.searchsorted(rows, np.arange(len(dense) + 1)), columns, dense[rows, columns]
    )
    model = fit_ordinal_model(
        [(sparse, grades)], n_grades=3, n_features=6, penalty=penalty
    )
    assert np.append(model.weights, model.thresholds) == pytest.approx(best, abs=0.05)
