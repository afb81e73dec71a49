"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adlantern.llm import near_dedup, set_tiles
from adlantern.llm.minhash import CirculantMinHash, shingle_sets
from adlantern.llm.text_blocks import as_block
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order, words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_dedup(rows):
    sets = [shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(rows, sets, components):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_doc_id, min_doc_id == doc_id


def assert_matches_brute_force(spark, rows):
    result = near_dedup.group_near_duplicates(documents(spark, rows))
    actual = result.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert in_any_order(actual) == in_any_order(brute_force_near_dedup(rows))
    return {row.doc_id: row.component_id for row in actual}


def make_near_duplicate_rows():
    """Build edited copies above and below the threshold, a chain of overlaps, and boilerplate-heavy texts."""
    rng = random.Random(1)
    base = words(1, 100)
    stream = words(2, 400)
    boilerplate = words(3, 60)
    edited = [
        [f"x{rng.random()}" if rng.random() < 0.025 else word for word in base]
        for _ in range(80)
    ]
    chain = [stream[start : start + 100] for start in range(0, 300, 12)]
    padded = [boilerplate + words(100 + n, rng.randint(6, 40)) for n in range(80)]
    texts = [" ".join(text) for text in edited + chain + padded]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_shingling_normalizes_only_ascii_case_and_whitespace():
    texts = ["", "a", "A b\tc\vd", "a b c d e A B C D E", "a " * 50]
    texts += ["É x x x x é x x x x", "a\u00a0b c d e f"]
    sets = shingle_sets(as_block(pa.array(texts)), 5)
    assert list(map(len, sets)) == [len(shingles(text)) for text in texts]


def test_minhash_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(bands=200, band_width=5)
    items = np.random.default_rng(1).integers(2**64, size=900, dtype=np.uint64)
    permutation = minhash._circulant[: 1 << 22]
    positions = minhash._initial[items >> 42]
    for shift in (0, 1, 999):
        assert (
            minhash.signature(items)[shift]
            == np.roll(permutation, -shift)[positions].min()
        )
    similarity = np.mean(
        minhash.signature(items[:600]) == minhash.signature(items[300:])
    )
    assert similarity == pytest.approx(1 / 3, abs=0.05)


def test_handles_threshold_boundary_exact_duplicates_long_texts_and_edge_cases(spark):
    first_doc = words(4, 104)
    second_doc = words(5, 104)
    long_doc = words(6, 30_000)
    rows = [
        (1, " ".join(first_doc)),
        (2, " ".join(first_doc[:79])),
        (3, " ".join(second_doc)),
        (4, " ".join(second_doc[:78])),
        (5, " ".join(long_doc)),
        (6, "\n".join(long_doc[2000:])),
        (None, " ".join(first_doc[3:])),
        *[(100 + n, "Two  WORDS" if n % 2 else "two words") for n in range(300)],
        *EDGE_CASE_ROWS,
    ]
    component_ids = assert_matches_brute_force(spark, rows)
    assert [component_ids[doc_id] for doc_id in (2, 4, 6, 399, 901)] == [
        1,
        4,
        5,
        100,
        901,
    ]


def test_components_without_a_centre_stay_connected(spark, spread_out):
    assert_matches_brute_force(spark, make_near_duplicate_rows())


@pytest.mark.parametrize("crowd", [near_dedup.CROWD, 1])
def test_prefix_filter_finds_pairs_missed_by_centre_comparison(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    pairs_with_centres = near_dedup._pairs_with_centres
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_centres",
        lambda members, threshold: pairs_with_centres(
            members.filter("bucket_size = 2"), threshold
        ),
    )
    assert_matches_brute_force(spark, make_near_duplicate_rows())


@pytest.fixture
def work(monkeypatch):
    """Record the number of pairwise comparisons and set-to-block assignments, and the edges found in tiles."""
    verify_pairs = near_dedup._confirmed
    find_tile_edges = near_dedup.links_in_tiles
    metrics = {"visits": 0}

    def count_pairs(pairs, *args):
        metrics["pairs"] = pairs.distinct().count()
        return verify_pairs(pairs, *args)

    def count_assignments(assignments, *args):
        metrics["visits"], metrics["links"] = assignments.count(), find_tile_edges(
            assignments, *args
        )
        return metrics["links"]

    monkeypatch.setattr(near_dedup, "_confirmed", count_pairs)
    monkeypatch.setattr(near_dedup, "links_in_tiles", count_assignments)
    return metrics


@pytest.mark.parametrize(("crowd", "pooled"), [(near_dedup.CROWD, True), (1000, False)])
def test_pooling_does_not_merge_large_groups_below_threshold(
    spark, monkeypatch, work, crowd, pooled
):
    core = words(7, 136)
    passages = [words(seed, 32) for seed in (8, 9, 10)]
    originals = [prefix + core + suffix for prefix, suffix in combinations(passages, 2)]
    rows = [(n, " ".join([*originals[n % 3], f"own{n}"])) for n in range(300)]
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    assert set(assert_matches_brute_force(spark, rows).values()) == {0, 1, 2}
    assert work["pairs"] + work["visits"] < 10 * len(rows)
    assert (work["visits"] == 0) == pooled


def make_templated_rows(count, slots):
    """Build 240-word texts that differ only at `slots` evenly spaced words, each with three variants."""
    rng = random.Random(count)
    template = words(11, 240)
    step = 240 // slots
    return [
        (
            n,
            " ".join(
                word + rng.choice("abc") * (i % step == 5)
                for i, word in enumerate(template)
            ),
        )
        for n in range(count)
    ]


def test_templated_texts_are_compared_in_tiles_without_duplicate_edges(
    spark, spread_out, monkeypatch, work
):
    monkeypatch.setattr(set_tiles, "VISITING_BLOCKS", 1)
    rows = make_templated_rows(600, slots=20)
    assert 100 < len(set(assert_matches_brute_force(spark, rows).values())) < 590
    assert work["pairs"] + work["visits"] < 40 * len(rows)
    edges = work["links"].collect()
    assert 0 < len(edges) == len(set(map(frozenset, edges)))


def test_versions_of_one_document_are_compared_only_with_other_documents(spark, work):
    rows = [(n, " ".join(words(n, length))) for n in range(30) for length in (100, 105)]
    rows += [(40, " ".join(words(3, 110))), (None, " ".join(words(4, 110)))]
    duplicates = near_dedup.group_near_duplicates(
        documents(spark, rows), versions=True
    ).filter("NOT kept")
    assert in_any_order(duplicates.select("doc_id", "component_id").collect()) == [
        (40, 3),
        (None, 4),
    ]
    assert work["pairs"] <= 6
