"""Test encoding, decoding and token counting against the `tokenizers` library."""

import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adlantern.llm import bpe
from adlantern.llm.piece_splitter import PieceSplitter, prefix_scan
from adlantern.llm.text_blocks import as_block
from adlantern.llm.token_counts import CountingTransducer, count_tokens
from adlantern.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order, generate_text

FRAGMENTS = [
    *"'stlve a1.=-\n\t\0\x1c\x85\xa0\u3000é漢😀",
    "re",
    "ll",
    "  ",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def make_edge_case_texts():
    rng = random.Random(1)
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 61)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return [
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)),
        *(character * length for character in "a=0 \n" for length in range(1, 150)),
        *(f"a{character}'s1{character} {character}" for character in characters),
        "<|endof",
        "text|>",
        generate_text(1, 2000),
    ]


def test_token_ids_and_counts_match_reference_tokenizer(vocabulary, library):
    texts = make_edge_case_texts()
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    block = as_block(pa.array(texts))
    pieces = PieceSplitter(vocabulary.specials).split(block)
    assert bpe.BytePairCodec(vocabulary).encode(block).to_pylist() == expected
    for transducer in (
        CountingTransducer(vocabulary),
        CountingTransducer(vocabulary, max_transitions=500),
    ):
        assert transducer.count(block, pieces).tolist() == list(map(len, expected))


def test_piece_cache_eviction_does_not_change_token_ids(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 40)
    codec = bpe.BytePairCodec(vocabulary)
    for text in (generate_text(seed % 5, 20) for seed in range(15)):
        assert codec.encode(as_block(pa.array([text]))).to_pylist() == [
            library.encode(text).ids
        ]
        assert len(codec._remembered) < 70


def test_prefix_scan_composes_maps_in_order():
    identity, to_first, to_second = range(3)
    composition_table = np.array(
        [[second or first for second in range(3)] for first in range(3)]
    )
    maps = np.array(
        [identity, to_second, identity, identity, to_first, identity, to_second]
    )
    assert prefix_scan(maps, composition_table).tolist() == [
        identity,
        identity,
        *[to_second] * 3,
        to_first,
        to_first,
    ]


def test_round_trip_and_counts_on_long_and_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, generate_text(2, 2000) * 70),
        (2, "ab" * 10_000),
        (3, " a" * 512),
        (4, " a" * 513),
        *EDGE_CASE_ROWS,
    ]
    expected_encodings, expected_counts = [], []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        ids = library.encode(text, add_special_tokens=False).ids
        expected_encodings.append((doc_id, ids, len(ids), text))
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
    docs = documents(spark, rows)
    two_step_result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).drop("text")
    for decoded in (
        two_step_result,
        bpe.encode_and_decode(docs, vocabulary).select(two_step_result.columns),
    ):
        assert in_any_order(decoded.collect()) == in_any_order(expected_encodings)
    assert in_any_order(
        count_tokens(docs, vocabulary).drop("text").collect()
    ) == in_any_order(expected_counts)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)] for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        list(zip([*id_lists, None, [None, -1, 50256]])), "token_ids array<long>"
    )
    expected = [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "<|endoftext|>",
    ]
    assert [
        row.decoded_text for row in bpe.decode(ids_df.coalesce(1), vocabulary).collect()
    ] == expected


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded_text
        == "a\ufffdb"
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
