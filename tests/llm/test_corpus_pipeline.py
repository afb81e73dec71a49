"""Tests for the pipeline on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from adlantern.llm import bpe
from adlantern.llm.tasks import nondeterministic_arrow_udf
from adlantern.llm.text_versions import with_source_texts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    in_any_order,
    generate_text,
    words,
)

FOOTER = generate_text(500, 12)
ITEM = generate_text(501, 20)
LINES = [generate_text(700 + n, 30) for n in range(12)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    bad_tokens = {0: " $$$ ", 1: " dolt "}
    rows = [
        (n, generate_text(n, 80).replace(" the ", bad_tokens.get(n % 5, " the ")))
        for n in range(120)
    ]
    rows += [
        (200, f"{generate_text(200, 80)}\n{FOOTER}"),
        (201, f"{generate_text(201, 80)}\n{FOOTER}"),
        (202, generate_text(2, 80) + " and more"),
        (203, f"{generate_text(203, 80)} {ITEM}"),
        *[(204, generate_text(204, 20_000))] * 2,
        (205, None),
        # A multiline original, an exact duplicate, and a near duplicate with a word added to every third line.
        (206, "\n".join(LINES)),
        (207, "\n".join(LINES)),
        (
            208,
            "\n".join(line + " edited" * (n % 3 == 0) for n, line in enumerate(LINES)),
        ),
        # Both contain the benchmark item on its own line, which line deduplication removes from the second.
        *((n, f"{generate_text(n, 80)}\n{ITEM}") for n in (209, 210)),
    ]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.range(100).selectExpr(
            "id AS doc_id", "id % 5 > 0 AS quality", "id % 5 = 1 AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, corpus_dir, vocabulary):
    rows = bpe.decode(corpus_pipeline.run(spark, corpus_dir), vocabulary).collect()
    assert sorted(row.doc_id for row in rows) == [
        *(n for n in range(120) if n % 5 > 1),
        200,
        201,
        204,
        206,
    ]
    assert all(row.round_trip for row in rows)
    texts = {row.doc_id: row.decoded_text for row in rows}
    assert (texts[200], texts[201]) == (
        f"{generate_text(200, 80)}\n{FOOTER}",
        generate_text(201, 80),
    )


def test_detects_contamination_after_line_dedup_removes_middle_of_item(spark, tmp_path):
    item = "\n".join(
        " ".join(words(600 + n, length)) for n, length in enumerate([11, 30, 11])
    )
    rows = [
        (n, f"{generate_text(n, 80)} {item} {generate_text(10 + n, 80)}")
        for n in (1, 2)
    ]
    tables = {
        "documents": documents(spark, [*rows, (3, generate_text(3, 80))]),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [3]


def test_line_dedup_updates_n_chars_only_for_changed_texts(spark, corpus_dir):
    rows = [(1, FOOTER), (2, f"own\n{FOOTER}"), (3, None), (4, f"{FOOTER}\n \n")]
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    stripped = corpus_pipeline.strip_repeated_lines(spark, docs, corpus_dir)
    assert sorted(map(tuple, stripped.collect())) == [
        (1, FOOTER, -1),
        (2, "own", 3),
        (3, None, -1),
    ]


@pytest.mark.parametrize(("position", "n_rows"), list(enumerate([6, 10, 9, 10, 10])))
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, position, n_rows
):
    _, stage = corpus_pipeline.STAGES[position]
    conflicting_names = [
        "kept",
        "original",
        "result",
        "contaminated",
        "n_dropped",
        "token_ids",
        "row",
        "key",
    ]
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(conflicting_names, lit("theirs"))
    )
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == docs.dtypes
        assert {row[name] for row in rows for name in conflicting_names} == {"theirs"}
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()


def test_source_text_must_match_on_id_and_longest_line(spark):
    source = [
        (1, "gone\nlong line"),
        (1, "other"),
        (None, "no id\ngone"),
        (2, "unrelated"),
        (3, "same"),
    ]
    source += [(4, "in both\none"), (4, "in both\ntwo"), (5, None)]
    current = [
        (1, "long line"),
        (None, "no id"),
        (2, "long line"),
        (3, "same"),
        (4, "in both"),
        (5, None),
    ]
    texts = (
        with_source_texts(documents(spark, current), documents(spark, source * 2))
        .drop("row")
        .distinct()
    )
    assert in_any_order(texts.collect()) == in_any_order(
        [*current, source[0], source[2]]
    )


def test_dedup_on_id_and_text_is_deterministic(spark, corpus_dir):
    docs = spark.createDataFrame(
        [(900, "one text", name) for name in "bac"], ["doc_id", "text", "source"]
    )
    assert list(
        map(
            tuple,
            corpus_pipeline.keep_one_of_each_group(spark, docs, corpus_dir).collect(),
        )
    ) == [(900, "one text", "a")]


def test_encoder_receives_small_batches(spark, monkeypatch):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def fake_encode_and_decode(docs, *_):
        batch_size = nondeterministic_arrow_udf(get_batch_bytes, "long")("text")
        return docs.withColumns(
            {"n_tokens": batch_size, "token_ids": lit([0]), "decoded_text": col("text")}
        )

    monkeypatch.setattr(bpe, "encode_and_decode", fake_encode_and_decode)
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "rpad(string(id), 4000, ' word') AS text"
    )
    original_settings = spark.conf.getAll
    batch_sizes = [
        row.n_tokens for row in corpus_pipeline.tokenize(spark, docs, "").collect()
    ]
    assert len(batch_sizes) == 2000
    assert max(batch_sizes) < 1 << 20
    assert spark.conf.getAll == original_settings
