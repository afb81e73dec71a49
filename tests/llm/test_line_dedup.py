"""Tests for line deduplication using handwritten cases and a brute-force reference."""

import random
from collections import defaultdict

from adlantern.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import EDGE_CASE_ROWS, documents, in_any_order


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    min_doc_id_by_line = {
        line: min(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 10 and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if min_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_matches_normalized_lines_and_keeps_them_in_lowest_id_document(spark):
    rows = [
        (1, "ten chars!\nten chars!\nnine char\nÉcole normale\n😀😀😀😀😀"),
        (2, " \tTEN Chars!\r\nnine char\nécole normale\n\n😀😀😀😀😀\nten chars!\n"),
        (3, "ÉCOLE NORMALE"),
        (4, "\u00a0ten chars!"),
        (None, "ten chars!\nits own line"),
    ]
    result = drop_repeated_lines(documents(spark, rows))
    assert in_any_order(result.drop("text").collect()) == [
        (1, 5, 0, rows[0][1]),
        (2, 7, 2, "nine char\nécole normale\n\n😀😀😀😀😀\n"),
        (3, 1, 1, ""),
        (4, 1, 0, rows[3][1]),
        (None, 2, 1, "its own line"),
    ]


def test_matches_brute_force_with_skewed_lines_long_text_and_edge_cases(
    spark, spread_out
):
    rng = random.Random(1)
    rows = [
        (n, f"the same footer\nline number {rng.randrange(150)}") for n in range(300)
    ]
    rows += [
        (300, "\n".join(f"Line number {n % 900}" for n in range(50_000))),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
    ]
    result = drop_repeated_lines(documents(spark, rows), min_documents=3)
    assert in_any_order(result.drop("text").collect()) == in_any_order(
        brute_force_line_dedup(rows, 3)
    )
