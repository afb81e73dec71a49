"""Tests for publishing corpus reports from the command line."""

import pytest
from pyspark.errors import AnalysisException

from adlantern.llm import jobs
from adlantern.llm.__main__ import build_parser, main
from adlantern.sources.tables import StoredTable
from tests.llm.samples import documents, in_any_order


def test_help_lists_every_report():
    help_words = build_parser().format_help().split()
    assert all(name in help_words for name in vars(jobs) if name.endswith("_report"))


def test_rerun_overwrites_report_and_failed_run_preserves_it(spark, tmp_path):
    rows = [(1, "a line that both have"), (2, "own\na line that both have")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    command = ["repeated_line_report", "--out", f"{tmp_path}/out", "--corpus"]
    main([*command, str(tmp_path)])
    main([*command, str(tmp_path)])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main([*command, f"{tmp_path}/nowhere"])
    published = StoredTable(spark, f"{tmp_path}/out/repeated_line_report").read()
    assert in_any_order(published.select("doc_id", "n_dropped").collect()) == [
        (1, 0),
        (2, 1),
    ]
