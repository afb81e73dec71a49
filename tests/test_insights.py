"""Tests for digests, LLM requests and the insights log. All language models are stubbed."""

import csv
import io
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adlantern.operators import insights, model_insights
from adlantern.operators.insights import (
    BUDGET_SOURCE,
    CREATIVE_SOURCE,
    InvalidInsightsError,
)
from adlantern.plain_sql import plain_sql
from adlantern.plans import insights as jobs
from adlantern.sources.tables import StoredTable
from tests.builders import DAY, day, make_df
from tests.compare import assert_same_rows, rows_of, run_sql

RANKING_SCHEMA = "standing string, place int, account_id bigint, account_name string, score double, passes_all boolean"
BATCH_SCHEMA = "source_table string, insights string, headline string"
DIGESTS_BY_SOURCE = {BUDGET_SOURCE: "budget_digest", CREATIVE_SOURCE: "creative_digest"}


def parse_csv(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def as_written(row):
    """Convert a row's values to their CSV strings, except doubles, whose formatting may differ."""
    return tuple(
        value if isinstance(value, float) else "" if value is None else str(value)
        for value in row
    )


def test_summary_includes_all_ranked_accounts_within_dashboard_length_limits():
    names = ["W" * 255, "X%s" * 80, "Y" * 255, "Z" * 255]
    ranks = [("worst", 1), ("worst", 2), ("worst", 3), ("best", 1)]
    ranking_df = make_df(
        RANKING_SCHEMA,
        [(*rank, 1, name, 1.0, False) for rank, name in zip(ranks, names)],
    )
    [(source, summary, headline)] = rows_of(
        insights.summarize_audits(ranking_df, BUDGET_SOURCE)
    )
    assert source == BUDGET_SOURCE
    assert all(name[:40] in summary for name in names)
    assert len(summary) <= 400
    assert len(headline) <= 49


def test_summary_falls_back_to_account_id_when_name_is_missing():
    ranking_df = make_df(
        RANKING_SCHEMA,
        [
            ("worst", 2, 8, "", 0.5, False),
            ("worst", 1, 7, None, 0.25, False),
            ("best", 1, 9, "Acme", 1.0, True),
        ],
    )
    assert rows_of(
        insights.summarize_audits(ranking_df, CREATIVE_SOURCE), "insights", "headline"
    ) == [
        (
            "Act first on 7 (25%), 8 (50%), which pass the smallest share of creative checks."
            " The best is Acme (100%).",
            "Lowest creative score is 25%.",
        )
    ]


def test_summary_reports_empty_ranking():
    [(summary, headline)] = rows_of(
        insights.insights({BUDGET_SOURCE: make_df(RANKING_SCHEMA, [])}),
        "insights",
        "headline",
    )
    assert "ranking is empty" in summary
    assert headline


def test_insights_log_is_append_only(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path))
    batch_df = make_df(BATCH_SCHEMA, [("a", "text", "head"), ("b", "text", "head")])
    for run_date in (DAY, DAY, day(1)):
        insights.append_insights(batch_df, log_table, run_date)
    assert Counter(rows_of(log_table.read(), "date")) == {(DAY,): 4, (day(1),): 2}


@pytest.mark.parametrize(
    "faulty", [(None, "text", None), ("table", None, None), ("table", "text", "")]
)
def test_rejects_batch_with_incomplete_insight(spark, tmp_path, faulty):
    log_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(InvalidInsightsError):
        insights.append_insights(
            make_df(BATCH_SCHEMA, [("a", "text", "head"), faulty]), log_table, DAY
        )
    assert not log_table.exists()


def test_payloads_round_trip_digest_rows(spark, messy_dir):
    requests = rows_of(jobs.insight_requests(spark, messy_dir))
    for source, digest in DIGESTS_BY_SOURCE.items():
        columns, rows = run_sql(messy_dir, plain_sql(digest))
        double_indices = {
            i for row in rows for i, value in enumerate(row) if isinstance(value, float)
        }
        source_requests = [request[1:] for request in requests if request[0] == source]
        assert Counter(name for name, *_ in source_requests) == Counter(
            {row[1] for row in rows}
        )
        for name, row_count, campaign_count, prompt, payload in source_requests:
            expected = [row for row in rows if row[1] == name]
            header, *lines = parse_csv(payload)
            parsed_rows = [
                [
                    float(text) if text and i in double_indices else text
                    for i, text in enumerate(line)
                ]
                for line in lines
            ]
            assert (header, prompt) == (columns, insights.PROMPTS[source])
            assert (row_count, campaign_count) == (
                len(expected),
                len({row[0] for row in expected} - {None}),
            )
            assert_same_rows(parsed_rows, list(map(as_written, expected)))
            if source == BUDGET_SOURCE:
                assert lines == sorted(lines, key=lambda line: line[2], reverse=True)


def make_large_digest(spark, num_rows):
    """Build a digest of `num_rows` rows with a null account name, plus one row with a name."""
    return spark.range(num_rows + 1).selectExpr(
        "string(id % 7) AS campaign_name",
        "IF(id = 0, 'a/b=c', NULL) AS account_name",
        "DATE '2024-01-01' + int(id % 90) AS date",
    )


def test_large_account_produces_single_request_or_size_limit_error(spark):
    requests_df = insights.build_insight_requests(
        {BUDGET_SOURCE: make_large_digest(spark, 1_000_001)}
    )
    sizes_df = requests_df.selectExpr(
        "account_name", "row_count", "campaign_names", "regexp_count(payload, '\n')"
    )
    assert rows_of(sizes_df) == [(None, 1_000_001, 7, 1_000_001), ("a/b=c", 1, 1, 1)]
    with pytest.raises(
        ValueError, match="campaign_data digest of None exceeds one value"
    ):
        insights.build_insight_requests(
            {BUDGET_SOURCE: make_large_digest(spark, 100)}, max_bytes=1000
        )


def make_row_counting_model():
    """Return a stub model that reports each attachment's row count and uppercases that as the headline."""

    def model(prompt, attachments):
        if "headline of" in prompt:
            return prompt.splitlines()[-1].upper()
        row_counts = dict.fromkeys(sorted(attachments), 0)
        for name, csv_dir in attachments.items():
            for path in Path(csv_dir).glob("*.csv"):
                with path.open(newline="", encoding="utf-8") as csv_file:
                    row_counts[name] += sum(1 for _ in csv.DictReader(csv_file))
        return "".join(f"{count} {name} " for name, count in row_counts.items())

    return model


def test_single_summary_covers_all_rows_of_large_account(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    requests_df = model_insights.prepare_account_requests(
        BUDGET_SOURCE, make_large_digest(spark, 30_000), f"{tmp_path}/csv"
    )
    response_cache = StoredTable(spark, f"{tmp_path}/answers")
    insights_df = model_insights.generate_insights(
        requests_df, make_row_counting_model(), response_cache
    )
    assert rows_of(insights_df, "account_name", "insights") == [
        (None, "30000 digest "),
        ("a/b=c", "1 digest "),
    ]
    assert (
        len(list(tmp_path.glob("csv/*/*.csv"))) > 2
    ), "several tasks should write the large name"


def test_small_accounts_share_files_without_leaking_rows_between_requests(
    spark, tmp_path
):
    def echo(prompt, attachments):
        files = (
            path
            for _, csv_dir in sorted(attachments.items())
            for path in Path(csv_dir).glob("*.csv")
        )
        return repr(
            [
                list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
                for path in files
            ]
        )

    rows = [(f' "é",\r\n{number}\\ ', f"name {number}") for number in range(60)]
    digest_df = make_df("campaign_name string, account_name string", rows * 2)
    out_dir = tmp_path / "csv"
    requests_df = model_insights.prepare_account_requests(
        BUDGET_SOURCE, digest_df, str(out_dir), [F.count("*").alias("n")]
    )
    insights_df = model_insights.generate_insights(
        requests_df, echo, StoredTable(spark, f"{tmp_path}/answers")
    )
    assert dict(rows_of(insights_df, "account_name", "insights")) == {
        row[1]: repr([[digest_df.columns, list(row), list(row)], [["n"], ["2"]]])
        for row in rows
    }
    assert len(list(out_dir.rglob("*.csv"))) < 10


def test_headline_is_generated_from_model_summary(spark, messy_dir, tmp_path):
    expected = [
        (source, name, f"{count} digest ", f"{count} DIGEST ", date(2024, 7, 1))
        for source, digest in DIGESTS_BY_SOURCE.items()
        for name, count in Counter(
            row[1] for row in run_sql(messy_dir, plain_sql(digest))[1]
        ).items()
    ]
    log_df = jobs.insights_from_model(
        spark, messy_dir, make_row_counting_model(), str(tmp_path)
    )
    assert_same_rows(rows_of(log_df), expected)


def test_report_insights_use_full_attachments_and_append_to_dashboard_log(
    spark, messy_dir, tmp_path
):
    existing_row = ("older", "text", "head", DAY)
    StoredTable(spark, f"{tmp_path}/{jobs.INSIGHT_LOG}").append(
        make_df(f"{BATCH_SCHEMA}, date date", [existing_row])
    )
    budget_count, creative_count = (
        len(run_sql(messy_dir, plain_sql(digest))[1])
        for digest in DIGESTS_BY_SOURCE.values()
    )
    summaries = {
        BUDGET_SOURCE: f"{budget_count} digest 4 ranking ",
        CREATIVE_SOURCE: f"1 best_campaign {creative_count} digest 4 ranking ",
    }
    assert rows_of(
        jobs.report_insights(spark, messy_dir, make_row_counting_model(), str(tmp_path))
    ) == [
        *(
            (source, summary, summary.upper(), date(2024, 7, 1))
            for source, summary in summaries.items()
        ),
        existing_row,
    ]


def test_model_error_blocks_append_and_only_failed_request_is_retried(spark, tmp_path):
    call_log = tmp_path / "calls"
    failure_marker = tmp_path / "outage"

    def model(prompt, attachments):
        with call_log.open("a") as log_file:
            log_file.write(attachments["digest"] + "\n")
        if attachments["digest"] == "bad" and not failure_marker.exists():
            failure_marker.touch()
            raise TimeoutError
        return "fine"

    requests_df = make_df(
        "request string, source_table string, prompt string, attachments map<string, string>",
        [(name, "t", "summarise", [("digest", name)]) for name in ("good", "bad")],
    )
    response_cache = StoredTable(spark, f"{tmp_path}/answers")
    log_table = StoredTable(spark, f"{tmp_path}/log")
    insights_df = model_insights.generate_insights(requests_df, model, response_cache)
    assert rows_of(insights_df, "insights", "headline") == [
        (None, None),
        ("fine", "fine"),
    ]
    with pytest.raises(InvalidInsightsError):
        insights.append_insights(insights_df, log_table, DAY)
    assert not log_table.exists()
    assert Counter(call_log.read_text().split()) == {"good": 2, "bad": 1}

    insights.append_insights(
        model_insights.generate_insights(requests_df, model, response_cache),
        log_table,
        DAY,
    )
    assert rows_of(log_table.read()) == [("t", "fine", "fine", DAY)] * 2
    assert Counter(call_log.read_text().split()) == {"good": 2, "bad": 3}


def test_failed_headline_is_retried_without_regenerating_summary(spark, tmp_path):
    call_log = tmp_path / "calls"
    response_cache = StoredTable(spark, f"{tmp_path}/answers")

    def model(prompt, attachments):
        with call_log.open("a") as log_file:
            log_file.write(prompt.splitlines()[-1] + "\n")
        return (
            ""
            if len(call_log.read_text().split()) == 2
            else prompt.splitlines()[-1] + "!"
        )

    def generate(prompt):
        requests_df = spark.sql(
            "SELECT 'same' AS request, ? AS prompt, map('a', 'b') AS attachments",
            [prompt],
        )
        return rows_of(
            model_insights.generate_insights(requests_df, model, response_cache)
        )

    assert generate("old") == [("old!", None)]
    assert generate("old") == [("old!", "old!!")]
    assert generate("new") == [("new!", "new!!")]
    assert call_log.read_text().split() == ["old", "old!", "old!", "new", "new!"]


def test_report_change_invalidates_cached_response(spark, tmp_path):
    response_cache = StoredTable(spark, f"{tmp_path}/answers")

    def summarize(attempt, num_rows, model):
        digest_df = make_large_digest(spark, num_rows).repartition(attempt)
        request_df = model_insights.prepare_report_request(
            BUDGET_SOURCE, {"digest": digest_df}, f"{tmp_path}/{attempt}"
        )
        return rows_of(
            model_insights.generate_insights(request_df, model, response_cache),
            "insights",
        )

    assert summarize(1, 5, make_row_counting_model()) == [("6 digest ",)]
    assert summarize(2, 5, lambda *_: "asked again for the same rows") == [
        ("6 digest ",)
    ]
    assert summarize(3, 6, make_row_counting_model()) == [("7 digest ",)]


def test_request_key_changes_only_for_accounts_with_changed_rows(tmp_path):
    def get_request_keys(attempt, rows):
        digest_df = make_df(
            "account_name string, campaign_name string, cost double", rows
        ).coalesce(1)
        requests_df = model_insights.prepare_account_requests(
            BUDGET_SOURCE, digest_df, f"{tmp_path}/{attempt}"
        )
        return set(rows_of(requests_df, "account_name", "request"))

    before = [
        ("same", "a", 0.3),
        ("cost", "a", 1.0),
        ("repeat", "a", 1.0),
        (None, None, 1.0),
    ]
    after = [
        ("same", "a", 0.1 + 0.2),
        ("cost", "a", 1.01),
        *[("repeat", "a", 1.0)] * 3,
        (None, "", 1.0),
    ]
    assert [
        name for name, _ in get_request_keys(1, before) & get_request_keys(2, after)
    ] == ["same"]


def test_creative_prompt_mentions_product_feed_and_coverage_benefit(spark, tmp_path):
    attachments = dict.fromkeys(("digest", "best_campaign"), spark.range(0, 1, 1, 1))
    prompt = (
        model_insights.prepare_report_request(
            CREATIVE_SOURCE, attachments, str(tmp_path)
        )
        .first()
        .prompt
    )
    assert "has_product_feed" in prompt and "what such coverage gains" in prompt


def test_request_files_match_digest_rows(spark, messy_dir, tmp_path, like_a_cluster):
    requests = rows_of(jobs.insight_request_files(spark, messy_dir, str(tmp_path)))
    assert len({checksum for *_, checksum in requests}) == len(requests)
    assert any(
        len(list(Path(csv_dir).glob("*.csv"))) > 1 for *_, csv_dir, _ in requests
    )
    for source, digest in DIGESTS_BY_SOURCE.items():
        columns, rows = run_sql(messy_dir, plain_sql(digest))
        source_requests = [request[1:] for request in requests if request[0] == source]
        assert Counter(name for name, *_ in source_requests) == Counter(
            {row[1] for row in rows}
        )
        for name, row_count, campaign_count, prompt, csv_dir, _ in source_requests:
            expected = [row for row in rows if row[1] == name]
            files = [
                parse_csv(file.read_bytes().decode())
                for file in sorted(Path(csv_dir).glob("*.csv"))
            ]
            lines = [line for _, *body in files for line in body]
            assert (
                all(header == columns for header, *_ in files)
                and prompt == insights.PROMPTS[source]
            )
            assert (row_count, campaign_count) == (
                len(expected),
                len({row[0] for row in expected} - {None}),
            )
            assert_same_rows(
                [line[:3] for line in lines], [as_written(row[:3]) for row in expected]
            )
            if source == BUDGET_SOURCE:
                assert lines == sorted(lines, key=lambda line: line[2], reverse=True)


def test_budget_digest_files_are_sorted_by_date_descending(
    spark, messy_dir, tmp_path, like_a_cluster
):
    digest_df = jobs.budget_digest(spark, messy_dir, str(tmp_path))
    files = [
        parse_csv(path.read_bytes().decode())
        for path in sorted(Path(tmp_path).glob("digests/budget/*/*.csv"))
    ]
    dates = [line[2] for _, *lines in files for line in lines]
    assert len(files) > 1
    assert all(header == digest_df.columns for header, *_ in files)
    assert dates == sorted(dates, reverse=True)
    assert len(dates) == digest_df.count()
