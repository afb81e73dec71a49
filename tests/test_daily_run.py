"""Tests for the daily refresh and the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from adlantern.cli import build_parser, main
from adlantern.jobs import all_jobs
from adlantern.period import Period
from adlantern.plain_sql import plain_sql
from adlantern.plans.catalog import LOCATIONS, Catalog
from adlantern.plans.daily import daily_refresh_run
from adlantern.plans.insights import budget_digest, creative_digest
from adlantern.plans.reports import campaign_data, report_with_stored_rates
from adlantern.plans.upkeep import exchange_rates_refresh
from adlantern.plans.videos import enrich_video_counts
from adlantern.sources.exports import IncompleteExportError
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.tables import StoredTable
from tests.builders import (
    DAY,
    MILLION,
    answer,
    daily_row,
    day,
    append_export_file,
    make_export_df,
    write_exports,
)
from tests.compare import assert_matches_sql, rows_of

ENRICHMENT_STEPS = {
    "campaigns_assets_count": "enrich_video_counts",
    "assets_performance": "enrich_asset_labels",
}


def test_run_interrupted_twice_publishes_each_table_exactly_once(
    spark, messy_dir, tmp_path, stop_after_writes
):
    # Interrupt once during the extracts, then again between the two video enrichment steps.
    for num_writes in (5, len(LOCATIONS) - 5 + 1):
        with stop_after_writes(num_writes):
            daily_refresh_run(spark, messy_dir, str(tmp_path))
    daily_refresh_run(spark, messy_dir, str(tmp_path))
    daily_refresh_run(spark, messy_dir, str(tmp_path))

    for location in LOCATIONS.values():
        name = Path(location).name
        versions = [
            json.loads(file.read_text())
            for file in tmp_path.glob(f"{location}/versions/0*.json")
        ]
        assert len({tuple(version["folders"]) for version in versions}) == 1 + (
            name in ENRICHMENT_STEPS
        )
        assert sum("last_final" not in version for version in versions) == 1
        published_df = StoredTable(spark, f"{tmp_path}/{location}").read()
        assert_matches_sql(
            published_df, messy_dir, plain_sql(ENRICHMENT_STEPS.get(name, name))
        )


def test_downstream_jobs_read_published_tables_instead_of_exports(
    spark, messy_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    missing_dir = f"{tmp_path}/missing"
    campaign_data(spark, messy_dir, out_dir)
    enrich_video_counts(spark, messy_dir, out_dir)
    assert_matches_sql(
        budget_digest(spark, missing_dir, out_dir),
        messy_dir,
        plain_sql("budget_digest"),
    )
    assert_matches_sql(
        creative_digest(spark, missing_dir, out_dir),
        messy_dir,
        plain_sql("creative_digest"),
    )


def test_table_is_rebuilt_when_period_changes(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, campaign_days=[daily_row(date=day(0)), daily_row(date=day(1))]
    )
    for num_days in (1, 2):
        catalog = Catalog(
            spark, exports_dir, f"{tmp_path}/out", Period.for_run(day(num_days))
        ).resume()
        assert catalog.publish_once("settings").count() == num_days


def test_writes_nothing_when_export_is_missing_columns(spark, tmp_path):
    for name in EXPORTS.keys() - {"rate_responses"}:
        append_export_file(tmp_path, name, [])
    spark.sql("SELECT 200 AS status_code").write.parquet(
        f"{tmp_path}/rate_responses.parquet"
    )
    with pytest.raises(
        IncompleteExportError, match="rate_responses lacks body, fetched_at"
    ):
        daily_refresh_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_writes_nothing_when_appended_file_is_missing_a_column(spark, tmp_path):
    exports_dir = write_exports(tmp_path, campaign_days=[daily_row()])
    incomplete_df = make_export_df("campaign_days", [daily_row(date=day(1))]).drop(
        "cost"
    )
    incomplete_df.write.parquet(f"{exports_dir}/campaign_days.parquet", "append")
    with pytest.raises(IncompleteExportError, match="campaign_days lacks cost"):
        daily_refresh_run(spark, exports_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_writes_nothing_when_column_is_missing_from_all_json_records(spark, tmp_path):
    for name in EXPORTS.keys() - {"campaign_days"}:
        append_export_file(tmp_path, name, [])
    (tmp_path / "campaign_days.json").write_text('{"campaign_id": 10}\n')
    with pytest.raises(IncompleteExportError, match="campaign_days lacks account_id"):
        daily_refresh_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_falls_back_to_stored_rates_during_rate_service_outage(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    response = answer('{"date": "2024-06-01", "usd": {"eur": 0.5, "gold": 2}}')
    exchange_rates_refresh(
        spark, write_exports(tmp_path / "june", rate_responses=[response]), out_dir
    )
    outage_dir = write_exports(
        tmp_path / "july",
        ad_accounts=[(1, "Acme", "EUR"), (2, "Mint", "GOLD")],
        campaign_days=[
            daily_row(account_id=n, campaign_id=n, cost=MILLION) for n in (1, 2)
        ],
        rate_responses=[answer("<html>", status_code=503)],
    )
    daily_refresh_run(spark, outage_dir, out_dir)
    catalog = Catalog(spark, outage_dir, out_dir).resume()
    assert rows_of(catalog.exchange_rates, "target_currency", "rate") == [("EUR", 0.5)]
    assert rows_of(catalog.campaign_data, "account_id", "cost") == [(1, 2.0), (2, None)]

    append_export_file(
        outage_dir, "rate_responses", [answer('{"usd": {"eur": 8}}', minute=1)]
    )
    assert rows_of(report_with_stored_rates(spark, outage_dir, out_dir)) == [
        (DAY, 1, 1, "EUR", 0.5, date(2024, 6, 1), None, 2.0),
        (DAY, 2, 2, "GOLD", None, None, None, None),
    ]


def test_cli_passes_dates_and_persists_analyses(spark, tmp_path, capsys):
    exports_dir = write_exports(
        tmp_path,
        campaign_days=[
            daily_row(date=date(2023, 1, day_of_month)) for day_of_month in (1, 2, 4)
        ],
    )
    common_args = [
        "--exports",
        exports_dir,
        "--out",
        f"{tmp_path}/out",
        "--run-date",
        "2023-01-05",
    ]
    main(["extract_campaign_settings", *common_args, "--start", "2023-01-02"])
    main(["missing_export_days", *common_args])
    assert (
        StoredTable(spark, f"{tmp_path}/out/raw/extract_campaign_settings")
        .read()
        .count()
        == 2
    )
    gaps_df = StoredTable(spark, f"{tmp_path}/out/analyses/missing_export_days").read()
    assert rows_of(gaps_df, "gap_start", "gap_kind") == [(date(2023, 1, 3), "HOLE")]
    assert "HOLE" in capsys.readouterr().out


def test_cli_rejects_start_date_after_end_date(capsys):
    date_args = [
        "--run-date",
        "2024-07-01",
        "--start",
        "2024-06-02",
        "--end",
        "2024-06-01",
    ]
    with pytest.raises(SystemExit):
        main(["backfill_campaign_data", "--exports", "in", "--out", "out", *date_args])
    assert "after end date" in capsys.readouterr().err


def test_cli_help_and_readme_list_all_jobs():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in all_jobs() if name not in usage or f"`{name}`" not in readme
    ] == []
