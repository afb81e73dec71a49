"""Test audits, digests and integrity checks on a small shared dataset with hand-calculated results.

Account 1 (EUR at 0.5) has campaigns 10 (good creative coverage), 11 (paused) and 12 (passes no creative checks).
Account 2 (no exchange rate) has two campaigns without assets. Account 3 has no account row. Account 4 is inactive.
"""

import json
from datetime import date, datetime

import pytest

from adlantern.plans import audits, insights, quality, reports, videos
from adlantern.plans.daily import daily_refresh_run
from adlantern.plans.dashboard import register_views
from adlantern.sources.tables import StoredTable
from tests.builders import (
    DAY,
    LIVE,
    MILLION,
    ad_row,
    answer,
    daily_row,
    day,
    lookalike,
    asset_refs,
    video_response_body,
    write_exports,
)
from tests.compare import assert_same_rows, rows_of


def texts(*values):
    return [{"text": value} for value in values]


def make_acme_daily_row(**fields):
    return daily_row(**{"account_name": "Acme", "campaign_name": "Spring"} | fields)


def video_asset(asset_id, video_id, account_id=1):
    key_fields = {"asset_id": asset_id, "account_id": account_id}
    return key_fields | {"asset_type": "YOUTUBE_VIDEO", "video_id": video_id}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    multi_asset_ad = {
        "portrait_images": asset_refs(1, 2, 3),
        "landscape_images": asset_refs(4, 4),
        "logo_images": asset_refs(5),
        "descriptions": texts("a", "a", None),
        "headlines": texts("h", "H"),
    }
    video_refs = [*asset_refs(21, 21, 21, 22, 23, 24, 25, 26, 27, 28), None]
    video_ad = {
        "videos": video_refs,
        "headlines": texts("h "),
        "long_headlines": texts("x"),
    }
    data_driven_action = {
        "account_id": 1,
        "action_status": "ENABLED",
        "attribution_model": "DATA_DRIVEN",
    }
    update_event = {
        "account_id": 1,
        "campaign_id": 10,
        "change_operation": "UPDATE",
    } | LIVE
    return write_exports(
        tmp_path_factory.mktemp("cases"),
        ad_accounts=[(1, "Acme", "EUR", True, "o1"), (2, None, "XXX", None, "o2")],
        rate_responses=[answer(json.dumps({"usd": {"eur": 0.5}}))],
        campaign_days=[
            make_acme_daily_row(date=date(2024, 2, 29), cost=64 * MILLION),
            make_acme_daily_row(
                date=date(2024, 3, 1), cost=MILLION, campaign_bid={"troas": 2.0}
            ),
            *[
                make_acme_daily_row(
                    cost=2 * MILLION, conversions=1.5, budget_amount=50 * MILLION
                )
            ]
            * 2,
            make_acme_daily_row(
                campaign_id=11,
                campaign_status="PAUSED",
                cost=4 * MILLION,
                budget_amount=49_999_999,
            ),
            make_acme_daily_row(
                campaign_id=12, bidding_strategy_system_status="LIMITED_BY_BUDGET"
            ),
            make_acme_daily_row(campaign_id=12, date=day(1), campaign_name="A"),
            daily_row(account_id=2, campaign_id=20, campaign_name="Open", cost=MILLION),
            daily_row(account_id=2, campaign_id=21),
            daily_row(account_id=3, campaign_id=30, account_name=""),
            daily_row(account_id=4, campaign_id=40, campaign_status="PAUSED"),
        ],
        ad_group_ads=[
            ad_row(1, campaign_name="Spring", multi_asset_ad=multi_asset_ad),
            *[ad_row(2, campaign_name="Spring", video_ad=video_ad)] * 2,
            ad_row(
                3,
                ag_id=120,
                campaign_id=12,
                multi_asset_ad={"square_images": asset_refs(*range(30))},
            ),
            ad_row(4, ag_id=200, campaign_id=20, account_id=2),
            ad_row(5, ag_id=210, campaign_id=21, account_id=2),
            ad_row(6, ag_id=130, campaign_id=13),
        ],
        ad_assets=[
            *map(
                video_asset,
                range(21, 28),
                ["wide", "square", "tall", "gone", "sizeless", "silent", ""],
            ),
            video_asset(27, None, account_id=2),
        ],
        video_responses=[
            answer(video_response_body(16, 9), video_id="wide"),
            answer(video_response_body(9, 9), video_id="square"),
            answer(video_response_body(9, 16), video_id="tall"),
            answer('{"items": []}', video_id="gone"),
            answer(video_response_body(9, None), video_id="sizeless"),
            answer(video_response_body(9, 9), status_code=500, video_id="silent"),
        ],
        ad_group_criteria=[
            lookalike(1),
            lookalike(2, account_id=2),
            lookalike(3, account_id=4),
            lookalike(4, criterion_status="PAUSED"),
        ],
        audience_days=[
            *(
                daily_row(ag_id=100, criterion_id=1, date=day(n), audience_name="Fans")
                for n in (0, 1)
            ),
            daily_row(ag_id=999, criterion_id=2),
            daily_row(
                campaign_id=11, ag_id=110, criterion_id=1, campaign_status="PAUSED"
            ),
            *(daily_row(campaign_id=12, ag_id=120, criterion_id=n) for n in (3, 4)),
        ],
        asset_days=[
            daily_row(asset_id=n, resource_name=f"{n}~YOUTUBE_VIDEO", cost=1)
            for n in (21, 27, 28)
        ],
        conversion_actions=[
            data_driven_action | {"conversion_action_id": n} for n in (1, 1, 2)
        ],
        change_events=[
            update_event | {"change_id": n, "changed_at": datetime(2024, 6, 10, n)}
            for n in (0, 23, 23)
        ],
    )


@pytest.fixture(scope="module")
def published(spark, exports):
    daily_refresh_run(spark, exports, f"{exports}/out")
    return f"{exports}/out"


def test_counts_lookalikes_enabled_in_any_active_account(spark, published):
    assert rows_of(audits.audit_lookalikes(spark, "no exports", published)) == [
        (1, 10, 2, True),
        (1, 11, 0, False),
        (1, 12, 0, False),
        (2, 20, 0, False),
        (2, 21, 0, False),
        (3, 30, 0, False),
    ]


def test_creative_check_requires_at_least_three_entries(spark, published):
    assert rows_of(audits.audit_creative_coverage(spark, "no exports", published)) == [
        (1, 10, "Spring", True, True, False, False, True, True, False, 4, 17),
        (1, 12, None, *[False] * 7, 0, 30),
        (2, 20, None, *[False] * 7, 0, 0),
        (2, 21, None, *[False] * 7, 0, 0),
    ]


def test_best_campaign_ranks_by_checks_passed_then_assets_then_lowest_id(
    spark, published
):
    assert rows_of(audits.best_covered_campaign(spark, "no exports", published)) == [
        (1, 10, "Spring", 4, 17, True),
        (2, 20, None, 0, 0, False),
    ]


def test_ad_group_requires_three_distinct_creatives_with_known_orientation(
    spark, exports
):
    gaps = rows_of(audits.audit_ad_group_coverage(spark, exports))
    assert [gap for gap in gaps if gap[2] == 100] == [
        (1, 10, 100, "descriptions", 1, 2),
        (1, 10, 100, "landscape_images", 1, 2),
        (1, 10, 100, "landscape_videos", 1, 2),
        (1, 10, 100, "portrait_videos", 1, 2),
    ]
    assert [gap[4:] for gap in gaps if gap[2] != 100] == [(0, 3)] * 24


def test_scorecard_excludes_null_checks_from_pass_rates(spark, exports):
    assert_same_rows(
        rows_of(audits.account_scorecard(spark, exports)),
        [
            (1, "Acme", 3, 12.0, 1.5, 2 / 3, 1 / 2, 1 / 3, 4 / 14, True, 2),
            (2, None, 2, None, None, 1.0, None, 0.0, 0.0, False, 0),
            (3, None, 1, None, None, 1.0, None, 0.0, None, False, 0),
        ],
    )


def test_creative_digest_preserves_duplicate_rows_after_projection(spark, published):
    assert rows_of(insights.creative_digest(spark, "no exports", published)) == [
        *[(None, None, "NO", 0, 0, 0, 0, 0, 0, 0, 0, 0, "NO")] * 2,
        (None, "Acme", "NO", 0, 0, 30, 0, 0, 0, 0, 0, 0, "NO"),
        ("Spring", "Acme", "NO", 3, 2, 0, 2, 1, 3, 3, 1, 2, "YES"),
    ]


def test_broken_video_slots_report_first_failed_lookup(spark, exports):
    assert rows_of(videos.broken_video_slots(spark, exports)) == [
        (1, 10, 100, 2, 5, "24", "gone", "NOT_FOUND"),
        (1, 10, 100, 2, 6, "25", "sizeless", "NO_SIZE"),
        (1, 10, 100, 2, 7, "26", "silent", "NO_RESPONSE"),
        (1, 10, 100, 2, 8, "27", None, "NO_VIDEO_ID"),
        (1, 10, 100, 2, 9, "28", None, "NO_ASSET"),
        (1, 10, 100, 2, 10, None, None, "NO_REFERENCE"),
    ]


def test_backfill_begins_on_start_date_and_includes_paused_campaigns(spark, exports):
    assert rows_of(reports.backfill_campaign_data(spark, exports)) == [
        (1, date(2024, 3, 1), 1, 1, 2.0, None, None, 1, 0),
        (1, date(2024, 6, 1), 3, 4, 12.0, 1.5, 2, 1, 1),
        (2, date(2024, 6, 1), 2, 2, None, None, None, 0, 0),
        (3, date(2024, 6, 1), 1, 1, None, None, None, 0, 0),
    ]


def test_integrity_checks_count_and_store_failing_rows(spark, exports, published):
    assert rows_of(quality.export_integrity_checks(spark, exports, published)) == [
        ("ad_without_campaign", 6, 1, 1),
        ("asset_listed_twice", 3, 1, 1),
        ("audience_without_ad", 5, 1, 1),
        ("no_link", 7, 1, 1),
        ("no_rate", 7, 3, 2),
        ("renamed", 7, 2, 1),
        ("video_without_asset", 3, 1, 1),
    ]
    failures = rows_of(
        StoredTable(spark, f"{published}/quality/integrity_failures").read()
    )
    assert [
        (check, account_id, *json.loads(key).values())
        for check, account_id, key in failures
    ] == [
        ("ad_without_campaign", 1, 6, 130),
        ("asset_listed_twice", 1, "27~YOUTUBE_VIDEO", str(DAY)),
        ("audience_without_ad", 1, 999, 2, str(DAY)),
        ("no_link", 3, 30, str(DAY)),
        ("no_rate", 2, 20, str(DAY)),
        ("no_rate", 2, 21, str(DAY)),
        ("no_rate", 3, 30, str(DAY)),
        ("renamed", 1, 12, str(DAY)),
        ("renamed", 1, 12, str(day(1))),
        ("video_without_asset", 1, "28~YOUTUBE_VIDEO", str(DAY)),
    ]


def test_demo_reports_mask_names_and_preserve_other_columns(spark, published):
    masked_acme = "Acxxxxxe"
    masked_spring = "Spyyyyyyyyyyyg"
    masked_single_char = "AyyyyyyyyyyyA"
    expected_names = {
        "campaign_data": {
            masked_acme,
            masked_spring,
            masked_single_char,
            "xxxxx",
            "Open",
            None,
        },
        "campaigns_assets_count": {masked_acme, masked_spring, None},
        "account_conversion_action": {masked_acme, None},
        "audience_performance": {
            masked_acme,
            masked_spring,
            masked_single_char,
            "Faxxxxxs",
            None,
        },
    }
    reports.mask_demo_reports(spark, "no exports", published)
    for report, names in expected_names.items():
        masked_df = StoredTable(spark, f"{published}/demo/{report}").read()
        unmasked_df = StoredTable(spark, f"{published}/reports/{report}").read()
        name_columns = {"account_name", "campaign_name", "audience_name"}.intersection(
            masked_df.columns
        )
        assert {
            name for row in rows_of(masked_df, *name_columns) for name in row
        } == names
        assert masked_df.dtypes == unmasked_df.dtypes
        assert rows_of(masked_df.drop(*name_columns)) == rows_of(
            unmasked_df.drop(*name_columns)
        )


def test_register_views_exposes_only_current_table_versions_in_new_session(
    spark, exports, published
):
    session = spark.newSession()
    assert "insights" not in register_views(session, published)
    counts_df = session.sql(
        "SELECT campaign_id, landscape_video_count FROM campaigns_assets_count"
    )
    assert rows_of(counts_df) == [(10, 3), (12, 0), (20, 0), (21, 0)]

    insights.insights_daily_append(spark, exports, published)
    assert len(register_views(session, published)) == 6
    insight_row = session.sql(
        "SELECT * FROM insights WHERE source_table = 'campaigns_assets_count'"
    ).first()
    assert insight_row.insights.endswith(
        "The best is Acme (29%). The best covered campaign is Spring."
    )
