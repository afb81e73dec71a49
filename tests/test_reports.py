"""Tests for reports using a small dataset and hand-calculated expected results."""

import json
from datetime import date, datetime

import pytest

from adlantern.operators import audits, conversions, digests, extracts
from adlantern.operators.masking import mask_names
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog
from adlantern.plans.daily import STAGES
from tests.builders import (
    DAY,
    LIVE,
    MILLION,
    ad_row,
    answer,
    daily_row,
    day,
    make_export_df,
    make_df,
    default_fetch_time,
    asset_refs,
    video_response_body,
    write_exports,
)
from tests.compare import rows_of

ACME_FIELDS = {"account_name": "Acme", "campaign_name": "Summer"}
PRODUCT_FEED_FIELDS = {"shopping": {"disable_product_feed": False, "merchant_id": 5}}
ASSET_VIEW_PREFIX = "customers/1/adGroupAdAssetViews/100"


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Build a catalog where account 1 uses EUR, 2 has a zero exchange rate, 3 has no OCID, and 4 is inactive."""
    lookalike = {
        "criterion_type": "USER_LIST",
        "user_list_type": "LOOKALIKE",
        "criterion_status": "ENABLED",
    }
    base_event = {
        "account_id": 1,
        "campaign_id": 10,
        "change_operation": "UPDATE",
    } | LIVE
    audience = {
        "criterion_id": 70,
        "audience_name": "Fans",
        "clicks": 5,
        "cost": 2 * MILLION,
        "roas": 1.5,
    }
    exports_dir = write_exports(
        tmp_path_factory.mktemp("exports"),
        ad_accounts=[
            (1, "Acme", "EUR", True, "link1"),
            (2, "Bolt", "XXX", None, "link2"),
            (3, "Cask", "QQQ", False, None),
            (4, "Dune", "EUR", True, "link4"),
        ],
        rate_responses=[
            answer(json.dumps({"date": "2024-06-01", "usd": {"eur": 0.5, "xxx": 0}}))
        ],
        campaign_days=[
            daily_row(**ACME_FIELDS, **PRODUCT_FEED_FIELDS, cost=99 * MILLION),
            daily_row(
                **ACME_FIELDS,
                **PRODUCT_FEED_FIELDS,
                cost=10 * MILLION,
                budget_amount=40 * MILLION,
                campaign_bid={"troas": 2.0},
                bidding_strategy_system_status="LIMITED_BY_BUDGET",
                fetched_at=default_fetch_time(DAY, 3),
            ),
            daily_row(
                **ACME_FIELDS,
                **PRODUCT_FEED_FIELDS,
                date=day(1),
                budget_amount=50 * MILLION,
                campaign_bid={"mcv_troas": 0.0, "troas": 3.0},
                strategy_bid={"mcv_troas": 9.0, "tcpa": 4 * MILLION},
            ),
            daily_row(**ACME_FIELDS, date=date(2024, 4, 1), cost=MILLION),
            daily_row(**ACME_FIELDS, date=date(2024, 7, 1), cost=MILLION),
            daily_row(
                **ACME_FIELDS,
                campaign_id=11,
                campaign_status="PAUSED",
                campaign_bid={"tcpa": 2 * MILLION},
            ),
            daily_row(
                account_id=2,
                campaign_id=20,
                account_name="Bolt",
                cost=MILLION,
                budget_amount=MILLION,
            ),
            daily_row(account_id=3, campaign_id=30, account_name="Cask", cost=MILLION),
            daily_row(account_id=4, campaign_id=40),
            daily_row(
                account_id=4,
                campaign_id=40,
                campaign_status="PAUSED",
                fetched_at=default_fetch_time(DAY, 2),
            ),
        ],
        ad_group_ads=[
            ad_row(
                1, video_ad={"videos": asset_refs(1, 2), "logo_images": asset_refs(8)}
            ),
            ad_row(
                1, video_ad={"videos": asset_refs(1, 2), "logo_images": asset_refs(8)}
            ),
            ad_row(
                2,
                video_ad={"videos": asset_refs(1, 2)},
                channel_controls={"channel_config": "SELECTED_CHANNELS"},
            ),
            ad_row(3, ag_id=101, video_ad={"videos": asset_refs(2, 1)}),
            ad_row(
                4,
                multi_asset_ad={
                    "landscape_images": asset_refs(5, 5),
                    "headlines": [None, {"text": "Hi"}],
                },
            ),
            ad_row(
                5, ad_status="PAUSED", multi_asset_ad={"square_images": asset_refs(6)}
            ),
            ad_row(6, ag_id=120, campaign_id=12),
        ],
        ad_assets=[
            (1, 1, "YOUTUBE_VIDEO", "wide"),
            (3, 1, "YOUTUBE_VIDEO", "twice"),
            (3, 2, "YOUTUBE_VIDEO", "twice"),
        ],
        video_responses=[answer(video_response_body(500, 281), video_id="wide")],
        ad_group_criteria=[
            {"criterion_id": 70, "ag_id": 200, "campaign_id": 20, "account_id": 2}
            | lookalike,
        ],
        audience_days=[
            daily_row(ag_id=100, **audience),
            daily_row(ag_id=101, **audience),
            daily_row(ag_id=101, **audience | {"criterion_id": 71, "clicks": 1}),
            daily_row(ag_id=102, **audience | {"clicks": 1000}),
            daily_row(ag_id=120, campaign_id=12, **audience),
        ],
        asset_days=[
            daily_row(
                asset_id=5,
                resource_name=f"{ASSET_VIEW_PREFIX}~1~5~MARKETING_IMAGE",
                ctr=0.25,
                cost=MILLION,
            ),
            daily_row(
                asset_id=5,
                resource_name=f"{ASSET_VIEW_PREFIX}~2~5~MARKETING_IMAGE",
                ctr=0.5,
                cost=MILLION,
            ),
            daily_row(
                asset_id=3,
                resource_name=f"{ASSET_VIEW_PREFIX}~1~3~YOUTUBE_VIDEO",
                clicks=5,
                cost=MILLION,
            ),
            daily_row(
                asset_id=2,
                resource_name=f"{ASSET_VIEW_PREFIX}~1~2~YOUTUBE_VIDEO",
                image_url="x",
                cost=MILLION,
            ),
            daily_row(asset_id=7, campaign_id=11, resource_name="abc", cost=MILLION),
            daily_row(asset_id=9, resource_name="refunded", cost=MILLION),
            daily_row(
                asset_id=9,
                resource_name="refunded",
                cost=0,
                fetched_at=default_fetch_time(DAY, 2),
            ),
        ],
        change_events=[
            base_event | {"change_id": 1, "changed_at": datetime(2024, 6, 10)},
            base_event | {"change_id": 1, "changed_at": datetime(2024, 6, 10)},
            base_event
            | {"change_id": 2, "changed_at": datetime(2024, 6, 10, 23, 59, 59)},
        ],
        conversion_actions=[(7, 2, "Sale", "ENABLED", "DATA_DRIVEN")],
        conversion_days=[
            daily_row(
                conversion_action=path,
                conversion_action_name=name,
                conversion_action_category=category,
                date=event_date,
            )
            for path, name, category, event_date in [
                ("actions/7/", "Sale", "SIGNUP", DAY),
                ("actions/8", "sale", "PURCHASE", DAY),
                ("actions/6", "Old", "CONTACT", day(-1)),
                ("actions/9", "Any", "DEFAULT", day(1)),
            ]
        ],
    )
    report_catalog = Catalog(spark, exports_dir)
    for stage in STAGES:
        report_catalog.share(*stage)
    return report_catalog


def test_restatement_can_deactivate_account(catalog):
    assert rows_of(catalog.accounts) == [(1,), (2,), (3,)]


def test_campaign_data_converts_only_cost_and_budget_and_uses_latest_targets(catalog):
    report_df = catalog.campaign_data.filter("campaign_id = 10")
    assert rows_of(report_df, "date", "cost", "budget_amount", "troas", "tcpa") == [
        (DAY, 20.0, 80.0, 3.0, 4.0),
        (day(1), None, 100.0, 3.0, 4.0),
    ]


def test_missing_exchange_rate_or_ocid_keeps_row_with_nulls(catalog):
    report_df = catalog.campaign_data.filter("account_id > 1")
    assert rows_of(report_df, "account_id", "cost", "ocid") == [
        (2, None, "link2"),
        (3, None, None),
    ]


def test_campaign_flags_and_change_counts(catalog):
    columns = (
        "change_count_by_date",
        "selected_channels",
        "has_lookalike_audience",
        "is_limited_by_budget",
    )
    assert rows_of(
        catalog.campaign_data.filter("account_id = 1"), "campaign_id", "date", *columns
    ) == [
        (10, DAY, 2, "Customised Coverage", "YES", "YES"),
        (10, day(1), None, "Customised Coverage", "YES", "NO"),
        (11, DAY, None, None, "NO", "NO"),
    ]


def test_base_counts_deduplicate_video_lists_and_enriched_counts_include_every_slot(
    catalog,
):
    video_rows = rows_of(catalog.video_aspect_ratio, "asset_id", "video_id")
    assert video_rows == [("1", "wide")] * 2 + [("2", None)] * 2
    count_columns = ("landscape_video_count", "portrait_video_count")
    assert rows_of(catalog.campaigns_assets_count, *count_columns) == [(0, 4)]
    assert rows_of(catalog.enriched_counts, *count_columns) == [(3, 0)]


def test_image_plus_video_flag_ignores_landscape_images_and_video_ad_logos(catalog):
    count_columns = (
        "dmaa_mkt_imgs_count",
        "dmaa_logo_imgs_count",
        "aga_headlines_count",
    )
    assert rows_of(
        catalog.campaigns_assets_count,
        *count_columns,
        "has_image_plus_video",
        "has_product_feed",
    ) == [(2, 0, 2, "NO", "YES")]


def test_latest_conversion_action_from_another_account_enables_attribution(catalog):
    assert rows_of(catalog.account_conversion_action) == [
        (None, "Acme", "link1", "2", "PURCHASE, SIGNUP", "ENABLED", "DISABLED"),
        (2, "Bolt", "link2", "0", "--", "DISABLED", "ENABLED"),
    ]


def test_conversion_action_report_can_fill_missing_account_ids(catalog):
    input_dfs = (
        catalog.actions,
        catalog.dda_actions,
        catalog.settings,
        catalog.links,
        catalog.customers,
    )
    report_df = conversions.account_conversion_action(*input_dfs, fill_account_id=True)
    assert rows_of(report_df, "account_id") == [(1,), (2,)]


def test_audience_performance_deduplicates_rows_and_excludes_ad_groups_without_ads(
    catalog,
):
    assert rows_of(
        catalog.audience_performance, "campaign_id", "ocid", "clicks", "cost", "roas"
    ) == [
        (None, "link1", 5, 2.0, 1.5),
        (10, "link1", 6, 4.0, 3.0),
    ]


def test_asset_metrics_aggregate_across_ads_and_fan_out_on_duplicate_asset_ids(catalog):
    columns = ("asset_id", "asset_type_inferred", "image_url", "clicks", "ctr", "cost")
    assert rows_of(catalog.assets_performance, *columns) == [
        (2, "YOUTUBE_VIDEO", None, None, None, 1.0),
        (
            3,
            "YOUTUBE_VIDEO",
            "http://thumbs.example/vi/twice/hqdefault.jpg",
            10,
            None,
            2.0,
        ),
        (5, "HORIZONTAL IMAGE", None, None, 0.75, 2.0),
        (7, "", None, None, None, 1.0),
    ]


def test_budget_digest_groups_campaigns_by_name(catalog):
    digest_df = digests.budget_digest(catalog.campaign_data).filter(
        "account_name = 'Acme'"
    )
    assert rows_of(digest_df, "date", "cost", "cpa") == [
        (DAY, 20.0, 3.0),
        (day(1), None, 4.0),
    ]


def test_budget_floor_audit_evaluates_latest_day(catalog):
    audit_df = audits.audit_budget_floor(catalog.campaign_data)
    assert rows_of(audit_df, "campaign_id", "passed", "days_below") == [
        (10, True, 1),
        (11, None, 0),
        (20, None, 0),
        (30, None, 0),
    ]


def test_bid_changes_are_flagged_only_above_threshold_during_learning_period():
    tcpa_rows = [
        daily_row(
            date=day(index), campaign_bid={"tcpa": target * MILLION}, conversions=20.0
        )
        for index, target in enumerate([100, 115, 140, 200])
    ]
    troas_rows = [
        daily_row(campaign_id=11, date=day(3 * index), campaign_bid={"troas": target})
        for index, target in enumerate([None, 2.0, 1.7, 0.0])
    ]
    flagged_df = audits.audit_bid_changes(
        extracts.flatten_campaign_days(
            make_export_df("campaign_days", tcpa_rows + troas_rows)
        )
    )
    assert rows_of(
        flagged_df,
        "date",
        "target_kind",
        "previous_target",
        "new_target",
        "prior_conversions",
    ) == [
        (day(2), "tcpa", 115.0, 140.0, 40.0),
        (day(9), "troas", 1.7, 0.0, 0.0),
    ]


def test_rank_accounts_ignores_null_checks_and_breaks_ties_by_lowest_id():
    checks_df = make_df(
        "account_id bigint, first boolean, second boolean",
        [
            (1, True, None),
            (2, True, True),
            (3, True, False),
            (4, False, True),
            (5, False, False),
        ],
    )
    names_df = make_df("account_id bigint, account_name string", [(1, "Acme")])
    ranked_df = audits.rank_accounts(checks_df, ["first", "second"], names_df)
    assert rows_of(
        ranked_df, "standing", "place", "account_id", "account_name", "score"
    ) == [
        ("best", 1, 1, "Acme", 1.0),
        ("worst", 1, 5, None, 0.0),
        ("worst", 2, 3, None, 0.5),
        ("worst", 3, 4, None, 0.5),
    ]


def test_extract_keeps_latest_ten_thousand_change_events_per_account():
    def make_change_events(first_id, count, **fields):
        defaults = {
            "account_id": 1,
            "campaign_id": 10,
            "change_operation": "UPDATE",
        } | LIVE
        return [
            defaults | {"change_id": first_id + index} | fields
            for index in range(count)
        ]

    window_start = datetime(2024, 6, 3)
    window_end = datetime(2024, 7, 1)
    events = [
        *make_change_events(0, 9_998, changed_at=window_end),
        *make_change_events(20_000, 5, changed_at=window_start, campaign_id=None),
        *make_change_events(21_000, 5, changed_at=window_start, campaign_id=12),
        *make_change_events(22_000, 1, changed_at=window_start, campaign_id=11),
        *make_change_events(23_000, 1, changed_at=window_start, account_id=2),
        *make_change_events(
            24_000, 1, changed_at=window_end.replace(microsecond=1), account_id=2
        ),
    ]
    accounts_df = make_df("account_id bigint", [(1,), (2,)])
    result_df = extracts.extract_change_events(
        make_export_df("change_events", events), accounts_df, date(2024, 7, 1)
    )
    assert rows_of(result_df.groupBy("account_id", "campaign_id").count()) == [
        (1, 10, 9_998),
        (1, 11, 1),
        (1, 12, 1),
        (2, 10, 1),
    ]


def test_masking_counts_code_points_and_skips_rows_with_null_account_name():
    names_df = make_df(
        "id int, account_name string, campaign_name string",
        [(1, "Acme", "🚀星雲🌿"), (2, "A", ""), (3, None, "Open"), (4, " pad ", None)],
    )
    assert rows_of(mask_names(names_df)) == [
        (1, "Acxxxxxe", "🚀星yyyyyyyyyyy🌿"),
        (2, "AxxxxxA", "yyyyyyyyyyy"),
        (3, None, "Open"),
        (4, " pxxxxx ", None),
    ]


def test_period_defaults_to_ninety_complete_days_and_rejects_start_after_end():
    assert (DEFAULT_PERIOD.start, DEFAULT_PERIOD.end) == (
        date(2024, 4, 2),
        date(2024, 6, 30),
    )
    with pytest.raises(ValueError, match="after end date"):
        Period.for_run(date(2024, 7, 1), start=date(2024, 7, 1))
