"""Tests for spend, asset and audience analyses using small inputs and hand-calculated expected results."""

import json
from datetime import date, datetime

import pytest

from adlantern.period import Period
from adlantern.plans import audits, creatives, extracts, quality, spend, steps
from tests.builders import (
    DAY,
    LIVE,
    MILLION,
    answer,
    daily_row,
    day,
    lookalike,
    video_response_body,
    write_exports,
)
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job on the given rows. Accounts 1 (EUR at 0.5) and 2 (no exchange rate) are active by default."""

    def run_job(job, **tables):
        default_tables = {
            "ad_accounts": [(1, "Acme", "EUR"), (2, "Other", "XXX")],
            "rate_responses": [answer(json.dumps({"usd": {"eur": 0.5}}))],
            "campaign_days": [daily_row(), daily_row(account_id=2, campaign_id=20)],
        }
        return rows_of(job(spark, write_exports(tmp_path, **default_tables | tables)))

    return run_job


def make_cost_row(amount, **fields):
    return daily_row(cost=amount * MILLION, **fields)


def make_asset_daily_row(asset_id, field_type="LOGO", ad=1, **fields):
    return make_cost_row(
        1, asset_id=asset_id, resource_name=f"{ad}~{asset_id}~{field_type}", **fields
    )


def test_cube_distinguishes_null_dimensions_from_subtotals(result_of):
    campaign_days = [
        make_cost_row(1, conversions=4.0, bidding_strategy="A"),
        make_cost_row(
            2,
            date=day(1),
            conversions=0.0,
            bidding_strategy_system_status="LIMITED_BY_BUDGET",
        ),
        daily_row(campaign_id=11, conversions=9.0),
    ]
    cube = result_of(spend.practice_performance_cube, campaign_days=campaign_days)
    assert len(cube) == 12 * 2 + 4
    assert [row for row in cube if row[0] in (0, 7, 15)] == [
        (0, None, None, "NO", "YES", 1, 1, 4.0, 0.0, None),
        (0, "A", None, "NO", "NO", 1, 1, 2.0, 4.0, 0.5),
        (7, None, None, None, None, 1, 1, 4.0, 0.0, None),
        (7, "A", None, None, None, 1, 1, 2.0, 4.0, 0.5),
        (15, None, None, None, None, 1, 2, 6.0, 4.0, 1.5),
    ]


def test_period_comparison_uses_inclusive_date_bounds(result_of):
    campaign_days = [
        make_cost_row(32, date=date(2024, 5, 5)),
        make_cost_row(1, date=date(2024, 5, 6), conversions=2.0),
        make_cost_row(3, date=date(2024, 6, 2), campaign_id=11),
        make_cost_row(2, date=date(2024, 6, 3), conversions=1.0),
        make_cost_row(8, date=date(2024, 6, 30), campaign_id=12),
        make_cost_row(64, date=date(2024, 7, 1)),
        make_cost_row(5, date=date(2024, 6, 2), account_id=2, campaign_id=20),
    ]
    assert result_of(spend.account_period_comparison, campaign_days=campaign_days) == [
        (1, 20.0, 8.0, 1.0, 2.0, 2.5, 0.5, 1, 1),
        (2, None, None, 0.0, 0.0, 0.0, None, 0, 1),
    ]


def test_value_equal_to_latest_target_is_on_target(result_of):
    bid_targets = {"tcpa": 5 * MILLION, "troas": 2.0}
    campaign_days = [
        make_cost_row(4, conversions=2.0, campaign_bid={"tcpa": MILLION}),
        make_cost_row(6, date=day(1), conversions_value=19.0, strategy_bid=bid_targets),
        make_cost_row(
            3, campaign_id=11, conversions_value=6.0, campaign_bid=bid_targets
        ),
        make_cost_row(1, campaign_id=12, campaign_bid=bid_targets),
        make_cost_row(1, campaign_id=12, date=day(1)),
    ]
    assert result_of(spend.target_attainment, campaign_days=campaign_days) == [
        (1, 10, "tcpa", 5.0, 10.0, 5.0, True),
        (1, 10, "troas", 2.0, 10.0, 1.9, False),
        (1, 11, "tcpa", 5.0, 3.0, None, None),
        (1, 11, "troas", 2.0, 3.0, 2.0, True),
    ]


def test_editor_with_exactly_half_percent_of_changes_is_heavy_hitter(result_of):
    editors = [(1, "WEB")] * 992 + [(1, None)] * 5 + [(2, "WEB")] * 3
    events = [
        dict(change_id=i, account_id=account, client_type=client)
        for i, (account, client) in enumerate(editors)
    ]
    assert result_of(
        spend.approx_heavy_editors, change_events=events + events[-3:] * 4
    ) == [
        (1, None, 5, 1000),
        (1, "WEB", 992, 1000),
    ]


def test_daily_change_counts_include_events_beyond_extract_limit(
    spark, tmp_path, result_of
):
    base_event = {
        "account_id": 1,
        "changed_at": datetime(2024, 6, 10),
        "change_operation": "UPDATE",
    } | LIVE
    events = [base_event | {"change_id": i} for i in range(10_001)]
    assert result_of(steps.daily_change_counts, change_events=events) == [
        (1, None, DAY, 10_001)
    ]
    assert extracts.extract_change_events(spark, str(tmp_path)).count() == 10_000


def test_stale_asset_requires_ctr_below_half_of_peers_and_minimum_impressions(
    result_of,
):
    cases = {
        "A": (1000, 9, 1000),
        "B": (1000, 10, 1000),
        "C": (999, 1, 1000),
        "D": (1000, 1, 999),
    }
    rows = [
        make_asset_daily_row(3, "ALONE", impressions=5000, clicks=0),
        make_asset_daily_row(1, "A", ad=2, impressions=500),
    ]
    for field_type, (impressions, clicks, peer_impressions) in cases.items():
        rows.append(
            make_asset_daily_row(1, field_type, impressions=impressions, clicks=clicks)
        )
        rows.append(
            make_asset_daily_row(2, field_type, impressions=peer_impressions, clicks=20)
        )
    assert result_of(creatives.assets_to_refresh, asset_days=rows) == [
        (1, 10, "A", 1, 1000, 9, 1.0, 0.009, 0.02)
    ]


def test_top_assets_rank_by_rounded_conversions_then_clicks_then_id(result_of):
    rows = [
        make_asset_daily_row(1, conversions=0.1, image_url="b"),
        make_asset_daily_row(
            1, ad=2, campaign_id=11, conversions=0.2, clicks=1, image_url="a"
        ),
        *(
            make_asset_daily_row(asset_id, conversions=0.3, clicks=2)
            for asset_id in (3, 2)
        ),
        make_asset_daily_row(4, clicks=99),
        make_asset_daily_row(4, "HEADLINE"),
    ]
    assert_same_rows(
        result_of(creatives.top_assets_per_account, asset_days=rows),
        [
            (1, "HEADLINE", 1, 4, 0.0, 0, 1.0, 1, None),
            (1, "LOGO", 1, 2, 0.3, 2, 1.0, 1, None),
            (1, "LOGO", 2, 3, 0.3, 2, 1.0, 1, None),
            (1, "LOGO", 3, 1, 0.3, 1, 2.0, 2, "a"),
        ],
    )


def test_creative_formats_use_aspect_ratio_without_double_counting(result_of):
    video_assets = [
        (1, 1, "wide"),
        (1, 2, "wide"),
        (2, 1, "gone"),
        (3, 1, "square"),
        (4, 1, "tall"),
    ]
    bodies = {
        "wide": video_response_body(16, 9),
        "square": video_response_body(201, 200),
        "tall": video_response_body(199, 200),
    }
    bodies["gone"] = '{"items": []}'
    assert result_of(
        creatives.creative_format_performance,
        ad_assets=[
            (asset_id, account, "YOUTUBE_VIDEO", video)
            for asset_id, account, video in video_assets
        ],
        video_responses=[
            answer(body, video_id=video) for video, body in bodies.items()
        ],
        asset_days=[
            make_asset_daily_row(1, "YOUTUBE_VIDEO", impressions=8, clicks=2),
            make_asset_daily_row(1, "VIDEO", date=day(6), conversions=8.0),
            make_asset_daily_row(1, date=day(7)),
            *(make_asset_daily_row(asset_id, "VIDEO") for asset_id in (2, 3, 4, 5)),
            make_asset_daily_row(6, account_id=2),
        ],
    ) == [
        (DAY, "HORIZONTAL VIDEO", 1, 1, 8, 2, 8.0, 4.0, 0.25, 0.5),
        (DAY, "SQUARE VIDEO", 1, 1, 0, 0, 0.0, 2.0, None, None),
        (DAY, "UNKNOWN VIDEO", 1, 2, 0, 0, 0.0, 4.0, None, None),
        (DAY, "VERTICAL VIDEO", 1, 1, 0, 0, 0.0, 2.0, None, None),
        (day(7), "LOGO", 1, 1, 0, 0, 0.0, 2.0, None, None),
    ]


def test_reconciliation_flags_one_micro_difference_and_reports_missing_side_as_null(
    result_of,
):
    campaign_costs = {0: 5, 1: 5, 2: None, 3: 5, 5: None}
    audience_costs = [(0, 2), (0, 3), (1, 4), (1, None), (2, 1), (4, 7)]
    assert result_of(
        quality.cost_reconciliation,
        campaign_days=[
            daily_row(date=day(offset), cost=cost)
            for offset, cost in campaign_costs.items()
        ],
        audience_days=[
            daily_row(ag_id=ad_group_id, criterion_id=1, date=day(offset), cost=cost)
            for ad_group_id, (offset, cost) in enumerate(audience_costs)
        ],
    ) == [
        (1, 10, day(1), 5, 4, 1, 2, "UNATTRIBUTED"),
        (1, 10, day(2), 0, 1, -1, 1, "OVERCOUNTED"),
        (1, 10, day(3), 5, None, 5, 0, "NO_AUDIENCE_ROWS"),
        (1, 10, day(4), None, 7, -7, 1, "NO_CAMPAIGN_ROW"),
    ]


def test_adoption_history_uses_data_fetched_as_of_each_monday(result_of):
    def run_adoption_history(spark, exports_dir):
        return audits.practice_adoption_history(
            spark, exports_dir, period=Period.for_run(day(21), day(-7))
        )

    # The budget is 100 USD, is restated to 80 a minute after the second Monday ends, and then the rate halves.
    budgets = {datetime(2024, 6, 10, 23, 59): 50, datetime(2024, 6, 18, 0, 1): 40}
    rates = {datetime(2024, 1, 1): 0.5, datetime(2024, 7, 1, 12): 0.25}
    campaign_days = [
        daily_row(date=day(-1), budget_amount=budget * MILLION, fetched_at=ts)
        for ts, budget in budgets.items()
    ]
    campaign_days += [
        daily_row(campaign_id=11, date=day(n), campaign_bid={"troas": float(n)})
        for n in (6, 13)
    ]
    assert result_of(
        run_adoption_history,
        campaign_days=campaign_days,
        rate_responses=[
            answer(json.dumps({"usd": {"eur": rate}}), fetched_at=ts)
            for ts, rate in rates.items()
        ],
        ad_group_criteria=[lookalike(1)],
        audience_days=[daily_row(ag_id=100, criterion_id=1, date=day(1))],
    ) == [
        (day(0), 1, 1, 1, 1, 0, 0, 0, 0),
        (day(7), 1, 2, 2, 1, 1, 1, 1, 0),
        (day(14), 1, 2, 1, 0, 1, 0, 0, 1),
        (day(21), 1, 2, 1, 1, 1, 1, 1, 0),
    ]
