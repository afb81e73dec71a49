"""Test the boundary conditions of each analysis on small inputs with hand-calculated results."""

from datetime import date, datetime, time, timedelta

import pytest

from adlantern.models.response import spend_response_curves
from adlantern.operators import (
    asset_health,
    budgets,
    conversions,
    edits,
    hierarchy,
    quality,
    spend,
)
from adlantern.operators.extracts import flatten_campaign_days
from tests.builders import (
    DAY,
    MILLION,
    ad_row,
    daily_row,
    day,
    make_export_df,
    make_df,
    default_fetch_time,
    asset_refs,
)
from tests.compare import assert_same_rows, rows_of

BUDGET_LIMITED_FIELDS = {"bidding_strategy_system_status": "LIMITED_BY_BUDGET"}
RATES_SCHEMA = "target_currency string, rate double, fetched_at timestamp_ntz"


def make_daily_row_at_offset(offset, cost_units=None, **fields):
    """Build a daily row dated `offset` days from `DAY`, converting cost from currency units to micros."""
    return daily_row(
        date=day(offset),
        cost=None if cost_units is None else cost_units * MILLION,
        **fields,
    )


def campaign_days(*rows):
    return flatten_campaign_days(make_export_df("campaign_days", rows))


def make_update_events(*timestamps):
    defaults = {"account_id": 1, "campaign_id": 10, "change_operation": "UPDATE"}
    events = [
        defaults | {"change_id": i, "changed_at": ts} for i, ts in enumerate(timestamps)
    ]
    return make_export_df("change_events", events)


def noon_at_offset(offset):
    return datetime.combine(day(offset), time(12))


def test_missing_days_do_not_extend_rolling_window():
    daily_df = campaign_days(
        make_daily_row_at_offset(-28, 1),
        make_daily_row_at_offset(-27, 2),
        make_daily_row_at_offset(-7, 4),
        make_daily_row_at_offset(-6, 8, conversions=4.0),
        make_daily_row_at_offset(0),
    )
    latest_df = spend.rolling_campaign_kpis(daily_df).filter(f"date = '{DAY}'")
    assert rows_of(
        latest_df, "days_7", "days_28", "cost_7", "cost_28", "cpa_7", "roas_7"
    ) == [(2, 4, 8.0, 14.0, 2.0, 0.0)]


def test_flags_spend_beyond_five_median_absolute_deviations():
    def make_campaign_rows(campaign_id, last_cost):
        costs = [7, 8, 9, 10, 11, 12, 500, last_cost]
        return [
            make_daily_row_at_offset(offset, cost, campaign_id=campaign_id)
            for offset, cost in enumerate(costs)
        ]

    anomalies_df = spend.spend_anomalies(
        campaign_days(
            *make_campaign_rows(1, 20),
            *make_campaign_rows(2, 21),
            *make_campaign_rows(3, -1),
        )
    )
    assert rows_of(anomalies_df, "campaign_id", "median_cost", "mad", "direction") == [
        (2, 10e6, 2e6, "SPIKE"),
        (3, 10e6, 2e6, "DROP"),
    ]


def test_campaigns_are_core_until_cumulative_share_reaches_threshold():
    daily_df = campaign_days(
        *(
            make_daily_row_at_offset(0, cost, campaign_id=i)
            for i, cost in enumerate([10, 50, 30, 10, 0])
        )
    )
    accounts_df = make_export_df("ad_accounts", [(1, "Acme", "EUR")])
    ranked_df = spend.spend_concentration(
        daily_df, accounts_df, make_df(RATES_SCHEMA, [("EUR", 0.5)])
    )
    assert rows_of(
        ranked_df, "place", "campaign_id", "cost_usd", "cumulative_share", "core"
    ) == [
        (1, 1, 100.0, 0.5, True),
        (2, 2, 60.0, 0.8, True),
        (3, 0, 20.0, 0.9, False),
        (4, 3, 20.0, 1.0, False),
    ]


def test_uses_latest_positive_rate_as_of_end_of_day():
    rate_history_df = make_df(
        RATES_SCHEMA,
        [
            ("EUR", 0.5, noon_at_offset(1)),
            ("EUR", 0.0, noon_at_offset(2)),
            ("EUR", 0.25, noon_at_offset(3)),
        ],
    )
    daily_df = campaign_days(*(make_daily_row_at_offset(n, 1) for n in range(4)))
    accounts_df = make_export_df("ad_accounts", [(1, "A", "EUR")])
    monthly_df = spend.spend_at_historical_rates(
        daily_df, accounts_df, rate_history_df, make_df(RATES_SCHEMA, [("EUR", 0.25)])
    )
    assert rows_of(monthly_df) == [(1, date(2024, 6, 1), "EUR", 4.0, 8.0, 1, 16.0)]


def test_summing_micros_beyond_bigint_range_does_not_overflow():
    daily_df = campaign_days(
        *(
            make_daily_row_at_offset(n, 4 * 10**12, budget_amount=8 * 10**18)
            for n in range(3)
        )
    )
    assert rows_of(budgets.budget_pacing(daily_df), "cost", "utilisation") == [
        (12e12, 0.5)
    ]


def test_budget_limited_streak_ends_on_missing_or_unconstrained_day():
    daily_df = campaign_days(
        *(
            make_daily_row_at_offset(offset, 1, **BUDGET_LIMITED_FIELDS)
            for offset in (0, 1, 3, 5, 6)
        ),
        make_daily_row_at_offset(4, 1),
    )
    assert rows_of(
        budgets.budget_limited_streaks(daily_df),
        "start_date",
        "days",
        "cost",
        "ongoing",
    ) == [
        (day(0), 2, 2.0, False),
        (day(3), 1, 1.0, False),
        (day(5), 2, 2.0, True),
    ]


def test_reverting_settings_creates_new_version():
    daily_df = campaign_days(
        make_daily_row_at_offset(0),
        make_daily_row_at_offset(3),
        make_daily_row_at_offset(4, budget_amount=5),
        make_daily_row_at_offset(9),
    )
    history_df = edits.campaign_settings_history(daily_df)
    assert rows_of(
        history_df, "version_number", "valid_from", "valid_to", "days_seen"
    ) == [
        (1, day(0), day(4), 2),
        (2, day(4), day(9), 1),
        (3, day(9), None, 1),
    ]


def test_edit_day_is_excluded_from_before_and_after_windows():
    daily_df = campaign_days(
        make_daily_row_at_offset(-8, 1),
        make_daily_row_at_offset(-7, 2, conversions=4.0),
        make_daily_row_at_offset(0, 4),
        make_daily_row_at_offset(7, 8),
        make_daily_row_at_offset(8, 16),
    )
    impact_df = edits.edit_impact(
        daily_df, make_update_events(noon_at_offset(0), noon_at_offset(0))
    )
    assert rows_of(impact_df) == [(1, 10, DAY, 2, 1, 1, 2.0, 8.0, 0.5, None)]


def test_learning_period_ends_on_day_of_fiftieth_conversion():
    daily_df = campaign_days(
        make_daily_row_at_offset(0, 1, conversions=49.5),
        make_daily_row_at_offset(4, 2, conversions=0.5),
        make_daily_row_at_offset(5, 4, conversions=-9.0),
    )
    progress_df = edits.learning_period_progress(
        daily_df,
        make_update_events(
            noon_at_offset(-1), noon_at_offset(2), noon_at_offset(4), noon_at_offset(5)
        ),
    )
    assert rows_of(progress_df) == [(1, 10, day(0), day(4), 5, 50.0, 3.0, 2)]


def test_gap_of_exactly_thirty_minutes_starts_new_session():
    first_ts = datetime(2024, 6, 10, 23, 45)
    second_ts = first_ts + timedelta(minutes=30, microseconds=-1)
    third_ts = second_ts + timedelta(minutes=30)
    sessions_df = edits.edit_sessions(
        make_update_events(first_ts, second_ts, third_ts, third_ts)
    )
    assert rows_of(sessions_df, "session_start", "session_end", "edits") == [
        (first_ts, second_ts, 2),
        (third_ts, third_ts, 2),
    ]


def test_reports_trailing_gap_only_for_enabled_campaigns():
    daily_df = campaign_days(
        make_daily_row_at_offset(0),
        make_daily_row_at_offset(3),
        make_daily_row_at_offset(9),
        make_daily_row_at_offset(3, campaign_id=11, campaign_status="PAUSED"),
    )
    assert rows_of(quality.missing_export_days(daily_df, end=day(4))) == [
        (1, 10, day(1), day(2), 2, "HOLE"),
        (1, 10, day(4), day(4), 1, "TAIL"),
    ]


def test_key_counts_as_settled_once_final_version_arrives():
    versions = [
        make_daily_row_at_offset(
            0, conversions=value, fetched_at=default_fetch_time(DAY, lag)
        )
        for lag, value in [(2, 6.0), (4, 4.0)]
    ]
    lags_df = quality.restatement_lag(
        make_export_df("campaign_days", versions * 2), end=day(4), max_lag=4
    )
    assert rows_of(
        lags_df, "lag_days", "arrived_keys", "settled_keys", "completeness"
    ) == [
        (1, 0, 0, 0.0),
        (2, 1, 0, 1.5),
        (3, 1, 0, 1.5),
        (4, 1, 1, 1.0),
    ]


def test_fatigue_requires_non_overlapping_windows_and_ctr_drop_above_threshold():
    def make_asset_rows(asset_id, last_offset, recent_clicks):
        daily_clicks = [(0, 100), (last_offset, recent_clicks)]
        return [
            make_daily_row_at_offset(
                offset, asset_id=asset_id, impressions=1000, clicks=clicks
            )
            for offset, clicks in daily_clicks
        ]

    daily_df = make_export_df(
        "asset_days",
        [
            *make_asset_rows(1, 27, 69),
            *make_asset_rows(2, 27, 70),
            *make_asset_rows(3, 26, 1),
        ],
    )
    assert rows_of(asset_health.asset_fatigue(daily_df), "asset_id", "fatigued") == [
        (1, True),
        (2, False),
    ]


def test_asset_is_unused_unless_referenced_by_enabled_ad_in_same_account():
    ads = [
        ad_row(1, video_ad={"logo_images": asset_refs(1)}),
        ad_row(2, ad_status=None, video_ad={"videos": asset_refs(1, 2)}),
    ]
    assets = [(1, 1, "IMAGE"), (1, 2, "IMAGE"), (2, 1, "YOUTUBE_VIDEO"), (3, 1, "TEXT")]
    daily_rows = [
        make_daily_row_at_offset(0, asset_id=2, impressions=1),
        make_daily_row_at_offset(1, asset_id=2, impressions=0),
    ]
    unused_df = asset_health.unused_assets(
        make_export_df("ad_group_ads", ads),
        make_export_df("ad_assets", assets),
        make_export_df("asset_days", daily_rows),
    )
    assert rows_of(unused_df) == [
        (1, 2, "YOUTUBE_VIDEO", "ONLY_INACTIVE_ADS", DAY),
        (2, 1, "IMAGE", "IN_NO_AD", None),
    ]


def test_action_is_inactive_after_more_than_two_weeks_without_conversions():
    actions_df = make_export_df(
        "conversion_actions",
        [(action_id, 1, None, "ENABLED") for action_id in (1, 2, 3)],
    )
    daily_rows = [
        make_daily_row_at_offset(
            offset, conversion_action=resource_name, all_conversions=value
        )
        for offset, resource_name, value in [
            (-14, "a/1/", 1.0),
            (-15, "a/2", 1.5),
            (-1, "a/2", 0.0),
        ]
    ]
    inactive_df = conversions.find_inactive_conversion_actions(
        actions_df, make_export_df("conversion_days", daily_rows), DAY
    )
    assert rows_of(
        inactive_df, "conversion_action_id", "silent_days", "past_conversions"
    ) == [(2, 15, 1.5), (3, None, 0.0)]


def test_manager_rollup_counts_each_account_once_in_cyclic_hierarchy():
    accounts = [
        {
            "account_id": account_id,
            "currency_code": currency,
            "manager_id": manager_id,
            "is_manager": account_id > 1,
        }
        for account_id, currency, manager_id in [
            (1, "EUR", 2),
            (2, "XXX", 3),
            (3, "EUR", 2),
        ]
    ]
    daily_df = campaign_days(
        make_daily_row_at_offset(0, 3, **BUDGET_LIMITED_FIELDS),
        make_daily_row_at_offset(1, 2),
        make_daily_row_at_offset(0, 7, account_id=2, campaign_id=20, conversions=1.0),
    )
    rollup_df = hierarchy.manager_spend_rollup(
        make_export_df("ad_accounts", accounts),
        daily_df,
        make_df(RATES_SCHEMA, [("EUR", 0.5)]),
    )
    assert rows_of(rollup_df.drop("account_name")) == [
        (2, 3, 2, 1, 10.0, 1.0, 1),
        (3, 3, 2, 1, 10.0, 1.0, 1),
    ]


@pytest.mark.parametrize(("days", "curves"), [(13, []), (14, [(0.5, 1.0)])])
def test_response_curve_recovers_elasticity_given_two_weeks_of_data(days, curves):
    rows = [
        make_daily_row_at_offset(cost, cost, conversions=3 * cost**0.5 - 1)
        for cost in range(1, days + 1)
    ]
    assert_same_rows(
        rows_of(spend_response_curves(campaign_days(*rows)), "elasticity", "r_squared"),
        curves,
    )
