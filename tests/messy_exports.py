"""Generate random synthetic exports with dirty data, constrained only by the declared keys.

IDs are sampled from small ranges to force collisions. Campaigns move between accounts, restatements
change the channel, the manager hierarchy has cycles, and every lookup has missing or duplicate rows.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import MILLION, default_fetch_time, video_response_body

NAMES = [
    "Acme",
    "acme",
    " Acme ",
    "",
    "A",
    'Say "hi", \\ ok',
    "two\nlines",
    "星雲🚀",
    "Café",
    "#1",
    None,
]
FIELD_TYPES = [
    "MARKETING_IMAGE",
    "SQUARE_MARKETING_IMAGE",
    "YOUTUBE_VIDEO",
    "VIDEO",
    "UNKNOWN",
]
VIDEO_IDS = [f"video-{letter}" for letter in "abcdefghijklmnAB"]
ACCOUNT_IDS = range(1, 13)
ASSET_IDS = range(1, 41)
LAST_DAY = date(2024, 7, 2)


class _RandomDataGenerator(Random):
    def maybe(self, value, chance=0.08):
        return None if self.random() < chance else value

    def mostly(self, default, *alternatives, chance=0.1):
        return self.choice([*alternatives, None]) if self.random() < chance else default

    def stray(self, default, alternatives):
        return self.choice(alternatives) if self.random() < 0.04 else default

    def quarters(self, max_value):
        return self.mostly(self.randint(0, 4 * max_value) / 4, 0.0, -0.5)

    def owner(self, campaign_id):
        return {
            "campaign_id": campaign_id,
            "account_id": self.stray(
                1 if campaign_id < 7 else campaign_id % 9 + 2, ACCOUNT_IDS[:10]
            ),
            "channel_type": self.mostly("DEMAND_GEN", "SEARCH", "demand_gen"),
            "campaign_status": self.mostly(
                "PAUSED" if campaign_id == 9 else "ENABLED", "REMOVED"
            ),
        }

    def dates(self, chance=0.9):
        end_date = LAST_DAY - timedelta(self.choice([0, 0, 0, 2, 20, 70]))
        return [
            end_date - timedelta(offset)
            for offset in range(self.choice([9, 45, 130]))
            if self.random() < chance
        ]

    def fetches(self, report_date):
        lags = (
            self.sample([-1, 0, 1, 2, 6, 30, 31], self.choice([2, 3]))
            if self.random() < 0.2
            else [1]
        )
        return [default_fetch_time(report_date, lag) for lag in lags]

    def entries(self, field_name, value_factory):
        size = self.choice([0, 1, 2, 3, 5])
        return self.maybe(
            [self.maybe({field_name: self.maybe(value_factory())}) for _ in range(size)]
        )


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every export. All but accounts and rates are shuffled and include duplicates."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "campaign_days": _generate_campaign_daily_rows(rng),
        "ad_group_ads": _generate_ads(rng),
        "ad_group_criteria": _generate_criteria(rng),
        "ad_assets": _generate_assets(rng),
        "asset_days": _generate_asset_daily_rows(rng),
        "audience_days": _generate_audience_daily_rows(rng),
        "conversion_actions": _generate_conversion_actions(rng),
        "conversion_days": _generate_conversion_daily_rows(rng),
        "change_events": _generate_change_events(rng),
        "video_responses": _generate_video_responses(rng),
    }
    for name, row_generator in tables.items():
        rows = list(row_generator)
        rows += rng.choices(rows, k=len(rows) // 8)
        tables[name] = rng.sample(rows, len(rows))
    return tables | {
        "ad_accounts": list(_generate_accounts(rng)),
        "rate_responses": list(_generate_rate_responses()),
    }


def _generate_accounts(rng):
    manager_by_account = {
        1: 2,
        2: 3,
        3: 4,
        4: 2,
        5: 5,
        6: 7,
        7: 8,
        8: 9,
        9: 11,
        11: 12,
        12: 99,
    }
    currencies = [
        "USD",
        "EUR",
        "EUR",
        "USDT",
        "XXX",
        "eur",
        "QAB",
        None,
        "GBP",
        "JPY",
        "USD",
    ]
    for (account_id, manager_id), currency in zip(
        manager_by_account.items(), currencies
    ):
        yield {
            "account_id": account_id,
            "account_name": rng.choice(NAMES),
            "currency_code": currency,
            "ecl_enabled": rng.choice([True, False, None]),
            "ocid": None if account_id == 3 else f"link{account_id % 5}",
            "is_manager": rng.mostly(True, False, chance=0.3),
            "manager_id": manager_id,
        }


def _targets(rng):
    roas_targets = {
        name: rng.choice([None, 0.0, -1.0, 1.7, 2.0, 2.5])
        for name in ("mcv_troas", "troas")
    }
    cpa_targets = {
        name: rng.choice([None, 0, 100 * MILLION, 115 * MILLION, MILLION])
        for name in ("mc_tcpa", "tcpa")
    }
    return rng.maybe(roas_targets | cpa_targets, 0.3)


def _generate_campaign_daily_rows(rng):
    for campaign_id in range(1, 21):
        settings = None
        for report_date in rng.dates():
            if not settings or rng.random() < 0.06:
                feed_settings = {
                    "disable_product_feed": rng.mostly(False, True, chance=0.4),
                    "merchant_id": rng.maybe(7),
                }
                settings = {
                    "account_name": rng.choice(NAMES),
                    "campaign_name": rng.choice(NAMES),
                    "bidding_strategy": rng.choice(["TARGET_CPA", "TARGET_ROAS", None]),
                    "bidding_strategy_system_status": rng.choice(
                        ["LIMITED_BY_BUDGET", "ENABLED", None]
                    ),
                    "budget_amount": rng.mostly(
                        rng.choice([20, 50, 100, 400]) * MILLION, 0
                    ),
                    "shopping": rng.maybe(feed_settings, 0.3),
                    "campaign_bid": _targets(rng),
                    "strategy_bid": _targets(rng),
                }
            for fetched_at in rng.fetches(report_date):
                daily_metrics = {
                    "date": report_date,
                    "cost": rng.mostly(
                        rng.randint(30, 60) * MILLION, 0, -MILLION, 900 * MILLION
                    ),
                    "conversions": rng.quarters(campaign_id % 5),
                    "conversions_value": rng.quarters(200),
                    "all_conversions_value": rng.quarters(300),
                    "fetched_at": fetched_at,
                }
                yield settings | rng.owner(campaign_id) | daily_metrics


def _generate_ads(rng):
    for aga_id in range(1, 91):
        ag_id = rng.randint(2, 45)

        def generate_asset_ref(base_id=ag_id // 8 * 7):
            asset_id = base_id + rng.randint(1, 7)
            return rng.stray(
                f"customers/1/assets/{asset_id}",
                [f"x/0{asset_id}", f"{asset_id}", "x/7/", ""],
            )

        def generate_text():
            return rng.choice(NAMES)

        image_types = ("portrait", "square", "landscape", "logo")
        multi_asset_ad = {
            f"{image_type}_images": rng.entries("asset", generate_asset_ref)
            for image_type in image_types
        }
        video_ad = {
            name: rng.entries("asset", generate_asset_ref)
            for name in ("videos", "logo_images")
        }
        multi_asset_ad |= {
            name: rng.entries("text", generate_text)
            for name in ("descriptions", "headlines")
        }
        video_ad |= {
            name: rng.entries("text", generate_text)
            for name in ("long_headlines", "descriptions", "headlines")
        }
        channel_controls = {
            "channel_config": rng.mostly("OTHER", "SELECTED_CHANNELS", chance=0.3),
            "channel_strategy": rng.mostly(
                "OTHER", "ALL_OWNED_AND_OPERATED_CHANNELS", chance=0.4
            ),
        }
        yield rng.owner(rng.stray(ag_id // 2, range(1, 23))) | {
            "aga_id": aga_id,
            "ag_id": ag_id,
            "campaign_name": rng.mostly("Summer", "Winter"),
            "ad_status": rng.mostly("ENABLED", "PAUSED"),
            "aga_type": rng.maybe("AD"),
            "multi_asset_ad": rng.maybe(multi_asset_ad, 0.3),
            "video_ad": rng.maybe(video_ad, 0.2),
            "channel_controls": rng.maybe(channel_controls),
        }


def _generate_criteria(rng):
    for ag_id in range(2, 46):
        for criterion_id in rng.sample(range(1, 31), 6):
            criterion_type = "USER_LIST" if criterion_id <= 12 else "USER_INTEREST"
            yield rng.owner(ag_id // 2) | {
                "criterion_id": criterion_id,
                "ag_id": ag_id,
                "criterion_type": rng.mostly(criterion_type, "LIFE_EVENT"),
                "criterion_status": rng.mostly("ENABLED", "PAUSED"),
                "user_list": rng.mostly(
                    "x/userLists/007", "x/-4", "x/4 ", "5", "x/" + "9" * 20, chance=0.6
                ),
                "user_list_type": rng.mostly(
                    "LOOKALIKE" if criterion_id <= 4 else "RULE_BASED"
                ),
            }


def _generate_assets(rng):
    for asset_id in rng.sample(ASSET_IDS, 36):
        video_id = VIDEO_IDS[asset_id * len(VIDEO_IDS) // 41]
        for account_id in rng.sample(ACCOUNT_IDS, rng.choice([1, 1, 2, 3])):
            yield {
                "asset_id": asset_id,
                "account_id": account_id,
                "asset_type": rng.mostly("YOUTUBE_VIDEO", "IMAGE", "TEXT", chance=0.3),
                "video_id": rng.mostly(video_id, "", "video-z", "video-b", chance=0.25),
            }


def _generate_daily_rows(rng, campaign_id, make_fields, chance):
    for report_date in rng.dates(chance):
        for fetched_at in rng.fetches(report_date):
            yield rng.owner(campaign_id) | {
                "date": report_date,
                "fetched_at": fetched_at,
            } | make_fields()


def _generate_asset_daily_rows(rng):
    for aga_id in range(50):
        asset_id, field_type = rng.choice(ASSET_IDS[:20]), rng.choice(FIELD_TYPES)
        max_clicks, separator = rng.choice([2, 30]), rng.stray("~", ["%7E"])

        def make_fields(
            aga_id=aga_id,
            asset_id=asset_id,
            field_type=field_type,
            max_clicks=max_clicks,
            separator=separator,
        ):
            return {
                "asset_id": asset_id,
                "resource_name": separator.join(
                    [f"views/{aga_id}", str(asset_id), field_type]
                ),
                "account_name": rng.mostly("Acme", *NAMES),
                "campaign_name": rng.mostly("Summer", *NAMES),
                "image_url": rng.mostly(
                    f"http://images.example/{asset_id}", "http://images.example/"
                ),
                "impressions": rng.mostly(rng.randint(100, 900), 0, 1),
                "clicks": rng.maybe(rng.randint(0, max_clicks)),
                "ctr": rng.quarters(1),
                "cost": rng.mostly(rng.randint(1, 9 * MILLION), 0, -5),
                "conversions": rng.quarters(1),
                "conversions_value": rng.quarters(50),
            }

        yield from _generate_daily_rows(
            rng, rng.choice([1, 1, 2, 9, 10, 11, 12, 17]), make_fields, 0.7
        )


def _generate_audience_daily_rows(rng):
    for ag_id in range(2, 49):
        for criterion_id in rng.sample(range(1, 15), 2):

            def make_fields(ag_id=ag_id, criterion_id=criterion_id):
                return {
                    "ag_id": ag_id,
                    "criterion_id": criterion_id,
                    "audience_type": rng.mostly("USER_LIST", "USER_INTEREST"),
                    "audience_name": rng.mostly("Shoppers", *NAMES),
                    "impressions": rng.mostly(100, 7),
                    "clicks": rng.mostly(5, 0),
                    "cost": rng.mostly(10 * MILLION, 0, 45 * MILLION),
                    "conversions": rng.mostly(0.5, 0.0),
                    "conversions_value": rng.mostly(12.25, 0.0),
                    "vt_conversions": rng.mostly(1, 0),
                    "roas": rng.mostly(1.25, 0.0),
                }

            yield from _generate_daily_rows(rng, ag_id // 2, make_fields, 0.3)


def _generate_conversion_actions(rng):
    for account_id in ACCOUNT_IDS:
        for action_id in rng.sample(range(1, 25), 3):
            yield {
                "conversion_action_id": action_id,
                "account_id": account_id,
                "conversion_action_name": rng.choice(NAMES),
                "action_status": rng.mostly("ENABLED", "HIDDEN"),
                "attribution_model": rng.mostly(
                    "DATA_DRIVEN", "LAST_CLICK", chance=0.4
                ),
            }


def _generate_conversion_daily_rows(rng):
    categories = [
        "PURCHASE",
        "SIGNUP",
        "SUBMIT_LEAD_FORM",
        "ADD_TO_CART",
        "PAGE_VIEW",
        "CONTACT",
        "DEFAULT",
    ]
    resource_names = [
        f"customers/1/conversionActions/{action_id}{suffix}"
        for action_id in range(1, 25)
        for suffix in ("", "/", "//")
    ]
    for campaign_id in range(1, 21):
        for resource_name in rng.sample(resource_names, 3):

            def make_fields(resource_name=resource_name):
                return {
                    "conversion_action": resource_name,
                    "conversion_action_name": rng.choice(NAMES),
                    "conversion_action_category": rng.maybe(rng.choice(categories)),
                    "all_conversions": rng.quarters(1),
                }

            yield from _generate_daily_rows(rng, campaign_id, make_fields, 0.3)


def _generate_change_events(rng):
    # Cluster events around the change window, week and daylight saving time boundaries.
    boundary_times = [
        datetime(2024, 6, 3),
        datetime(2024, 7, 1),
        datetime(2024, 6, 16, 23),
        datetime(2024, 3, 10, 1, 45),
    ]
    for change_id in range(700):
        base_time = rng.mostly(rng.choice(boundary_times), chance=0.3)
        base_time = base_time or datetime(2024, 4, 1) + timedelta(rng.randint(0, 92))
        changed_at = base_time + timedelta(
            minutes=15 * rng.randint(-6, 12), microseconds=rng.choice([0, 0, 1, -1])
        )
        campaign_fields = rng.owner(rng.randint(1, 22))
        yield campaign_fields | {
            "change_id": change_id,
            "campaign_id": rng.maybe(campaign_fields["campaign_id"]),
            "changed_at": changed_at,
            "change_operation": rng.mostly("UPDATE", "CREATE"),
            "resource_type": rng.choice(["CAMPAIGN_BUDGET", "AD", None]),
            "client_type": rng.choice(["WEB", "API", None]),
            "fetched_at": changed_at + timedelta(rng.choice([0, 1, 6])),
        }


def _generate_video_responses(rng):
    sizes = [
        (500, 281),
        ("500", "500"),
        (201, 200),
        (199, 200),
        (5, 8),
        (9, 0),
        (0, 0),
        (0, 9),
        (5.0, 5),
        ("-5", 5),
    ]
    bodies = [video_response_body(*size) for size in sizes + sizes[:5]] + [
        '{"items": []}',
        '{"items": [null]}',
    ]
    # Intentionally malformed response bodies.
    malformed_bodies = [
        video_response_body(1, 1)[:-1],
        video_response_body(1, 1) + "x",
        '{"items": {}}',
        "[]",
        "<html></html>",
    ]
    for video_id in VIDEO_IDS[:-1]:
        for attempt in range(rng.randint(1, 4)):
            yield {
                "video_id": video_id,
                "fetched_at": datetime(2024, 6, 1 + attempt),
                "status_code": rng.mostly(200, 503),
                "body": rng.mostly(rng.choice(bodies), *malformed_bodies, chance=0.25),
            }


def _generate_rate_responses():
    def make_body(quote_date, **rates):
        return json.dumps({"date": quote_date, "usd": {"usd": 1} | rates})

    responses = [
        (
            datetime(2024, 3, 15, 9),
            200,
            make_body("2024-03-15", eur=0.25, gbp=0.75, qab=2),
        ),
        (datetime(2024, 5, 1, 1), 200, make_body("2024-05-01", eur=0.3, gbp=0, jpy=-1)),
        (datetime(2024, 5, 1, 2), 200, make_body("2024-05-01", eur=0.4)),
        (datetime(2024, 6, 1), 503, make_body("2024-06-01", eur=9)),
        (
            datetime(2024, 7, 1, 1),
            200,
            make_body(
                "2024-06-31", eur=0.5, usdt=1.25, xxx=0, qab="2", jpy=1e2, z=None
            ),
        ),
        (datetime(2024, 7, 1, 2), 200, make_body("2024-07-01", eur=9)[:-1]),
        (datetime(2024, 7, 1, 3), 200, '{"usd": [1]}'),
        (datetime(2024, 7, 1, 4), None, None),
    ]
    return (
        dict(zip(("fetched_at", "status_code", "body"), values)) for values in responses
    )
