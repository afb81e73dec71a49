"""Explicit schemas and keys for all exports. Schemas are never inferred from the data.

Any row may be delivered twice. Daily results may also be restated, in which case several rows share
a key and the one with the latest `fetched_at` is current. Monetary amounts are in micros of the
account's currency, except for the `*_value` columns, which are in whole units.
"""

from __future__ import annotations

from typing import NamedTuple


class ExportSchema(NamedTuple):
    """An export's key columns, DDL schema and non-nullable columns outside the key (`also_filled`)."""

    key: tuple[str, ...]
    schema: str
    also_filled: tuple[str, ...] = ()


_TARGETS_DDL = "struct<mcv_troas double, troas double, mc_tcpa bigint, tcpa bigint>"
_ASSETS_DDL = "array<struct<asset string>>"
_TEXTS_DDL = "array<struct<text string>>"

EXPORTS = {
    "ad_accounts": ExportSchema(
        ("account_id",),
        """account_id bigint, account_name string, currency_code string, ecl_enabled boolean,
        ocid string, is_manager boolean, manager_id bigint""",
    ),
    "campaign_days": ExportSchema(
        ("campaign_id", "date"),
        f"""account_id bigint, campaign_id bigint, date date, account_name string,
        campaign_name string, channel_type string, campaign_status string,
        bidding_strategy string, bidding_strategy_system_status string, budget_amount bigint,
        shopping struct<disable_product_feed boolean, merchant_id bigint>,
        campaign_bid {_TARGETS_DDL}, strategy_bid {_TARGETS_DDL}, cost bigint, conversions double,
        conversions_value double, all_conversions_value double, fetched_at timestamp_ntz""",
        ("account_id", "fetched_at"),
    ),
    "ad_group_ads": ExportSchema(
        ("aga_id", "ag_id"),
        f"""aga_id bigint, ag_id bigint, campaign_id bigint, account_id bigint,
        campaign_name string, channel_type string, campaign_status string, ad_status string,
        aga_type string,
        multi_asset_ad struct<portrait_images {_ASSETS_DDL}, square_images {_ASSETS_DDL},
            landscape_images {_ASSETS_DDL}, logo_images {_ASSETS_DDL}, descriptions {_TEXTS_DDL},
            headlines {_TEXTS_DDL}>,
        video_ad struct<videos {_ASSETS_DDL}, logo_images {_ASSETS_DDL}, long_headlines {_TEXTS_DDL},
            descriptions {_TEXTS_DDL}, headlines {_TEXTS_DDL}>,
        channel_controls struct<channel_config string, channel_strategy string>""",
        ("account_id", "campaign_id"),
    ),
    "ad_group_criteria": ExportSchema(
        ("criterion_id", "ag_id"),
        """criterion_id bigint, ag_id bigint, campaign_id bigint, account_id bigint,
        criterion_type string, criterion_status string, user_list string, user_list_type string""",
        ("account_id", "campaign_id"),
    ),
    "ad_assets": ExportSchema(
        ("asset_id", "account_id"),
        "asset_id bigint, account_id bigint, asset_type string, video_id string",
    ),
    "asset_days": ExportSchema(
        ("date", "resource_name"),
        """account_id bigint, campaign_id bigint, asset_id bigint, resource_name string,
        date date, account_name string, campaign_name string, channel_type string,
        image_url string, impressions bigint, clicks bigint, ctr double, cost bigint,
        conversions double, conversions_value double, fetched_at timestamp_ntz""",
        ("account_id", "campaign_id", "asset_id", "fetched_at"),
    ),
    "audience_days": ExportSchema(
        ("ag_id", "criterion_id", "date"),
        """account_id bigint, campaign_id bigint, ag_id bigint, criterion_id bigint, date date,
        channel_type string, campaign_status string, audience_type string, audience_name string,
        impressions bigint, clicks bigint, cost bigint, conversions double,
        conversions_value double, vt_conversions bigint, roas double, fetched_at timestamp_ntz""",
        ("account_id", "campaign_id", "fetched_at"),
    ),
    "conversion_actions": ExportSchema(
        ("conversion_action_id", "account_id"),
        """conversion_action_id bigint, account_id bigint, conversion_action_name string,
        action_status string, attribution_model string""",
    ),
    "conversion_days": ExportSchema(
        ("campaign_id", "date", "conversion_action"),
        """account_id bigint, campaign_id bigint, conversion_action string, date date,
        channel_type string, campaign_status string, conversion_action_name string,
        conversion_action_category string, all_conversions double, fetched_at timestamp_ntz""",
        ("account_id", "campaign_id", "fetched_at"),
    ),
    "change_events": ExportSchema(
        ("change_id",),
        """change_id bigint, account_id bigint, campaign_id bigint, changed_at timestamp_ntz,
        change_operation string, resource_type string, client_type string, channel_type string,
        campaign_status string, fetched_at timestamp_ntz""",
        ("account_id", "changed_at", "fetched_at"),
    ),
    "video_responses": ExportSchema(
        ("video_id", "fetched_at"),
        "video_id string, fetched_at timestamp_ntz, status_code int, body string",
    ),
    "rate_responses": ExportSchema(
        ("fetched_at",),
        "fetched_at timestamp_ntz, status_code int, body string",
    ),
}
