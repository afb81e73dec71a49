"""Daily extracts that flatten, deduplicate and filter the nested exports.

Every extract keeps only the accounts that `discover_accounts` found. The other filters differ on
purpose: campaign settings and asset metrics include paused campaigns, so that their past spend stays
visible, while ads, audiences, conversions and edits cover live campaigns only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, max_by, when

from adlantern.functions import last_segment
from adlantern.operators.joins import lookup_join
from adlantern.operators.ranking import top_n_per_group
from adlantern.operators.versions import get_latest_records
from adlantern.period import Period
from adlantern.sources.schemas import EXPORTS

REPORTED_CHANNEL = "DEMAND_GEN"

# The ads service's per-account limits on change log history.
CHANGE_LOG_DAYS = 28
MAX_CHANGE_LOG_EVENTS = 10_000

# Select expressions for the flattened tables, each as `column` or `nested.path AS column`.
CAMPAIGN_FIELDS = (
    "date",
    "account_id",
    "account_name",
    "campaign_id",
    "campaign_name",
    "shopping.disable_product_feed AS shopping_disable_product_feed",
    "shopping.merchant_id AS shopping_merchant_id",
    "bidding_strategy",
    "budget_amount",
    "strategy_bid.mcv_troas AS bidding_strategy_mcv_troas",
    "strategy_bid.troas AS bidding_strategy_troas",
    "campaign_bid.mcv_troas AS campaign_mcv_troas",
    "campaign_bid.troas AS campaign_troas",
    "strategy_bid.mc_tcpa AS bidding_strategy_mc_tcpa",
    "strategy_bid.tcpa AS bidding_strategy_tcpa",
    "campaign_bid.mc_tcpa AS campaign_mc_tcpa",
    "campaign_bid.tcpa AS campaign_tcpa",
    "cost",
    "conversions",
    "conversions_value",
    "all_conversions_value",
    "bidding_strategy_system_status",
)
AD_FIELDS = (
    "aga_id",
    "aga_type",
    "multi_asset_ad.portrait_images.asset AS dmaa_portrait_mkt_imgs",
    "multi_asset_ad.square_images.asset AS dmaa_square_mkt_imgs",
    "multi_asset_ad.landscape_images.asset AS dmaa_mkt_imgs",
    "multi_asset_ad.logo_images.asset AS dmaa_logo_imgs",
    "multi_asset_ad.descriptions AS dmaa_descriptions",
    "multi_asset_ad.headlines AS aga_headlines",
    "video_ad.videos.asset AS dvra_videos",
    "video_ad.long_headlines AS dvra_long_headlines",
    "video_ad.logo_images AS dvra_logo_imgs",
    "video_ad.descriptions AS dvra_descriptions",
    "video_ad.headlines AS dvra_headlines",
    "account_id",
    "campaign_id",
    "ag_id",
    "campaign_name",
    "channel_controls.channel_config AS cc_config",
    "channel_controls.channel_strategy AS cc_strategy",
)


def is_reported_channel() -> Column:
    """Check whether the campaign runs on the reported channel."""
    return expr(f"channel_type = '{REPORTED_CHANNEL}'")


def is_live() -> Column:
    """Check whether the campaign runs on the reported channel and is enabled."""
    return expr(f"channel_type = '{REPORTED_CHANNEL}' AND campaign_status = 'ENABLED'")


def is_update() -> Column:
    """Check whether the change event is an update rather than a create or remove operation."""
    return expr("change_operation = 'UPDATE'")


def is_enabled_lookalike() -> Column:
    """Check whether the criterion targets a lookalike user list and is enabled."""
    return expr("criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE'") & (
        col("criterion_status") == "ENABLED"
    )


def filter_by_period(df: DataFrame, period: Period) -> DataFrame:
    """Keep rows whose `date` is within the period, inclusive."""
    return df.filter(f"date BETWEEN DATE '{period.start}' AND DATE '{period.end}'")


def flatten_resources(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flatten nested fields into columns. A path through an array selects that field from every element.

    Flatten before joins and windows, so that the scan can prune unused nested fields.
    """
    return df.selectExpr(*fields)


def discover_accounts(campaign_days: DataFrame) -> DataFrame:
    """Return the active account ids: those with a campaign row, on any date, whose latest version is live."""
    live_account_id = when(is_live(), col("account_id"))
    return (
        campaign_days.groupBy(*EXPORTS["campaign_days"].key)
        .agg(max_by(live_account_id, "fetched_at").alias("account_id"))
        .select("account_id")
        .dropna()
        .distinct()
    )


def filter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose `account_id` is in `accounts`."""
    account_ids = accounts.selectExpr("account_id AS listed_id")
    return lookup_join(df, account_ids, expr("account_id = listed_id"), "left_semi")


def _get_latest_in_period(df: DataFrame, export_name: str, period: Period) -> DataFrame:
    return get_latest_records(filter_by_period(df, period), EXPORTS[export_name].key)


def flatten_campaign_days(df: DataFrame) -> DataFrame:
    """Flatten campaign rows to `CAMPAIGN_FIELDS` plus channel, status and fetch timestamp."""
    return flatten_resources(
        df, [*CAMPAIGN_FIELDS, "channel_type", "campaign_status", "fetched_at"]
    )


def reported_campaign_days(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the period's flattened, deduplicated campaign rows on the reported channel, regardless of status."""
    latest_df = _get_latest_in_period(
        flatten_campaign_days(df), "campaign_days", period
    )
    return filter_by_accounts(latest_df.filter(is_reported_channel()), accounts)


def extract_campaign_settings(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Extract budget, bid targets, feed settings and metrics per campaign and day."""
    campaign_days = reported_campaign_days(df, accounts, period)
    return campaign_days.drop("channel_type", "campaign_status", "fetched_at")


def extract_ads(
    df: DataFrame, accounts: DataFrame, fields: Sequence[str] = AD_FIELDS
) -> DataFrame:
    """Extract enabled ads in live campaigns. `dmaa_` columns come from multi-asset ads, `dvra_` from video ads."""
    enabled_ads = flatten_resources(
        df.filter(is_live()).filter("ad_status = 'ENABLED'"), fields
    )
    return filter_by_accounts(
        get_latest_records(enabled_ads, EXPORTS["ad_group_ads"].key), accounts
    )


def filter_enabled_lookalikes(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the deduplicated, enabled lookalike criteria on any channel."""
    lookalikes = df.filter(is_enabled_lookalike())
    return filter_by_accounts(lookalikes, accounts).dropDuplicates(
        list(EXPORTS["ad_group_criteria"].key)
    )


def extract_lookalike_criteria(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extract one row per ad group and lookalike audience, with its user list id."""
    list_id = last_segment("user_list")
    return filter_enabled_lookalikes(df, accounts).select(
        "criterion_id",
        when(list_id.rlike(r"\A[0-9]+\z"), list_id.try_cast("bigint")).alias(
            "user_list_id"
        ),
    )


def extract_asset_metrics(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Extract daily metrics per asset and ad, keeping only rows with a positive cost."""
    with_spend = (
        _get_latest_in_period(df, "asset_days", period)
        .filter(is_reported_channel())
        .filter("cost > 0")
    )
    return filter_by_accounts(with_spend, accounts).selectExpr(
        "date",
        "impressions",
        "conversions",
        "conversions_value",
        "clicks",
        "ctr",
        "cost",
        "campaign_id",
        "campaign_name",
        "resource_name AS asset_type_inferred",
        "account_id",
        "account_name",
        "asset_id",
        "image_url",
    )


def video_assets(df: DataFrame) -> DataFrame:
    """Return the distinct video assets of all accounts. `video_id` may be null or empty."""
    videos = df.filter("asset_type = 'YOUTUBE_VIDEO'")
    return videos.select("account_id", "asset_id", "video_id").distinct()


def extract_video_assets(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extract the active accounts' video assets, including those not used by any ad."""
    return video_assets(filter_by_accounts(df, accounts))


def extract_audience_metrics(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Extract daily metrics per audience and ad group for live campaigns."""
    live_df = _get_latest_in_period(df, "audience_days", period).filter(is_live())
    return filter_by_accounts(live_df, accounts).select(
        "date",
        "campaign_id",
        "account_id",
        "ag_id",
        "impressions",
        "clicks",
        "cost",
        "conversions",
        "conversions_value",
        "vt_conversions",
        "roas",
        "criterion_id",
        "audience_type",
        "audience_name",
    )


def extract_conversion_actions(
    df: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Extract daily conversions per action for live campaigns, excluding uncategorised (`DEFAULT`) actions."""
    categorised_df = _get_latest_in_period(df, "conversion_days", period).filter(
        is_live() & (col("conversion_action_category") != "DEFAULT")
    )
    return filter_by_accounts(categorised_df, accounts).selectExpr(
        "date",
        "account_id",
        "campaign_id",
        "conversion_action_category",
        "conversion_action_name",
        "conversion_action",
        "all_conversions AS number_of_conversions",
    )


def extract_dda_actions(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extract the enabled conversion actions that use data-driven attribution (DDA)."""
    dda_actions = df.filter(
        "action_status = 'ENABLED' AND attribution_model = 'DATA_DRIVEN'"
    ).selectExpr(
        "account_id",
        "attribution_model AS dda_conversion_action",
        "conversion_action_name",
        "conversion_action_id",
    )
    return filter_by_accounts(dda_actions.distinct(), accounts)


def cap_change_events(
    events: DataFrame, limit: int = MAX_CHANGE_LOG_EVENTS
) -> DataFrame:
    """Keep the latest `limit` events per account. The default matches the ads service's limit."""
    newest_first = [desc("changed_at"), asc_nulls_last("campaign_id")]
    return top_n_per_group(events, ["account_id"], newest_first, limit).drop("place")


def filter_recent_edits(
    df: DataFrame,
    accounts: DataFrame,
    as_of: date,
    lookback_days: int = CHANGE_LOG_DAYS,
) -> DataFrame:
    """Return distinct edits to live campaigns in the `lookback_days` up to 00:00 on `as_of`, inclusive."""
    edits = (
        df.filter(is_live() & is_update())
        .filter(
            f"changed_at BETWEEN TIMESTAMP_NTZ '{as_of - timedelta(lookback_days)}' AND TIMESTAMP_NTZ '{as_of}'"
        )
        .select("change_id", "account_id", "changed_at", "campaign_id")
        .distinct()
    )
    return filter_by_accounts(edits, accounts)


def extract_change_events(
    df: DataFrame,
    accounts: DataFrame,
    as_of: date,
    lookback_days: int = CHANGE_LOG_DAYS,
    limit: int = MAX_CHANGE_LOG_EVENTS,
) -> DataFrame:
    """Extract the latest `limit` edits per account within the lookback window."""
    latest_edits = cap_change_events(
        filter_recent_edits(df, accounts, as_of, lookback_days), limit
    )
    return latest_edits.selectExpr("account_id", "changed_at AS date", "campaign_id")


def extract_customers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extract each active account's name, currency, enhanced-conversions setting and deep-link id."""
    return filter_by_accounts(df, accounts).select(
        "account_id", "account_name", "currency_code", "ecl_enabled", "ocid"
    )


def extract_account_links(customers: DataFrame) -> DataFrame:
    """Extract the `ocid` used for dashboard deep links, skipping accounts without one."""
    return customers.filter(col("ocid").isNotNull()).selectExpr(
        "account_id AS customer_id", "ocid"
    )
