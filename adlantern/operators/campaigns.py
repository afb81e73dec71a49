"""The bid and budget report: one row per campaign and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
    to_date,
    try_element_at,
    when,
)

from adlantern.functions import units, usd, yes_no
from adlantern.operators.accounts import attach_account_links, attach_rates
from adlantern.operators.joins import lookup_join

CAMPAIGN_KEY = ("account_id", "campaign_id")

# Bid target columns in precedence order: campaign-level targets override the shared strategy's.
TROAS_FIELDS = (
    "campaign_mcv_troas",
    "campaign_troas",
    "bidding_strategy_mcv_troas",
    "bidding_strategy_troas",
)
TCPA_FIELDS = (
    "campaign_mc_tcpa",
    "campaign_tcpa",
    "bidding_strategy_mc_tcpa",
    "bidding_strategy_tcpa",
)


def campaign_date_window() -> WindowSpec:
    """Return a per-campaign window ordered by date. One row per day keeps the partition size bounded."""
    return Window.partitionBy(*CAMPAIGN_KEY).orderBy("date")


def is_budget_limited() -> Column:
    """Check whether the bidding status is `LIMITED_BY_BUDGET`. A null status evaluates to false."""
    return col("bidding_strategy_system_status").eqNullSafe("LIMITED_BY_BUDGET")


def flag_budget_limited(settings: DataFrame) -> DataFrame:
    """Add `is_limited_by_budget`."""
    return settings.withColumn("is_limited_by_budget", yes_no(is_budget_limited()))


def resolve_bid_targets(settings: DataFrame) -> DataFrame:
    """Add the effective bid targets: `troas` (return on ad spend) and `tcpa` (cost per conversion, micros).

    Uses the first positive value, because unset fields are null or 0 and lower-precedence fields
    may hold stale values. Defaults to 0 for a campaign without a target.
    """

    def coalesce_positive(fields: tuple[str, ...]) -> Column:
        return coalesce(
            *(expr(f"IF({field} > 0, {field}, NULL)") for field in fields), lit(0)
        )

    return settings.withColumns(
        {
            "troas": coalesce_positive(TROAS_FIELDS),
            "tcpa": coalesce_positive(TCPA_FIELDS),
        }
    )


def campaign_targets(settings: DataFrame) -> DataFrame:
    """Return each campaign's bid targets on its latest date."""
    return (
        resolve_bid_targets(settings)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            max_by("troas", "date").alias("troas"), max_by("tcpa", "date").alias("tcpa")
        )
    )


def channel_coverage(ads: DataFrame) -> DataFrame:
    """Label each campaign's channel coverage using the most restrictive setting among its ads."""
    has_selected_channels = bool_or(col("cc_config") == "SELECTED_CHANNELS")
    has_owned_channels = bool_or(
        col("cc_strategy") == "ALL_OWNED_AND_OPERATED_CHANNELS"
    )
    return ads.groupBy("campaign_id").agg(
        when(has_selected_channels, "Customised Coverage")
        .when(has_owned_channels, "Owned Channels")
        .otherwise("All Channels")
        .alias("selected_channels")
    )


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Count `edits` per campaign and calendar day."""
    return changes.groupBy(*CAMPAIGN_KEY, to_date("date").alias("date")).agg(
        count("*").alias("edits")
    )


def filter_lookalike_audiences(audiences: DataFrame, criteria: DataFrame) -> DataFrame:
    """Keep rows whose audience is an enabled lookalike in any ad group."""
    return lookup_join(
        audiences,
        criteria.select("criterion_id").distinct(),
        "criterion_id",
        "left_semi",
    )


def lookalike_campaigns(audiences: DataFrame, criteria: DataFrame) -> DataFrame:
    """Return campaigns that served lookalike audiences, with a distinct count and a `served_lookalike` flag."""
    return (
        filter_lookalike_audiences(audiences, criteria)
        .groupBy("campaign_id")
        .agg(count_distinct("criterion_id").alias("lookalike_count"))
        .withColumn("served_lookalike", lit(True))
    )


def attach_campaign_attributes(
    settings: DataFrame,
    targets: DataFrame,
    change_counts: DataFrame,
    lookalikes: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Join campaign attributes and the daily edit count (null if none) to each campaign-day.

    `targets` has one row per campaign in `settings`. The other lookups are joined to it first, with
    edit counts collected into a map keyed by date, so the daily rows need only a single join.
    """
    edits_by_campaign = change_counts.groupBy(*CAMPAIGN_KEY).agg(
        map_from_entries(collect_list(struct("date", "edits"))).alias("edits_by_date")
    )
    campaign_attributes = (
        targets.join(edits_by_campaign, list(CAMPAIGN_KEY), "left")
        .join(lookalikes, "campaign_id", "left")
        .join(channels, "campaign_id", "left")
    )
    return (
        lookup_join(settings, campaign_attributes, CAMPAIGN_KEY)
        .withColumn("change_count_by_date", try_element_at("edits_by_date", "date"))
        .drop("edits_by_date")
    )


def campaign_data(
    settings: DataFrame,
    ads: DataFrame,
    audiences: DataFrame,
    criteria: DataFrame,
    changes: DataFrame,
    links: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Build the daily campaign report: USD budget and cost, latest targets, edits and best-practice flags.

    The lookups never add or drop rows. `tcpa` stays in the account's currency.
    """
    targets = attach_rates(
        attach_account_links(campaign_targets(settings), links), customers, rates
    )
    campaign_days = attach_campaign_attributes(
        flag_budget_limited(settings),
        targets,
        daily_change_counts(changes),
        lookalike_campaigns(audiences, criteria),
        channel_coverage(ads),
    )
    return campaign_days.select(
        "date",
        "account_id",
        "account_name",
        "campaign_id",
        "campaign_name",
        "bidding_strategy",
        "shopping_disable_product_feed",
        "shopping_merchant_id",
        usd("budget_amount").alias("budget_amount"),
        "troas",
        units("tcpa").alias("tcpa"),
        usd("cost").alias("cost"),
        "conversions",
        "ocid",
        "change_count_by_date",
        "selected_channels",
        yes_no(col("served_lookalike")).alias("has_lookalike_audience"),
        "is_limited_by_budget",
    )
