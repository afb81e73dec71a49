"""Conversion measurement: account setup, conversions by category and inactive conversion actions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from adlantern.functions import action_id, enabled, numeric_id, total, week_of
from adlantern.operators.accounts import attach_account_links
from adlantern.operators.joins import lookup_join, with_group_aggregates

# Categories pivoted into their own columns in the weekly category mix.
MIX_COLUMNS = {
    "PURCHASE": "purchases",
    "SIGNUP": "signups",
    "SUBMIT_LEAD_FORM": "leads",
    "ADD_TO_CART": "add_to_carts",
    "PAGE_VIEW": "page_views",
}


def latest_conversion_actions(actions: DataFrame) -> DataFrame:
    """Return each account's categorised conversion actions from the latest date on which it recorded any."""
    action_columns = ("conversion_action_name", "conversion_action_category")
    last_seen = (
        actions.filter(col("conversion_action_category") != "DEFAULT")
        .groupBy(
            "account_id",
            action_id("conversion_action").alias("action_id"),
            *action_columns,
        )
        .agg(F.max("date").alias("date"))
    )
    with_latest_date = with_group_aggregates(
        last_seen, ["account_id"], latest_date=F.max("date")
    )
    return with_latest_date.filter("date = latest_date").drop("latest_date")


def conversion_action_summary(latest_actions: DataFrame) -> DataFrame:
    """Count distinct action names per account and list their (low-cardinality) categories in sorted order."""
    categories = array_sort(collect_set("conversion_action_category"))
    return latest_actions.groupBy("account_id").agg(
        count_distinct("conversion_action_name").alias("ca_name_count"),
        array_join(categories, ", ").alias("ca_category_list"),
    )


def match_dda_actions(latest_actions: DataFrame, dda_actions: DataFrame) -> DataFrame:
    """Keep data-driven attribution (DDA) actions used by any account, since accounts share actions."""
    active_action_ids = latest_actions.select(
        numeric_id("action_id").alias("conversion_action_id")
    ).distinct()
    return lookup_join(
        dda_actions, active_action_ids, "conversion_action_id", "left_semi"
    )


def dda_action_counts(matched_actions: DataFrame) -> DataFrame:
    """Count the DDA actions in use per account."""
    return matched_actions.groupBy("account_id").agg(
        count("dda_conversion_action").alias("dda_actions")
    )


def accounts_with_campaigns(settings: DataFrame) -> DataFrame:
    """Return the accounts that have campaign rows. A renamed account appears once per name."""
    return settings.select("account_id", "account_name").distinct()


def add_measurement_status(accounts: DataFrame) -> DataFrame:
    """Format each account's measurement setup as display values for the dashboard."""
    return accounts.withColumns(
        {
            "ca_name_count": zeroifnull("ca_name_count").cast("string"),
            "ca_category_list": coalesce("ca_category_list", lit("--")),
            "ecl_status": enabled(col("ecl_enabled")),
            "dda_conversion_action_status": enabled(col("dda_actions") > 0),
        }
    )


def account_conversion_action(
    actions: DataFrame,
    dda_actions: DataFrame,
    settings: DataFrame,
    links: DataFrame,
    customers: DataFrame,
    fill_account_id: bool = False,
) -> DataFrame:
    """Build the measurement report: each linked account's latest actions and attribution settings.

    To match the dashboard's layout, `account_id` is null unless data-driven attribution is enabled.
    Set `fill_account_id` to populate it for all accounts.
    """
    latest_actions = latest_conversion_actions(actions)
    accounts = (
        attach_account_links(accounts_with_campaigns(settings), links, "inner")
        .join(conversion_action_summary(latest_actions), "account_id", "left")
        .join(
            dda_action_counts(match_dda_actions(latest_actions, dda_actions)),
            "account_id",
            "left",
        )
        .join(customers.select("account_id", "ecl_enabled"), "account_id", "left")
    )
    show_account_id = lit(fill_account_id) | (col("dda_actions") > 0)
    return (
        add_measurement_status(accounts)
        .select(
            when(show_account_id, col("account_id")).alias("account_id"),
            "account_name",
            "ocid",
            "ca_name_count",
            "ca_category_list",
            "ecl_status",
            "dda_conversion_action_status",
        )
        .distinct()
    )


def conversion_category_mix(actions: DataFrame) -> DataFrame:
    """Pivot each account's weekly conversions by category and identify the top category."""
    category = col("category")
    conversions = col("conversions")
    # Grouping sets produce per-category rows (for sums) and per-action rows (for counts) in one pass.
    subtotals = (
        actions.select(
            "account_id",
            week_of("date").alias("week"),
            col("conversion_action_category").alias("category"),
            action_id("conversion_action").alias("action"),
            "number_of_conversions",
        )
        .groupingSets(
            [("account_id", "week", "category"), ("account_id", "week", "action")],
            "account_id",
            "week",
            "category",
            "action",
        )
        .agg(total("number_of_conversions").alias("conversions"))
    )
    category_sort_key = when(
        category.isNotNull(), struct(-F.round(conversions, 6), category)
    )
    return subtotals.groupBy("account_id", "week").agg(
        *(
            total(when(category == key, conversions)).alias(name)
            for key, name in MIX_COLUMNS.items()
        ),
        total(when(~category.isin(*MIX_COLUMNS), conversions)).alias(
            "other_conversions"
        ),
        total(when(category.isNotNull(), conversions)).alias("total"),
        count("action").alias("actions"),
        min_by(category, category_sort_key).alias("top_category"),
    )


def find_inactive_conversion_actions(
    actions: DataFrame, conversion_days: DataFrame, as_of: date, lookback_days: int = 14
) -> DataFrame:
    """Return enabled actions with no conversions in their account since `lookback_days` before `as_of`."""
    campaign_stats = (
        conversion_days.filter(col("all_conversions") > 0)
        .groupBy("account_id", "conversion_action", "campaign_id")
        .agg(F.max("date").alias("date"), F.sum("all_conversions").alias("conversions"))
    )
    action_stats = campaign_stats.groupBy(
        "account_id",
        numeric_id(action_id("conversion_action")).alias("conversion_action_id"),
    ).agg(
        F.max("date").alias("last_date"),
        F.sum("conversions").alias("past_conversions"),
        count_distinct("campaign_id").alias("campaigns"),
    )
    last_date = col("last_date")
    return (
        actions.filter(col("action_status") == "ENABLED")
        .join(action_stats, ["account_id", "conversion_action_id"], "left")
        .filter(last_date.isNull() | (last_date < as_of - timedelta(lookback_days)))
        .select(
            "account_id",
            "conversion_action_id",
            "conversion_action_name",
            last_date,
            datediff(lit(as_of), last_date).cast("bigint").alias("silent_days"),
            zeroifnull("past_conversions").alias("past_conversions"),
            zeroifnull("campaigns").alias("campaigns"),
        )
    )
