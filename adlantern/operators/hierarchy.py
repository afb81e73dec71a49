"""Build the manager account hierarchy and roll up metrics along it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, zeroifnull

from adlantern.functions import sum_micros, total, usd
from adlantern.operators.accounts import attach_rates
from adlantern.operators.campaigns import CAMPAIGN_KEY, is_budget_limited
from adlantern.operators.graphs import find_ancestors
from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize


def _find_account_ancestors(accounts: DataFrame) -> DataFrame:
    ancestors = find_ancestors(
        accounts.selectExpr("account_id AS node", "manager_id AS parent")
    )
    return ancestors.selectExpr(
        "ancestor AS ancestor_id", "node AS account_id", "distance"
    )


def manager_account_tree(accounts: DataFrame) -> DataFrame:
    """Return each manager's descendant accounts at any depth. `is_top` flags managers with no parent."""
    parent_lookup = accounts.selectExpr("account_id AS ancestor_id", "manager_id")
    return (
        lookup_join(_find_account_ancestors(accounts), parent_lookup, "ancestor_id")
        .withColumn("is_top", col("manager_id").isNull())
        .drop("manager_id")
    )


def managed_accounts(accounts: DataFrame) -> DataFrame:
    """Return unique (`manager_id`, `account_id`) pairs mapping each manager to itself and its descendants."""
    managers = accounts.filter("is_manager").selectExpr("account_id AS ancestor_id")
    descendants = lookup_join(
        _find_account_ancestors(accounts), managers, "ancestor_id", "inner"
    ).drop("distance")
    members = descendants.unionByName(
        managers.withColumn("account_id", col("ancestor_id"))
    )
    return members.withColumnRenamed("ancestor_id", "manager_id")


def manager_spend_rollup(
    accounts: DataFrame, settings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate metrics over each manager and its descendants, using each account's own exchange rate."""
    managers = accounts.filter("is_manager").selectExpr(
        "account_id AS ancestor_id", "account_name"
    )
    members = managed_accounts(accounts).withColumnRenamed("manager_id", "ancestor_id")
    campaign_metrics = settings.groupBy(*CAMPAIGN_KEY).agg(
        sum_micros("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
        bool_or(is_budget_limited()).alias("limited"),
    )
    campaigns = materialize(attach_rates(campaign_metrics, accounts, rates))
    spend = (
        lookup_join(campaigns, members, "account_id", "inner")
        .groupBy("ancestor_id", "campaign_id")
        .agg(
            bool_or("limited").alias("limited"),
            F.sum(usd("cost")).alias("cost_usd"),
            F.sum("conversions").alias("conversions"),
        )
        .groupBy("ancestor_id")
        .agg(
            count("*").alias("campaigns"),
            count_if("limited").alias("limited_campaigns"),
            total("cost_usd").alias("cost_usd"),
            total("conversions").alias("conversions"),
        )
    )
    missing_rates = (
        campaigns.filter("rate IS NULL")
        .select("account_id", lit(True).alias("unrated"))
        .distinct()
    )
    account_counts = (
        members.join(missing_rates, "account_id", "left")
        .groupBy("ancestor_id")
        .agg(count("*").alias("accounts"), count("unrated").alias("unrated_accounts"))
    )
    return (
        managers.join(account_counts, "ancestor_id")
        .join(spend, "ancestor_id", "left")
        .select(
            col("ancestor_id").alias("account_id"),
            "account_name",
            "accounts",
            *(zeroifnull(name).alias(name) for name in spend.columns[1:]),
            "unrated_accounts",
        )
    )
