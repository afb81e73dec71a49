"""Budget pacing, budget-limited streaks and budget reallocation.

`campaign_days` holds flattened campaign rows, deduplicated to the latest per campaign and date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    median,
    try_divide,
    unix_date,
    when,
)

from adlantern.functions import month_of, sum_micros, total, total_units, units
from adlantern.operators.accounts import convert_currency
from adlantern.operators.audits import BUDGET_FLOOR_USD
from adlantern.operators.campaigns import (
    CAMPAIGN_KEY,
    campaign_date_window,
    is_budget_limited,
)
from adlantern.operators.joins import lookup_join
from adlantern.operators.ranking import with_running_totals
from adlantern.sources.scratch import materialize


def budget_pacing(campaign_days: DataFrame) -> DataFrame:
    """Compute monthly budget utilisation per campaign, with counts of over-budget and zero-spend days."""
    cost = col("cost")
    budget = col("budget_amount")
    return (
        campaign_days.filter((budget > 0) & cost.isNotNull())
        .groupBy(*CAMPAIGN_KEY, month_of("date").alias("month"))
        .agg(
            count("*").alias("days"),
            total_units(budget).alias("budget"),
            total_units(cost).alias("cost"),
            (sum_micros(cost) / sum_micros(budget)).alias("utilisation"),
            median(cost / budget).alias("median_day_utilisation"),
            count_if(cost > budget).alias("over_days"),
            count_if(cost == 0).alias("idle_days"),
        )
    )


def budget_limited_streaks(campaign_days: DataFrame) -> DataFrame:
    """Return each campaign's streaks of consecutive budget-limited days. A missing day ends a streak."""
    campaign_window = campaign_date_window()
    running_limited_days = count_if(is_budget_limited()).over(campaign_window)
    # Gaps and islands: the date minus the running count of limited days is constant within a streak.
    with_streak_ids = campaign_days.withColumns(
        {
            "streak": unix_date("date") - running_limited_days,
            "is_last_day": lead("date").over(campaign_window).isNull(),
        }
    )
    return (
        with_streak_ids.filter(is_budget_limited())
        .groupBy(*CAMPAIGN_KEY, "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            units(sum_micros("cost")).alias("cost"),
            bool_or("is_last_day").alias("ongoing"),
        )
        .drop("streak")
    )


def budget_reallocation(
    campaign_days: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    as_of: date,
    floor_usd: float = BUDGET_FLOOR_USD,
) -> DataFrame:
    """Propose new USD budgets for the campaigns that are enabled and have a positive budget on `as_of`."""
    is_enabled = (col("date") == as_of) & (col("campaign_status") == "ENABLED")
    campaigns = campaign_days.groupBy(*CAMPAIGN_KEY).agg(
        F.max(when(is_enabled, col("budget_amount"))).alias("budget_usd"),
        greatest(total("conversions"), lit(0.0)).alias("conversions"),
    )
    funded_campaigns = convert_currency(
        campaigns, customers, rates, ["budget_usd"]
    ).filter("budget_usd > 0")
    return allocate_budgets(funded_campaigns, floor_usd)


def allocate_budgets(
    campaigns: DataFrame, floor_usd: float = BUDGET_FLOOR_USD
) -> DataFrame:
    """Add `proposed_usd`: each account's total `budget_usd` allocated by `conversions`, subject to a floor.

    Each campaign gets max(floor_usd, price * conversions). If only the top k campaigns by conversions
    exceeded the floor, the price would be the budget left after the other campaigns' floors, divided
    by the top k's conversions. The minimum price over all k allocates exactly the total budget.
    The budget is split equally if it can't cover the floors or the account has no conversions.
    """
    campaigns = materialize(campaigns)
    conversions = col("conversions")
    ranked_campaigns = with_running_totals(
        campaigns,
        ["account_id"],
        [conversions.desc(), "campaign_id"],
        count=lit(1),
        conversions=conversions,
        budget=col("budget_usd"),
    )
    budget = col("total_budget")
    campaign_count = col("total_count")
    top_k_budget = budget - floor_usd * (campaign_count - col("running_count"))
    price = when(
        budget > floor_usd * campaign_count,
        try_divide(top_k_budget, "running_conversions"),
    )
    allocation_params = ranked_campaigns.groupBy("account_id").agg(
        F.min(price).alias("price"), F.min(budget / campaign_count).alias("equal_share")
    )
    weighted_budget = greatest(lit(float(floor_usd)), col("price") * conversions)
    proposed = when(col("price").isNull(), col("equal_share")).otherwise(
        weighted_budget
    )
    return lookup_join(campaigns, allocation_params, "account_id").select(
        *campaigns.columns, proposed.alias("proposed_usd")
    )
