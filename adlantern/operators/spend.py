"""Spend over time and across accounts: trends, outliers, concentration and currencies.

`days` are current campaign rows with flat columns; `settings` are those of the report window.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    inline,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import (
    array_median,
    day_span,
    month_of,
    sum_micros,
    total,
    total_units,
    units,
    usd,
)
from adlantern.operators.accounts import attach_rates
from adlantern.operators.campaigns import CAMPAIGN_KEY, resolve_bid_targets
from adlantern.operators.joins import lookup_join, with_group_aggregates
from adlantern.operators.ranking import with_running_totals

CUBE_DIMENSIONS = (
    "bidding_strategy",
    "selected_channels",
    "has_lookalike_audience",
    "is_limited_by_budget",
)


def practice_performance_cube(campaign_data: DataFrame) -> DataFrame:
    """Spend and cost per conversion for every subset of the `CUBE_DIMENSIONS`.

    `rolled_up` has one bit per dimension, highest first, which tells a total from a real null.
    Days are summed per campaign before the sixteen subsets multiply the rows.
    """
    per_campaign = (
        campaign_data.dropna(subset="cost")
        .groupBy("campaign_id", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("days"),
            F.sum("cost").alias("cost"),
            F.sum("conversions").alias("conversions"),
        )
    )
    return (
        per_campaign.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("campaign_id").alias("campaigns"),
            F.sum("days").alias("campaign_days"),
            F.sum("cost").alias("cost_usd"),
            F.sum("conversions").alias("conversions"),
        )
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "campaigns",
            "campaign_days",
            "cost_usd",
            "conversions",
        )
        .withColumn("cpa_usd", try_divide("cost_usd", "conversions"))
    )


def account_period_comparison(
    settings: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    end: date,
    length: int = 28,
) -> DataFrame:
    """Each account's last `length` days through `end`, against as many days before them."""
    recent = col("date") > end - timedelta(length)
    per_campaign = (
        settings.filter(col("date").between(end - timedelta(2 * length - 1), end))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            sum_micros(when(recent, col("cost"))).alias("cost"),
            sum_micros(when(~recent, col("cost"))).alias("prior_cost"),
            F.sum(when(recent, col("conversions"))).alias("conversions"),
            F.sum(when(~recent, col("conversions"))).alias("prior_conversions"),
            bool_and(recent).alias("started"),
            bool_and(~recent).alias("stopped"),
        )
    )
    per_account = per_campaign.groupBy("account_id").agg(
        *(
            total(name).alias(name)
            for name in ("cost", "prior_cost", "conversions", "prior_conversions")
        ),
        count_if("started").alias("started_campaigns"),
        count_if("stopped").alias("stopped_campaigns"),
    )
    return attach_rates(per_account, customers, rates).select(
        "account_id",
        usd("cost").alias("cost_usd"),
        usd("prior_cost").alias("prior_cost_usd"),
        "conversions",
        "prior_conversions",
        try_divide("cost", "prior_cost").alias("cost_ratio"),
        try_divide("conversions", "prior_conversions").alias("conversions_ratio"),
        "started_campaigns",
        "stopped_campaigns",
    )


def rolling_campaign_kpis(
    days: DataFrame, lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Each campaign-day's trailing cost, cost per conversion and return on spend."""
    measures = {"days": [], "cost": [], "cpa": [], "roas": []}
    for length in lengths:
        span = day_span(CAMPAIGN_KEY, 1 - length, 0)
        cost = units(zeroifnull(sum_micros("cost").over(span)))
        conversions = F.sum("conversions").over(span)
        value = zeroifnull(F.sum("conversions_value").over(span))
        measures["days"].append(count("*").over(span))
        measures["cost"].append(cost)
        measures["cpa"].append(try_divide(cost, conversions))
        measures["roas"].append(try_divide(value, cost))
    return days.select(
        *CAMPAIGN_KEY,
        "date",
        *(
            column.alias(f"{name}_{length}")
            for name, columns in measures.items()
            for length, column in zip(lengths, columns)
        ),
    )


def target_attainment(settings: DataFrame) -> DataFrame:
    """Each campaign's latest targets against the cost per conversion or return that it achieved."""
    campaigns = (
        resolve_bid_targets(settings)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            units(max_by("tcpa", "date")).alias("tcpa"),
            max_by("troas", "date").alias("troas"),
            total_units("cost").alias("cost"),
            total("conversions").alias("conversions"),
            total("conversions_value").alias("value"),
        )
    )

    def verdict(
        kind: str, actual: Column, meets: Callable[[Column, Column], Column]
    ) -> Column:
        return struct(
            lit(kind).alias("target_kind"),
            col(kind).alias("target"),
            "cost",
            actual.alias("actual"),
            meets(F.round(actual, 6), F.round(kind, 6)).alias("on_target"),
        )

    verdicts = array(
        verdict("tcpa", try_divide("cost", "conversions"), operator.le),
        verdict("troas", try_divide("value", "cost"), operator.ge),
    )
    return campaigns.select(*CAMPAIGN_KEY, inline(verdicts)).filter(col("target") > 0)


def spend_anomalies(
    days: DataFrame, history: int = 28, min_history: int = 7, deviations: float = 5
) -> DataFrame:
    """Days whose cost is over `deviations` median absolute deviations from the recent median.

    Medians keep one earlier spike from hiding the next. Money stays in micros.
    """
    cost, median = col("cost"), col("median_cost")
    earlier_costs = sort_array(
        collect_list(cost).over(day_span(CAMPAIGN_KEY, -history, -1))
    )
    distances = sort_array(transform("costs", lambda earlier: F.abs(earlier - median)))
    return (
        days.dropna(subset="cost")
        .select(*CAMPAIGN_KEY, "date", cost, earlier_costs.alias("costs"))
        .withColumn("history_days", array_size("costs").cast("bigint"))
        .filter(col("history_days") >= min_history)
        .withColumn("median_cost", array_median("costs"))
        # As a generator of one row this is sorted once, not again for each use in the filter.
        .withColumn("distances", explode(array(distances)))
        .withColumn("mad", array_median("distances"))
        .filter((col("mad") > 0) & (F.abs(cost - median) > deviations * col("mad")))
        .withColumn("direction", when(cost > median, "SPIKE").otherwise("DROP"))
        .drop("costs", "distances")
    )


def spend_concentration(
    settings: DataFrame, customers: DataFrame, rates: DataFrame, core_share: float = 0.8
) -> DataFrame:
    """All campaigns by USD spend, marking as `core` those that make up the first `core_share`."""
    spend = settings.groupBy(*CAMPAIGN_KEY).agg(sum_micros("cost").alias("cost"))
    converted = attach_rates(spend, customers, rates).select(
        *CAMPAIGN_KEY, usd("cost").alias("cost_usd")
    )
    cost = col("cost_usd")
    campaigns = with_group_aggregates(
        converted.filter(cost > 0), ["account_id"], account_cost=F.sum(cost)
    )
    ranked = with_running_totals(
        campaigns,
        [],
        [cost.desc(), "campaign_id", "account_id"],
        campaigns=lit(1),
        cost=cost,
    )
    so_far = col("running_cost")
    overall = col("total_cost")
    return ranked.select(
        *CAMPAIGN_KEY,
        cost,
        col("running_campaigns").alias("place"),
        (cost / col("account_cost")).alias("account_share"),
        (so_far / overall).alias("cumulative_share"),
        (F.round((so_far - cost) / overall, 9) < core_share).alias("core"),
    )


def rate_validity_intervals(rate_history: DataFrame) -> DataFrame:
    """Each positive rate with the days on which it was the newest known: from, and until before."""
    in_order = Window.partitionBy("target_currency").orderBy("known_from")
    return (
        rate_history.filter(col("rate") > 0)
        .groupBy("target_currency", to_date("fetched_at").alias("known_from"))
        .agg(max_by("rate", "fetched_at").alias("known_rate"))
        .withColumn("known_until", lead("known_from").over(in_order))
    )


def spend_at_historical_rates(
    days: DataFrame, customers: DataFrame, rate_history: DataFrame, rates: DataFrame
) -> DataFrame:
    """Monthly spend at the rate known on each day, next to the same spend at the newest rate."""
    daily = (
        days.dropna(subset="cost")
        .groupBy("account_id", "date")
        .agg(sum_micros("cost").alias("cost"), count("*").alias("rows"))
    )
    in_force = expr(
        "currency_code = target_currency AND date >= known_from"
        " AND (known_until IS NULL OR date < known_until)"
    )
    with_currency = lookup_join(
        daily, customers.select("account_id", "currency_code"), "account_id"
    )
    monthly = (
        lookup_join(with_currency, rate_validity_intervals(rate_history), in_force)
        .groupBy("account_id", month_of("date").alias("month"), "currency_code")
        .agg(
            F.sum("cost").alias("cost"),
            F.sum(usd("cost", "known_rate")).alias("cost_usd_historical"),
            total(when(col("known_rate").isNull(), col("rows"))).alias("unrated_rows"),
        )
    )
    return attach_rates(monthly, customers, rates).select(
        "account_id",
        "month",
        "currency_code",
        units("cost").alias("cost_local"),
        "cost_usd_historical",
        "unrated_rows",
        usd("cost").alias("cost_usd_latest"),
    )
