"""Weekly point-in-time replays of the bid, budget and lookalike audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    to_date,
    transform,
    when,
)

from adlantern.functions import usd
from adlantern.operators.audits import audit_bid_changes, meets_budget_floor
from adlantern.operators.campaigns import (
    CAMPAIGN_KEY,
    TCPA_FIELDS,
    TROAS_FIELDS,
    filter_lookalike_audiences,
)
from adlantern.operators.extracts import (
    flatten_campaign_days,
    is_enabled_lookalike,
    is_live,
    is_reported_channel,
)
from adlantern.operators.joins import lookup_join
from adlantern.operators.versions import get_latest_records
from adlantern.period import WINDOW_DAYS, Period
from adlantern.sources.responses import rate_snapshots, unpivot_rates
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.scratch import materialize

REPLAY_ACCOUNT_KEY = ("run_date", "account_id")
REPLAY_CAMPAIGN_KEY = ("run_date", *CAMPAIGN_KEY)


def get_weekly_as_of_versions(
    df: DataFrame, key_cols: Sequence[str], period: Period
) -> DataFrame:
    """Return the record versions that are current in at least one replay, with those replays' `run_dates`.

    Replays fall on the period's run date and every seventh day back to its start. Each sees only the
    rows fetched on or before its date, so a key's versions are sorted once for all replays.
    """
    max_weeks_ago = (period.run_date - period.start).days // 7
    weeks_ago = floor(date_diff(lit(period.run_date), to_date("fetched_at")) / 7).cast(
        "int"
    )
    visible_rows = df.withColumn("since", least(weeks_ago, lit(max_weeks_ago))).filter(
        "since >= 0"
    )
    valid_until = (
        lead("since", 1, -1).over(Window.partitionBy(*key_cols).orderBy("fetched_at"))
        + 1
    )
    run_dates = transform(
        sequence("since", "until"), lambda weeks: lit(period.run_date) - 7 * weeks
    )
    versions = get_latest_records(visible_rows, [*key_cols, "since"]).withColumn(
        "until", valid_until
    )
    return versions.select(*df.columns, run_dates.alias("run_dates"))


def practice_adoption_history(
    campaign_days: DataFrame,
    audience_days: DataFrame,
    criteria: DataFrame,
    accounts: DataFrame,
    rate_responses: DataFrame,
    period: Period,
) -> DataFrame:
    """Count the campaigns that followed each practice, and all three, per replay and account.

    `gained` and `lost` count campaigns that were also in the previous replay and have since become
    compliant or non-compliant. All inputs are raw exports, including superseded versions.
    """
    campaigns = materialize(_get_campaigns_per_replay(campaign_days, period))
    active_accounts = campaigns.filter("live").select(*REPLAY_ACCOUNT_KEY).distinct()
    currencies = active_accounts.join(
        accounts.select("account_id", "currency_code"), "account_id", "left"
    )
    rates = lookup_join(
        currencies,
        _get_rates_per_replay(rate_responses, period),
        ["run_date", "currency_code"],
    )
    lookalikes = _get_lookalikes_per_replay(
        audience_days, criteria, active_accounts, period
    )
    check_cols = ["steady_bids", "budget_passed", "lookalike_passed"]
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("run_date")
    is_consecutive_week = lag("run_date").over(campaign_window) == col("run_date") - 7
    return (
        lookup_join(campaigns.filter("reported"), rates, REPLAY_ACCOUNT_KEY, "inner")
        .join(lookalikes, ["run_date", "campaign_id"], "left")
        .withColumn("budget_passed", meets_budget_floor(usd("budget_amount")))
        .fillna(False, check_cols)
        .withColumn("compliant", least(*check_cols))
        .withColumn(
            "was_compliant",
            when(is_consecutive_week, lag("compliant").over(campaign_window)),
        )
        .groupBy(*REPLAY_ACCOUNT_KEY)
        .agg(
            count("*").alias("campaigns"),
            *(count_if(name).alias(name) for name in (*check_cols, "compliant")),
            expr("count_if(compliant AND NOT was_compliant) AS gained"),
            expr("count_if(was_compliant AND NOT compliant) AS lost"),
        )
    )


def _explode_run_dates(versions: DataFrame) -> DataFrame:
    return versions.withColumn("run_date", explode("run_dates")).drop("run_dates")


def _in_replay_window() -> Column:
    return date_diff("run_date", "date").between(1, WINDOW_DAYS)


def _get_campaigns_per_replay(campaign_days: DataFrame, period: Period) -> DataFrame:
    """Return the budget and the `live`, `reported` and `steady_bids` flags per replay and campaign."""
    fact_cols = (
        "date",
        "fetched_at",
        "channel_type",
        "campaign_status",
        "budget_amount",
        "conversions",
    )
    projected = flatten_campaign_days(campaign_days).select(
        *CAMPAIGN_KEY, *fact_cols, *TROAS_FIELDS, *TCPA_FIELDS
    )
    versions = materialize(
        get_weekly_as_of_versions(
            projected, EXPORTS["campaign_days"].key, period
        ).filter(is_reported_channel())
    )
    # Repartition by campaign before exploding to avoid shuffling the per-replay copies.
    daily_rows = _explode_run_dates(versions.repartition("campaign_id"))
    bid_violations = (
        audit_bid_changes(daily_rows, campaign=REPLAY_CAMPAIGN_KEY)
        .select(*REPLAY_CAMPAIGN_KEY)
        .distinct()
    )
    return (
        daily_rows.groupBy(*REPLAY_CAMPAIGN_KEY)
        .agg(
            bool_or(is_live()).alias("live"),
            bool_or(_in_replay_window()).alias("reported"),
            max_by("budget_amount", when(_in_replay_window(), col("date"))).alias(
                "budget_amount"
            ),
        )
        .join(
            bid_violations.withColumn("steady_bids", lit(False)),
            list(REPLAY_CAMPAIGN_KEY),
            "left",
        )
        .fillna({"steady_bids": True})
    )


def _get_rates_per_replay(responses: DataFrame, period: Period) -> DataFrame:
    snapshots = rate_snapshots(responses)
    latest = _explode_run_dates(
        get_weekly_as_of_versions(snapshots.drop("quotes"), ["base_currency"], period)
    )
    return (
        unpivot_rates(snapshots, iso_only=False)
        .join(latest.select("fetched_at", "run_date"), "fetched_at")
        .groupBy("run_date", col("target_currency").alias("currency_code"))
        .agg(F.max("rate").alias("rate"))
    )


def _get_lookalikes_per_replay(
    audience_days: DataFrame,
    criteria: DataFrame,
    active_accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Return, per replay, the campaigns that served a lookalike audience of any account active in that replay."""
    lookalikes = (
        criteria.filter(is_enabled_lookalike())
        .select("account_id", "criterion_id")
        .distinct()
    )
    active_criteria = (
        lookup_join(lookalikes, active_accounts, "account_id", "inner")
        .select("run_date", "criterion_id")
        .distinct()
    )
    versions = get_weekly_as_of_versions(
        filter_lookalike_audiences(audience_days, lookalikes),
        EXPORTS["audience_days"].key,
        period,
    )
    served = _explode_run_dates(versions.filter(is_live())).filter(_in_replay_window())
    served = served.select(*REPLAY_CAMPAIGN_KEY, "criterion_id").distinct()
    for allowed_keys in (active_accounts, active_criteria):
        served = lookup_join(served, allowed_keys, allowed_keys.columns, "left_semi")
    return served.select(
        "run_date", "campaign_id", lit(True).alias("lookalike_passed")
    ).distinct()
