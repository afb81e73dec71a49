"""Audit jobs that check best-practice compliance and prioritize accounts for review.

If `published_dir` points to the daily run's output, the jobs reuse its tables instead of recomputing them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import audits, history
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog

HISTORY_PERIOD = Period.for_run(DEFAULT_PERIOD.run_date, start=date(2024, 3, 11))


def audit_bid_changes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find bid target changes of over 15% made before a campaign reached 50 conversions."""
    return Catalog(spark, exports_dir).bid_changes


def audit_budget_floor(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Check whether each campaign's latest daily budget is at least 100 USD."""
    return Catalog(spark, exports_dir, published_dir, period).resume().budget_floor


def audit_lookalikes(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Check whether each campaign serves a lookalike audience."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    campaigns = catalog.settings.select(*CAMPAIGN_KEY).distinct()
    return audits.audit_lookalikes(campaigns, catalog.lookalike_campaigns)


def audit_creative_coverage(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Check whether each campaign uses both image and video, and has three creatives per main format."""
    return Catalog(spark, exports_dir, published_dir, period).resume().creative_checks


def audit_ad_group_coverage(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Report each ad group's shortfall against three distinct creatives per main format."""
    catalog = Catalog(spark, exports_dir)
    return audits.audit_ad_group_coverage(
        catalog.ads, catalog.video_assets, catalog.video_shapes
    )


def rank_accounts_bid_budget(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the bottom three accounts and the top account by bid, budget and lookalike compliance."""
    return (
        Catalog(spark, exports_dir, published_dir, period)
        .resume()
        .share_campaign_rows()
        .budget_ranking
    )


def rank_accounts_creative(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the bottom three accounts and the top account by creative coverage."""
    return Catalog(spark, exports_dir, published_dir, period).resume().creative_ranking


def best_covered_campaign(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the campaign with the best creative coverage, per account and overall."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return audits.best_covered_campaign(catalog.creative_checks)


def account_scorecard(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return one row per account with spend, adoption of each practice and measurement setup."""
    catalog = (
        Catalog(spark, exports_dir, published_dir, period)
        .resume()
        .share_campaign_rows()
    )
    return audits.account_scorecard(
        catalog.settings,
        catalog.budget_checks,
        catalog.creative_checks,
        catalog.dda_actions,
        catalog.customers,
        catalog.rates,
    )


def practice_adoption_history(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Publish `history/practice_adoption`: weekly point-in-time budget checks for each account.

    The audits are recomputed as of the run date and every seventh day back to the period's start.
    """
    catalog = Catalog(spark, exports_dir, out_dir, period)
    export_names = (
        "campaign_days",
        "audience_days",
        "ad_group_criteria",
        "ad_accounts",
        "rate_responses",
    )
    adoption = history.practice_adoption_history(
        *map(catalog.export, export_names), period
    )
    return catalog.store("history/practice_adoption", adoption)
