"""Extract jobs. Each overwrites one flat table under `raw/` and returns the published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog


def discover_accounts(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Find accounts with a live campaign on the reported channel. Every extract is scoped to these."""
    return Catalog(spark, exports_dir, out_dir, period).publish("accounts")


def extract_campaign_settings(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract daily budgets, bid targets, feed settings and metrics, including paused campaigns."""
    return Catalog(spark, exports_dir, out_dir, period).publish("settings")


def extract_ads(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract the enabled ads of live campaigns, with their creative lists and channel controls."""
    return Catalog(spark, exports_dir, out_dir, period).publish("ads")


def extract_lookalike_criteria(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract each ad group's enabled lookalike audiences, with their list IDs."""
    return Catalog(spark, exports_dir, out_dir, period).publish("criteria")


def extract_asset_metrics(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract daily metrics per asset and ad, keeping only rows that incurred a cost."""
    return Catalog(spark, exports_dir, out_dir, period).publish("asset_metrics")


def extract_video_assets(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract each account's video assets, with their video IDs."""
    return Catalog(spark, exports_dir, out_dir, period).publish("video_assets")


def extract_audience_metrics(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract daily metrics per audience and ad group for live campaigns."""
    return Catalog(spark, exports_dir, out_dir, period).publish("audience_metrics")


def extract_conversion_actions(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract daily conversions by action and category for live campaigns."""
    return Catalog(spark, exports_dir, out_dir, period).publish("actions")


def extract_dda_actions(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract the enabled conversion actions that use data-driven attribution."""
    return Catalog(spark, exports_dir, out_dir, period).publish("dda_actions")


def extract_change_events(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract the last 28 days of change events for live campaigns, up to the latest 10,000 per account."""
    return Catalog(spark, exports_dir, out_dir, period).publish("changes")


def extract_customers(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract each active account's name, currency and settings. Also overwrites the `links` table."""
    catalog = Catalog(spark, exports_dir, out_dir, period)
    customers = catalog.publish("customers")
    catalog.publish("links")
    return customers


def extract_account_links(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract the ID used for dashboard deep links, for each active account that has one."""
    return Catalog(spark, exports_dir, out_dir, period).publish("links")
