"""Analysis jobs for image, video and text assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import asset_health, benchmarks, overlap
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog


def assets_to_refresh(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find assets with less than half the CTR of their campaign's other assets of the same type."""
    return asset_health.assets_to_refresh(
        Catalog(spark, exports_dir, period=period).asset_metrics
    )


def top_assets_per_account(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the three best-converting assets per account and asset type, with a preview."""
    return asset_health.top_assets_per_account(
        Catalog(spark, exports_dir, period=period).asset_metrics
    )


def asset_fatigue(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check whether each asset's CTR declined between its first and last two weeks in a campaign."""
    return asset_health.asset_fatigue(Catalog(spark, exports_dir).current("asset_days"))


def creative_format_performance(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the weekly performance of image, video and text formats across all accounts, in USD."""
    catalog = Catalog(spark, exports_dir, period=period)
    return asset_health.creative_format_performance(
        catalog.asset_metrics,
        catalog.video_assets,
        catalog.video_shapes,
        catalog.customers,
        catalog.rates,
    )


def unused_assets(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find images and videos in an account's library that none of its enabled ads uses."""
    catalog = Catalog(spark, exports_dir)
    return asset_health.unused_assets(
        catalog.export("ad_group_ads"),
        catalog.export("ad_assets"),
        catalog.current("asset_days"),
    )


def approx_active_assets(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct assets and campaigns served per trailing 28-day window from stored daily sketches."""
    catalog = Catalog(spark, exports_dir, out_dir)
    sketches = benchmarks.daily_activity_sketches(catalog.export("asset_days"))
    return benchmarks.estimate_active_assets(
        catalog.store("summaries/daily_activity", sketches)
    )


def approx_cpc_benchmarks(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate cost-per-click percentiles in USD by asset type and month."""
    catalog = Catalog(spark, exports_dir, period=period)
    return benchmarks.cpc_benchmarks(
        catalog.asset_metrics, catalog.customers, catalog.rates
    )


def approx_cloned_campaigns(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find campaigns within an account that use mostly the same media and could pool their budgets."""
    return overlap.find_near_duplicate_campaigns(
        Catalog(spark, exports_dir).export("ad_group_ads")
    )


def shared_video_clusters(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cluster campaigns connected by shared videos, to show which ones a creative refresh would affect."""
    catalog = Catalog(spark, exports_dir)
    return overlap.shared_video_clusters(catalog.ads, catalog.video_assets)
