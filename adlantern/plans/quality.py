"""Data quality jobs that validate the exports the reports are built on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import quality
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog
from adlantern.sources.scratch import materialize


def missing_export_days(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the date ranges missing from each campaign's export, so they can be refetched."""
    catalog = Catalog(spark, exports_dir, period=period)
    return quality.missing_export_days(catalog.campaign_days, period.end)


def restatement_lag(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure how many days campaign metrics take to stabilize, to size the refresh lookback window."""
    catalog = Catalog(spark, exports_dir, period=period)
    return quality.restatement_lag(catalog.export("campaign_days"), period.end)


def cost_reconciliation(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the days on which audience-level costs don't sum to the campaign-level cost."""
    catalog = Catalog(spark, exports_dir)
    return quality.cost_reconciliation(
        catalog.campaign_days, catalog.current("audience_days")
    )


def export_integrity_checks(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Count the rows with broken links, and store their keys in `quality/integrity_failures`."""
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    check_results = materialize(
        quality.run_integrity_checks(
            catalog.settings,
            catalog.ads,
            catalog.audience_metrics,
            catalog.asset_metrics,
            catalog.video_assets,
            catalog.links,
            catalog.customers,
            catalog.rates,
        )
    )
    catalog.store(
        "quality/integrity_failures", quality.integrity_failures(check_results)
    )
    return quality.summarize_integrity_checks(check_results)
