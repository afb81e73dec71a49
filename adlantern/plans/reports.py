"""Report jobs. Each fully overwrites a table under `reports/` and returns the published result.

The two reports with video placeholders are provisional: readers see the last enriched version until a
video job has enriched the new one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from adlantern.functions import month_of
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.joins import lookup_join
from adlantern.operators.masking import mask_names
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, Catalog
from adlantern.session import run_concurrently
from adlantern.sources.rates import RATE_COLUMNS

BACKFILL_PERIOD = Period.for_run(DEFAULT_PERIOD.run_date, start=date(2024, 3, 1))


def campaign_data(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish daily campaign budget and cost in USD, with bid targets, edits and best-practice flags."""
    return Catalog(spark, exports_dir, out_dir, period).publish("campaign_data")


def report_with_stored_rates(
    spark: SparkSession, exports_dir: str, out_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the bid and budget report using the monthly job's stored rates, and return each row's rate.

    Rate service responses are not read. Rows without a stored rate are kept, with null amounts.
    """
    catalog = Catalog(spark, exports_dir, out_dir, period)
    catalog.rates = (
        catalog.stored(LOCATIONS["exchange_rates"]).create(RATE_COLUMNS).read()
    )
    rates = catalog.rates.selectExpr(
        "target_currency AS currency_code", "rate", "date AS rate_date"
    )
    account_rates = lookup_join(
        catalog.customers.select("account_id", "currency_code"), rates, "currency_code"
    )
    report = lookup_join(catalog.publish("campaign_data"), account_rates, "account_id")
    return report.select("date", *CAMPAIGN_KEY, *rates.columns, "budget_amount", "cost")


def video_aspect_ratio(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the videos in each campaign's distinct video lists, with a placeholder aspect ratio."""
    return Catalog(spark, exports_dir, out_dir, period).publish("video_aspect_ratio")


def campaigns_assets_count(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish text, image and video counts per campaign, before video enrichment."""
    return Catalog(spark, exports_dir, out_dir, period).publish(
        "campaigns_assets_count"
    )


def account_conversion_action(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish each account's latest conversion actions and whether its measurement setup is complete."""
    return Catalog(spark, exports_dir, out_dir, period).publish(
        "account_conversion_action"
    )


def audience_performance(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish performance metrics per campaign, audience and day."""
    return Catalog(spark, exports_dir, out_dir, period).publish("audience_performance")


def assets_performance(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish metrics per campaign, asset and day, with a label and a preview, before video enrichment."""
    return Catalog(spark, exports_dir, out_dir, period).publish("assets_performance")


def backfill_campaign_data(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = BACKFILL_PERIOD,
) -> DataFrame:
    """Backfill the bid and budget report over a longer period, and aggregate it by account and month.

    `period` provides the start and end dates, and rejects a start after the end. The report is
    replaced atomically, so an interrupted backfill leaves the previous version in place.
    """
    report = campaign_data(spark, exports_dir, out_dir, period)
    return report.groupBy("account_id", month_of("date").alias("month")).agg(
        count_distinct("campaign_id").alias("campaigns"),
        count("*").alias("campaign_days"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
        F.sum("change_count_by_date").alias("changes"),
        count_if(col("has_lookalike_audience") == "YES").alias("lookalike_days"),
        count_if(col("is_limited_by_budget") == "YES").alias("limited_days"),
    )


def mask_demo_reports(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish four reports under `demo/` with masked names, and return the audience report.

    Reports already published for the period are reused; the others are built first.
    """
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    catalog.share("settings", "ads", "audience_metrics")
    reports = {
        "campaign_data": catalog.campaign_data,
        "campaigns_assets_count": catalog.enriched_counts,
        "account_conversion_action": catalog.account_conversion_action,
        "audience_performance": catalog.audience_performance,
    }
    tables = {name: catalog.stored(f"demo/{name}") for name in reports}
    run_concurrently(
        spark, lambda name: tables[name].replace(mask_names(reports[name])), reports
    )
    return tables["audience_performance"].read()
