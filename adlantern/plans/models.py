"""ML jobs. Predictions cover the most recent complete days, so they can be evaluated against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adlantern.models import (
    budget_risk,
    click_rate,
    forecast,
    lift,
    recommendations,
    response,
    segments,
)
from adlantern.operators.extracts import filter_enabled_lookalikes, extract_ads
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog


def spend_forecast(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast each campaign's daily spend for the last full week from the preceding weeks."""
    catalog = Catalog(spark, exports_dir, period=period)
    return forecast.spend_forecast(
        catalog.campaign_days, known_through=period.days_ago(8)
    )


def asset_ctr_model(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Predict each asset's CTR for the last two weeks from the preceding days."""
    catalog = Catalog(spark, exports_dir, period=period)
    return click_rate.asset_ctr_model(
        catalog.current("asset_days"), known_through=period.days_ago(15)
    )


def budget_limit_risk(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Predict the risk of being budget-limited one week ahead, for the latest week with known outcomes."""
    catalog = Catalog(spark, exports_dir, period=period)
    return budget_risk.budget_limit_risk(
        catalog.campaign_days,
        learn_through=period.days_ago(22),
        first=period.days_ago(14),
        last=period.days_ago(8),
    )


def best_practice_lift(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the reduction in cost per conversion associated with each best practice, all else equal."""
    catalog = Catalog(spark, exports_dir, period=period)
    campaigns = lift.campaign_practices(
        catalog.reported_days,
        extract_ads(
            catalog.export("ad_group_ads"), catalog.scope, lift.AD_FORMAT_FIELDS
        ),
        filter_enabled_lookalikes(catalog.export("ad_group_criteria"), catalog.scope),
        catalog.customers,
        catalog.rates,
    )
    return lift.best_practice_lift(campaigns)


def spend_response_curves(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the effect of a 20% spend increase on each campaign, using complete days only."""
    catalog = Catalog(spark, exports_dir, period=period)
    return response.spend_response_curves(
        catalog.campaign_days.filter(col("date") <= period.end)
    )


def account_segments(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Cluster accounts into five segments by size, performance and budget pressure."""
    catalog = Catalog(spark, exports_dir, period=period)
    features = segments.account_features(
        catalog.settings, catalog.customers, catalog.rates
    )
    return segments.account_segments(features)


def audience_recommendations(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Recommend ten interest audiences per account, based on what similar accounts target."""
    catalog = Catalog(spark, exports_dir)
    return recommendations.audience_recommendations(catalog.export("ad_group_criteria"))
