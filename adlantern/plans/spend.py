"""Analyses of spend, budgets and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adlantern.operators import budgets, edits, hierarchy, spend
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog
from adlantern.sources.responses import rate_snapshots, unpivot_rates


def practice_performance_cube(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute spend and cost per conversion for every combination of four campaign settings."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return spend.practice_performance_cube(catalog.campaign_data)


def account_period_comparison(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compare each account's last 28 days with the previous 28 days."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return spend.account_period_comparison(
        catalog.settings, catalog.customers, catalog.rates, period.end
    )


def rolling_campaign_kpis(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compute each campaign's trailing 7-day and 28-day cost, cost per conversion and ROAS."""
    return spend.rolling_campaign_kpis(Catalog(spark, exports_dir).campaign_days)


def target_attainment(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Report whether each campaign meets its latest bid targets."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return spend.target_attainment(catalog.settings)


def spend_anomalies(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the completed days whose spend is an outlier against the campaign's recent baseline."""
    catalog = Catalog(spark, exports_dir, period=period)
    return spend.spend_anomalies(
        catalog.campaign_days.filter(col("date") <= period.end)
    )


def spend_concentration(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Rank all campaigns by USD spend, and flag those that make up the first 80% of cumulative spend."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return spend.spend_concentration(catalog.settings, catalog.customers, catalog.rates)


def spend_at_historical_rates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compare monthly spend at historical daily exchange rates with spend at the reports' latest rate."""
    catalog = Catalog(spark, exports_dir)
    rate_history = unpivot_rates(
        rate_snapshots(catalog.export("rate_responses")), iso_only=False
    )
    return spend.spend_at_historical_rates(
        catalog.campaign_days,
        catalog.export("ad_accounts"),
        rate_history,
        catalog.rates,
    )


def budget_pacing(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compute each campaign's monthly budget utilization and how often it overspent."""
    return budgets.budget_pacing(Catalog(spark, exports_dir).campaign_days)


def budget_limited_streaks(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each streak of consecutive days on which a campaign was limited by budget."""
    return budgets.budget_limited_streaks(Catalog(spark, exports_dir).campaign_days)


def budget_reallocation(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Reallocate each account's current total budget by conversions, subject to the 100 USD floor."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return budgets.budget_reallocation(
        catalog.reported_days, catalog.customers, catalog.rates, period.end
    )


def learning_period_progress(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Report when each campaign reached 50 conversions, the cost to get there and the number of edits."""
    catalog = Catalog(spark, exports_dir)
    return edits.learning_period_progress(
        catalog.campaign_days, catalog.current("change_events")
    )


def edit_impact(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compare campaign spend and cost per conversion in the weeks before and after each edit day."""
    catalog = Catalog(spark, exports_dir)
    return edits.edit_impact(catalog.campaign_days, catalog.current("change_events"))


def approx_heavy_editors(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find the accounts and tools that generate most change events, and so may hit the service's limit."""
    return edits.find_frequent_editors(
        Catalog(spark, exports_dir).current("change_events")
    )


def manager_account_tree(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each manager's descendant accounts, to show the scope of a run for that manager."""
    return hierarchy.manager_account_tree(
        Catalog(spark, exports_dir).export("ad_accounts")
    )


def manager_spend_rollup(
    spark: SparkSession,
    exports_dir: str,
    published_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Roll up USD spend, conversions and budget-limited campaigns through the manager hierarchy."""
    catalog = Catalog(spark, exports_dir, published_dir, period).resume()
    return hierarchy.manager_spend_rollup(
        catalog.export("ad_accounts"), catalog.settings, catalog.rates
    )
