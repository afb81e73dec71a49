"""Maintenance jobs that keep stored tables up to date between full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from adlantern.operators import edits
from adlantern.operators.rolling_window import advance_window, initialize_window
from adlantern.operators.versions import upsert_by_month
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, Catalog
from adlantern.sources.json_lines import load_json_exports
from adlantern.sources.rates import refresh_exchange_rates
from adlantern.sources.schemas import EXPORTS


def load_landed_export(
    spark: SparkSession, exports_dir: str, out_dir: str, export: str = "campaign_days"
) -> DataFrame:
    """Load new JSON lines from `<export>/fetch_date=<day>/` into `loaded/`, and return the quarantined rows.

    Once all exports are loaded, `loaded/` can be used as the exports directory for the batch jobs.
    """
    return load_json_exports(
        spark, f"{exports_dir}/{export}", out_dir, export
    ).quarantine


def exchange_rates_refresh(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored USD exchange rates from the rate service responses. Runs monthly."""
    catalog = Catalog(spark, exports_dir, out_dir)
    table = catalog.stored(LOCATIONS["exchange_rates"])
    return refresh_exchange_rates(catalog.export("rate_responses"), table)


def asset_days_upsert(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the asset export into `current/asset_days`, and sum that table up by account and day.

    Rows are merged in one batch per month of delivery. A later run merges only the months that are
    new or have changed, so one that stopped is finished by starting it again.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    table = catalog.stored("current/asset_days", "date")
    upsert_by_month(table, catalog.export("asset_days"), EXPORTS["asset_days"].key)
    return (
        table.read()
        .groupBy("account_id", "date")
        .agg(
            count("*").alias("row_count"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("impressions", "clicks", "cost", "conversions")
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def roll_report_window(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Advance the 90-day table `current/campaign_window` to the run date, and return the changes.

    The first run initializes the table as of the previous day, so the changes cover a single day.
    """
    catalog = Catalog(spark, exports_dir, out_dir, period)
    source_df = catalog.export("campaign_days")
    table = catalog.stored("current/campaign_window", "date")
    if not table.exists():
        initialize_window(table, source_df, period.days_ago(1))
    return advance_window(table, source_df, period.run_date)


def campaign_settings_history(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish `history/campaign_settings`: budgets and bid targets with their validity ranges."""
    catalog = Catalog(spark, exports_dir, out_dir)
    return catalog.store(
        "history/campaign_settings",
        edits.campaign_settings_history(catalog.campaign_days),
    )
