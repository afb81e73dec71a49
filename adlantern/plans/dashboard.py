"""Exposes the published tables as temporary views for dashboard queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, Catalog
from adlantern.plans.daily import publish_pending_tables
from adlantern.plans.insights import INSIGHT_LOG, insights_daily_append
from adlantern.sources.tables import StoredTable, get_consistent_snapshot

# Maps each view to the columns that the summary in `dashboard_views` aggregates.
VIEWS = {
    "campaign_data": "account_id, date, cost",
    "campaigns_assets_count": "account_id, landscape_video_count AS landscape_videos",
    "account_conversion_action": "account_id",
    "audience_performance": "account_id, date, cost",
    "assets_performance": (
        "account_id, date, cost, IF(asset_type_inferred = 'HORIZONTAL VIDEO', 1, 0) AS landscape_videos"
    ),
    "insights": "date",
}


def register_views(spark: SparkSession, out_dir: str) -> list[str]:
    """Register a temporary view for each published table in `VIEWS` and return the view names.

    Requires only the output directory. The views are pinned to a consistent snapshot taken during this call,
    so they never expose a partial write, a provisional version, or only part of a day's reports. Call again
    to refresh them, or see `datasets.register_dataset` for persistent names that update automatically.
    """
    locations = LOCATIONS | {"insights": INSIGHT_LOG}
    tables = [StoredTable(spark, f"{out_dir}/{locations[name]}") for name in VIEWS]
    snapshots = dict(zip(VIEWS, get_consistent_snapshot(tables)))
    published = [name for name, snapshot in snapshots.items() if snapshot.exists()]
    for name in published:
        snapshots[name].read().createOrReplaceTempView(name)
    return published


def publish_dashboard_tables(catalog: Catalog) -> Catalog:
    """Publish the period's pending tables and append its insights unless they are already in the log."""
    log = publish_pending_tables(catalog).stored(INSIGHT_LOG)
    period = catalog.period
    if not log.exists() or log.read().filter(col("date") == period.run_date).isEmpty():
        insights_daily_append(
            catalog.spark, catalog.exports_dir, catalog.out_dir, period
        )
    log.confirm()
    return catalog


def dashboard_views(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish pending tables and insights, register their views, and summarise each view by account."""
    catalog = publish_dashboard_tables(Catalog(spark, exports_dir, out_dir, period))
    view_dfs = [
        spark.sql(f"SELECT '{name}' AS view_name, {VIEWS[name]} FROM {name}")
        for name in register_views(spark, catalog.out_dir)
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs)
        .groupBy("view_name", "account_id")
        .agg(
            count("*").alias("row_count"),
            F.max("date").alias("last_date"),
            *(F.sum(name).alias(name) for name in ("cost", "landscape_videos")),
        )
    )
