"""Serves many dashboards from one daily run: each manager account gets the reports for its own accounts.

All deliveries share one table, so a new delivery replaces every manager's five reports atomically.
Each row is stored once with a route (the path of managers that receive it), so the table doesn't grow with
hierarchy depth. The table is partitioned by `shelf`: each partition holds one report for a hash bucket of
top-level managers, sorted by route. A manager therefore reads one contiguous range of one partition per
report, while a large partition is still written by many tasks.
"""

from __future__ import annotations

from math import ceil
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit, substring_index

from adlantern.operators.delivery import (
    route_reports_to_managers,
    delivery_routes,
    managers_on_route,
)
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, Catalog
from adlantern.plans.daily import publish_pending_tables
from adlantern.sources.tables import StoredTable

DELIVERED_REPORTS = (
    "campaign_data",
    "campaigns_assets_count",
    "account_conversion_action",
    "audience_performance",
    "assets_performance",
)
DELIVERIES_PATH = "deliveries/by_manager"
# This partition holds the route of each manager's own account instead of report data.
MANAGERS_PARTITION = "managers"

MANAGERS_PER_PARTITION = 32
MAX_PARTITIONS_PER_REPORT = 4096


def write_deliveries(
    accounts: DataFrame, out_dir: str, managers_per_shelf: int = MANAGERS_PER_PARTITION
) -> None:
    """Overwrite all deliveries with the currently published reports, routed by the `accounts` hierarchy."""
    spark = accounts.sparkSession
    reports = {
        name: StoredTable(spark, f"{out_dir}/{LOCATIONS[name]}").read()
        for name in DELIVERED_REPORTS
    }
    managers = accounts.filter("is_manager")
    routes = delivery_routes(accounts)
    num_buckets = (
        min(ceil(managers.count() / managers_per_shelf), MAX_PARTITIONS_PER_REPORT) or 1
    )
    partition_key = concat_ws(
        "-", "report", F.crc32(substring_index("route", "/", 1)) % num_buckets
    )
    deliveries = route_reports_to_managers(reports, accounts, routes).withColumn(
        "shelf", partition_key
    )
    manager_routes = routes.join(managers, "account_id", "left_semi").withColumn(
        "shelf", lit(MANAGERS_PARTITION)
    )
    deliveries = deliveries.unionByName(manager_routes, allowMissingColumns=True)
    _get_deliveries_table(spark, out_dir).replace(deliveries, shelves=num_buckets)


def read_delivery(
    spark: SparkSession, out_dir: str, manager_id: int
) -> dict[str, DataFrame]:
    """Return a manager's five reports keyed by name, with their full schemas and from a single snapshot.

    Requires only the output directory. Returns empty reports if `manager_id` is not a manager account.
    """
    table = _get_deliveries_table(spark, out_dir).snapshot()
    manager = (
        table.read([MANAGERS_PARTITION])
        .filter(col("account_id") == manager_id)
        .select("route")
        .first()
    )
    if manager is None:
        return {name: table.read([]).select(f"{name}.*") for name in DELIVERED_REPORTS}
    bucket = crc32(manager.route.partition("/")[0].encode()) % table.notes()["shelves"]
    return {
        name: table.read([f"{name}-{bucket}"])
        .filter(col("route").startswith(manager.route))
        .select(f"{name}.*")
        for name in DELIVERED_REPORTS
    }


def manager_report_delivery(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish pending reports, deliver them to the managers, and return totals by manager and report."""
    catalog = publish_pending_tables(Catalog(spark, exports_dir, out_dir, period))
    write_deliveries(catalog.export("ad_accounts"), catalog.out_dir)
    return (
        _get_deliveries_table(spark, catalog.out_dir)
        .read()
        .filter(col("shelf") != MANAGERS_PARTITION)
        .groupBy("route", "report", "account_id")
        .agg(count("*").alias("row_count"), F.sum("campaign_data.cost").alias("cost"))
        .withColumn("manager_id", explode(managers_on_route()))
        .groupBy("manager_id", "report")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("accounts"),
            F.sum("cost").alias("cost_usd"),
        )
    )


def _get_deliveries_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{out_dir}/{DELIVERIES_PATH}", "shelf", ["route", "account_id"]
    )
