"""Daily pipeline that publishes extracts, exchange rates and patched reports from the raw exports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit, substring_index

from adlantern.functions import total
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import LOCATIONS, PATCHED_REPORTS, REPORTS, Catalog
from adlantern.plans.videos import patch_reports
from adlantern.session import run_concurrently
from adlantern.sources.column_checks import require_columns
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.tables import StoredTable

# Tables depend only on earlier stages, so the tables within a stage are built concurrently.
STAGES = (
    ("accounts",),
    (
        "asset_metrics",
        "audience_metrics",
        "settings",
        "actions",
        "changes",
        "ads",
        "criteria",
        "video_assets",
        "dda_actions",
        "customers",
        "exchange_rates",
    ),
    ("links", "video_aspect_ratio"),
    (
        "assets_performance",
        "audience_performance",
        "campaign_data",
        "account_conversion_action",
        "campaigns_assets_count",
    ),
)


def daily_refresh_run(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the tables that the dashboard reads and return each one's stored row and account counts.

    Nothing is written unless all exports have their required columns. Each table records its period in
    its metadata, so a restarted run resumes with the remaining tables. If every call to the rate
    service failed, the stored rates are retained and the reports use them.

    The six reports stay provisional until all are built and patched, then a single marker file commits them.
    An interrupted run leaves the dashboard on the last completed day, never on placeholders or mixed days.
    """
    return _get_table_counts(
        publish_pending_tables(Catalog(spark, exports_dir, out_dir, period))
    )


def publish_pending_tables(catalog: Catalog) -> Catalog:
    """Publish the tables that are not yet complete for the catalog's period."""
    spark = catalog.spark
    run_concurrently(
        spark, partial(require_columns, spark, catalog.exports_dir), EXPORTS
    )
    with catalog.resume().holding_back(REPORTS):
        for stage in STAGES:
            run_concurrently(spark, catalog.publish_once, stage)
        if pending := [
            name for name in PATCHED_REPORTS if not catalog.is_patched(name)
        ]:
            patch_reports(catalog, catalog.video_shapes, pending)
    # A run interrupted right after writing a non-report table leaves that table's catalog entries stale.
    non_report_tables = [
        catalog.stored(location)
        for name, location in LOCATIONS.items()
        if name not in REPORTS
    ]
    run_concurrently(spark, StoredTable.confirm, non_report_tables)
    return catalog


def _get_table_counts(catalog: Catalog) -> DataFrame:
    """Count rows and accounts per table, including empty tables. `links` is treated as part of `customers`."""
    dfs_by_location = {
        location: getattr(catalog, name)
        for name, location in LOCATIONS.items()
        if name != "links"
    }
    account_id_dfs = [
        df.selectExpr(
            f"'{location}' AS location",
            (
                "account_id"
                if "account_id" in df.columns
                else "CAST(NULL AS BIGINT) AS account_id"
            ),
            "1 AS rows",
        )
        for location, df in dfs_by_location.items()
    ]
    locations_df = catalog.spark.tvf.explode(lit(list(dfs_by_location))).toDF(
        "location"
    )
    return (
        reduce(DataFrame.union, account_id_dfs)
        .unionByName(locations_df, allowMissingColumns=True)
        .groupBy("location")
        .agg(
            total("rows").alias("row_count"),
            count_distinct("account_id").alias("account_count"),
        )
        .select(
            substring_index("location", "/", -1).alias("table_name"),
            substring_index("location", "/", 1).alias("layer"),
            "row_count",
            "account_count",
        )
        .sortWithinPartitions("layer", "table_name")
    )
