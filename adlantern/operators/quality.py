"""Data quality checks on the exports: date gaps, late data, cost reconciliation and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import field_type, total
from adlantern.operators.accounts import attach_account_links, attach_rates
from adlantern.operators.campaigns import CAMPAIGN_KEY, campaign_date_window
from adlantern.operators.joins import lookup_join

INTEGRITY_CHECKS = (
    "no_link",
    "no_rate",
    "renamed",
    "ad_without_campaign",
    "audience_without_ad",
    "asset_listed_twice",
    "video_without_asset",
)


def missing_export_days(campaign_days: DataFrame, end: date) -> DataFrame:
    """Find missing date ranges between a campaign's rows, and after its last row if still enabled."""
    next_date = col("next_date")
    return (
        campaign_days.filter(col("date") <= end)
        .withColumn("next_date", lead("date").over(campaign_date_window()))
        .filter(next_date.isNotNull() | (col("campaign_status") == "ENABLED"))
        .withColumn("gap_end", coalesce(date_sub(next_date, 1), lit(end)))
        .select(
            *CAMPAIGN_KEY,
            date_add("date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "date").cast("bigint").alias("missing_days"),
            when(next_date.isNull(), "TAIL").otherwise("HOLE").alias("gap_kind"),
        )
        .filter(col("missing_days") > 0)
    )


def restatement_lag(
    campaign_versions: DataFrame, end: date, max_lag: int = 30
) -> DataFrame:
    """Measure the completeness of campaign metrics 1 to `max_lag` days after their date.

    `campaign_versions` holds every fetched version. Only dates at least `max_lag` days before `end`
    are included. Each version is current for a range of lags; ranges are aggregated before exploding.
    """
    key_cols = ("campaign_id", "date")
    age = least(
        greatest(datediff(to_date("fetched_at"), "date"), lit(1)), lit(max_lag + 1)
    )
    age_window = Window.partitionBy(*key_cols).orderBy("age")
    unbounded_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_ranges = (
        campaign_versions.filter(col("date") <= end - timedelta(max_lag))
        .groupBy(*key_cols, age.alias("age"))
        .agg(
            *(
                max_by(name, "fetched_at").alias(name)
                for name in ("channel_type", "conversions")
            )
        )
        .withColumn("next_age", lead("age").over(age_window))
        .withColumn("channel_type", last("channel_type").over(unbounded_window))
        .groupBy("channel_type", "age", "next_age")
        .agg(count("*").alias("keys"), F.sum("conversions").alias("conversions"))
    )
    lag = col("lag_days")
    key_count = col("keys")
    conversions = col("conversions")
    is_final = col("next_age").isNull()
    is_current = (col("age") <= lag) & (is_final | (lag < col("next_age")))
    return (
        lag_ranges.withColumn("lag_days", explode(sequence(lit(1), lit(max_lag))))
        .groupBy("channel_type", "lag_days")
        .agg(
            total(when(is_final, key_count)).alias("total_keys"),
            total(when(is_current, key_count)).alias("arrived_keys"),
            total(when(is_current & is_final, key_count)).alias("settled_keys"),
            total(when(is_current, conversions)).alias("known_conversions"),
            total(when(is_final, conversions)).alias("final_conversions"),
        )
        .withColumn(
            "completeness", try_divide("known_conversions", "final_conversions")
        )
    )


def cost_reconciliation(
    campaign_days: DataFrame, audience_days: DataFrame
) -> DataFrame:
    """Find days where a campaign's cost differs from the sum of its audience costs, in exact micros."""
    key_cols = (*CAMPAIGN_KEY, "date")
    campaign_costs = campaign_days.select(
        *key_cols, zeroifnull("cost").alias("campaign_cost")
    )
    audience_costs = audience_days.select(
        *key_cols, zeroifnull("cost").alias("audience_cost")
    )
    finding = (
        when(col("campaign_cost").isNull(), "NO_CAMPAIGN_ROW")
        .when(col("audience_cost").isNull(), "NO_AUDIENCE_ROWS")
        .when(col("difference") > 0, "UNATTRIBUTED")
        .otherwise("OVERCOUNTED")
    )
    return (
        campaign_costs.unionByName(audience_costs, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.sum("campaign_cost").alias("campaign_cost"),
            F.sum("audience_cost").alias("audience_cost"),
            (total("campaign_cost") - total("audience_cost")).alias("difference"),
            count("audience_cost").alias("audience_rows"),
        )
        .filter(col("difference") != 0)
        .withColumn("finding", finding)
    )


def run_integrity_checks(
    settings: DataFrame,
    ads: DataFrame,
    audiences: DataFrame,
    asset_metrics: DataFrame,
    assets: DataFrame,
    links: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Run the `INTEGRITY_CHECKS` for bad references that cause dropped rows, duplicates or nulls in reports.

    Failures are identified by `check_name`, `account_id` and `row_key`. Each check's passing rows are
    aggregated into one row with a null key. `rows` is the number of input rows per result.
    """
    campaigns = settings.groupBy(*CAMPAIGN_KEY).agg(
        count_distinct(struct("account_name", "campaign_name")).alias("names")
    )
    ad_counts = ads.groupBy("ag_id").agg(count("*").alias("ads"))
    asset_counts = assets.groupBy("asset_id").agg(count("*").alias("listings"))
    enriched_campaigns = attach_rates(
        attach_account_links(campaigns, links), customers, rates
    )
    asset_rows = asset_metrics.withColumnRenamed("asset_type_inferred", "resource_name")
    is_video = field_type("resource_name") == "YOUTUBE_VIDEO"
    check_results = [
        _evaluate_checks(
            lookup_join(settings, enriched_campaigns, CAMPAIGN_KEY),
            ("campaign_id", "date"),
            no_link=col("ocid").isNull(),
            no_rate=col("rate").isNull(),
            renamed=col("names") > 1,
        ),
        _evaluate_checks(
            lookup_join(ads, campaigns, CAMPAIGN_KEY),
            ("aga_id", "ag_id"),
            ad_without_campaign=col("names").isNull(),
        ),
        _evaluate_checks(
            lookup_join(audiences, ad_counts, "ag_id"),
            ("ag_id", "criterion_id", "date"),
            audience_without_ad=col("ads").isNull(),
        ),
        _evaluate_checks(
            lookup_join(asset_rows, asset_counts, "asset_id"),
            ("resource_name", "date"),
            asset_listed_twice=col("listings") > 1,
            video_without_asset=is_video & col("listings").isNull(),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, check_results)
        .groupBy("check_name", "account_id", "row_key")
        .agg(count("*").alias("rows"))
    )


def _evaluate_checks(
    df: DataFrame, key_cols: Sequence[str], **failure_conditions: Column
) -> DataFrame:
    failed = col("failed")
    return (
        df.withColumns(failure_conditions)
        .unpivot(
            ["account_id", *key_cols], list(failure_conditions), "check_name", "failed"
        )
        .select(
            "check_name",
            when(failed, col("account_id")).alias("account_id"),
            when(failed, to_json(struct(*key_cols))).alias("row_key"),
        )
    )


def integrity_failures(check_results: DataFrame) -> DataFrame:
    """Return the check name, account and JSON row key of each failure."""
    return check_results.dropna(subset="row_key").drop("rows")


def summarize_integrity_checks(check_results: DataFrame) -> DataFrame:
    """Return one summary row per check, including checks with no input rows."""
    all_checks = check_results.sparkSession.tvf.explode(
        lit(list(INTEGRITY_CHECKS))
    ).toDF("check_name")
    return (
        check_results.unionByName(all_checks, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            total("rows").alias("checked_rows"),
            count("account_id").alias("failed_rows"),
            count_distinct("account_id").alias("failed_accounts"),
        )
    )
