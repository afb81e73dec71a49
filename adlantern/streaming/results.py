"""Streaming jobs for daily campaign and audience results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, try_multiply

from adlantern.functions import total, units, week_of
from adlantern.operators.accounts import convert_currency
from adlantern.operators.campaigns import flag_budget_limited, resolve_bid_targets
from adlantern.operators.extracts import flatten_campaign_days
from adlantern.operators.ranking import first_per_group
from adlantern.operators.versions import distinct_partitions
from adlantern.plans.catalog import Catalog
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.streams import process_available_batches, stream_table
from adlantern.streaming.buckets import with_bucket
from adlantern.streaming.weekly import maintain_weekly_aggregates

AUDIENCE_METRICS = ("impressions", "clicks", "cost", "conversions", "vt_conversions")
# The ads service may spend up to this multiple of the daily budget; anything higher is an incident.
OVERSPEND_FACTOR = 2


def stream_campaign_state(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest record per campaign, with its USD budget, bid targets and budget-limited flag.

    A late-arriving row for an earlier date never overwrites a row for a later date.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    campaign_days = flatten_campaign_days(
        stream_table(spark, exports_dir, "campaign_days", files_per_batch)
    )
    campaign_stream = with_bucket(
        flag_budget_limited(resolve_bid_targets(campaign_days)), "campaign_id"
    ).select(
        "campaign_id",
        "account_id",
        "date",
        "campaign_name",
        "campaign_status",
        col("budget_amount").cast("double").alias("budget_usd"),
        "troas",
        units("tcpa").alias("tcpa"),
        "is_limited_by_budget",
        "fetched_at",
        "bucket",
    )
    accounts = catalog.export("ad_accounts")
    rates = catalog.rates
    state_table = catalog.stored("streams/campaign_state/result", "bucket").create(
        campaign_stream.schema
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["campaign_id"], [desc("date"), desc("fetched_at")])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_buckets := distinct_partitions(batch_df, "bucket"):
            updates = convert_currency(
                get_latest_records(batch_df), accounts, rates, ["budget_usd"]
            )
            state_table.replace_partitions(
                get_latest_records(
                    state_table.read(affected_buckets).unionByName(updates)
                ),
                affected_buckets,
            )

    process_available_batches(
        campaign_stream,
        process_batch,
        f"{catalog.out_dir}/streams/campaign_state/progress",
    )
    return state_table.read().drop("fetched_at", "bucket")


def stream_audience_totals(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly totals per account and audience type. Restated rows replace their previous values."""
    key_cols = EXPORTS["audience_days"].key
    audience_days = stream_table(
        spark, exports_dir, "audience_days", files_per_batch
    ).select(
        *key_cols,
        "account_id",
        "audience_type",
        *AUDIENCE_METRICS,
        "fetched_at",
        week_of("date").alias("week"),
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("account_id", "audience_type", "week").agg(
            count("*").alias("row_count"),
            *(total(metric).alias(metric) for metric in AUDIENCE_METRICS),
        )

    stream_dir = (
        f"{Catalog(spark, exports_dir, out_dir).out_dir}/streams/audience_totals"
    )
    return maintain_weekly_aggregates(
        audience_days, key_cols, aggregate_metrics, stream_dir
    )


def stream_overspend_alerts(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per campaign and day, from the first version whose cost exceeds twice the budget.

    The alerts table is append-only: restating a day neither duplicates nor retracts its alert. Files
    may arrive out of fetch order, so batches only stage candidates. The earliest candidate per
    campaign and day is appended once all available files have been processed.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    key_cols = list(EXPORTS["campaign_days"].key)
    cost = col("cost")
    budget = col("budget_amount")
    overspend_stream = (
        stream_table(spark, exports_dir, "campaign_days", files_per_batch)
        .filter((budget > 0) & (cost > try_multiply(budget, lit(OVERSPEND_FACTOR))))
        .select(
            *key_cols,
            "account_id",
            col("fetched_at").alias("alerted_at"),
            budget,
            cost,
            (cost / budget).alias("overspend_ratio"),
            week_of("date").alias("week"),
        )
    )
    alerts_table = catalog.stored("streams/overspend_alerts/result", "week").create(
        overspend_stream.schema
    )
    staging_table = catalog.stored("streams/overspend_alerts/candidates").create(
        overspend_stream.schema
    )
    checkpoint_dir = f"{catalog.out_dir}/streams/overspend_alerts/progress"
    process_available_batches(
        overspend_stream,
        lambda batch_df, _batch_id: staging_table.append(batch_df),
        checkpoint_dir,
    )
    candidates = staging_table.read()
    if weeks := distinct_partitions(candidates, "week"):
        alerts_table.append(
            first_per_group(candidates, key_cols, ["alerted_at"]).join(
                alerts_table.read(weeks), key_cols, "left_anti"
            )
        )
        staging_table.clear()
    return alerts_table.read().drop("week")
