"""Intermediate tables behind the reports, for tracing how a report row was derived.

Unlike the reports, they also include campaigns and accounts that an unmatched join key would drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import campaigns, conversions, extracts, videos
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog
from adlantern.sources import responses


def campaign_targets(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the bid targets in effect on each campaign's latest day; `tcpa` is in micros."""
    return campaigns.campaign_targets(
        Catalog(spark, exports_dir, period=period).settings
    )


def channel_coverage(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the eligible channels for each campaign with serving ads."""
    return campaigns.channel_coverage(Catalog(spark, exports_dir).ads)


def daily_change_counts(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count recent edits per campaign and day, including those with no campaign or beyond the extract limit."""
    catalog = Catalog(spark, exports_dir, period=period)
    edits = extracts.filter_recent_edits(
        catalog.export("change_events"), catalog.scope, period.run_date
    )
    return campaigns.daily_change_counts(edits.withColumnRenamed("changed_at", "date"))


def distinct_video_lists(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the distinct ordered video lists across each campaign's ads."""
    return videos.distinct_video_lists(Catalog(spark, exports_dir).ads)


def parse_video_metadata(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return all valid video service responses, to trace when a video was added, changed or removed."""
    metadata = responses.parse_video_metadata(
        Catalog(spark, exports_dir).export("video_responses")
    )
    return videos.filter_valid_video_responses(metadata).distinct()


def latest_conversion_actions(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the conversion actions each account recorded on its latest day with conversion rows."""
    return conversions.latest_conversion_actions(
        Catalog(spark, exports_dir, period=period).actions
    )


def match_dda_actions(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the data-driven attribution (DDA) actions in use, which enable an account's attribution status."""
    catalog = Catalog(spark, exports_dir, period=period)
    latest_actions = conversions.latest_conversion_actions(catalog.actions)
    return conversions.match_dda_actions(latest_actions, catalog.dda_actions)
