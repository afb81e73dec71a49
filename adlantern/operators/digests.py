"""Digests: condensed versions of the budget and coverage reports, without ids, for the insight job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

# Human-readable aliases for the coverage report's count columns.
COUNT_COLUMN_ALIASES = {
    "dmaa_descriptions_count": "descriptions",
    "aga_headlines_count": "headlines",
    "dmaa_square_mkt_imgs_count": "square_images",
    "dmaa_mkt_imgs_count": "landscape_images",
    "dmaa_logo_imgs_count": "logos",
    "dmaa_portrait_mkt_imgs_count": "portrait_images",
    "landscape_video_count": "landscape_videos",
    "square_video_count": "square_videos",
    "portrait_video_count": "portrait_videos",
}


def budget_digest(campaign_data: DataFrame) -> DataFrame:
    """Aggregate the bid and budget report by campaign name, account name and date.

    Campaigns that share both names are merged. `cpa` is the mean target CPA, not the actual CPA.
    """
    return campaign_data.groupBy("campaign_name", "account_name", "date").agg(
        F.max("budget_amount").alias("budget_amount"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
        avg("tcpa").alias("cpa"),
    )


def sort_digest(digest: DataFrame) -> DataFrame:
    """Sort by date descending, then by account and campaign name so that one date can span multiple files."""
    return digest.orderBy(desc("date"), "account_name", "campaign_name")


def creative_digest(coverage_report: DataFrame) -> DataFrame:
    """Drop the coverage report's id columns and give its counts readable aliases, keeping every row."""
    return coverage_report.selectExpr(
        "campaign_name",
        "account_name",
        "has_product_feed",
        *(f"{column} AS {alias}" for column, alias in COUNT_COLUMN_ALIASES.items()),
        "has_image_plus_video",
    )
