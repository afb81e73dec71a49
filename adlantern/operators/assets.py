"""Asset performance report: metrics per campaign, asset and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from adlantern.functions import field_type, sum_micros
from adlantern.operators.accounts import attach_account_links, micros_to_units
from adlantern.operators.joins import lookup_join

# Dashboard display names for field types. Unmapped types are left unchanged.
TYPE_LABELS = {
    "SQUARE_MARKETING_IMAGE": "SQUARE IMAGE",
    "PORTRAIT_MARKETING_IMAGE": "VERTICAL IMAGE",
    "MARKETING_IMAGE": "HORIZONTAL IMAGE",
    "BUSINESS_NAME": "BUSINESS NAME",
    "UNKNOWN": "CALL TO ACTION",
}

# Thumbnail URL template for the video service; `{}` is the placeholder for the video id.
THUMBNAIL_URL = "http://thumbs.example/vi/{}/hqdefault.jpg"

_DETAILS = (
    "account_name",
    "campaign_id",
    "campaign_name",
    "date",
    "asset_id",
    "image_url",
    "asset_type_inferred",
)
_RESULTS = ("impressions", "clicks", "conversions", "conversions_value", "ctr")


def asset_totals(asset_metrics: DataFrame, assets: DataFrame) -> DataFrame:
    """Sum each asset's metrics across the ads that use it, and add its `video_id`.

    `asset_type_inferred` is replaced by the field type, and the source `ctr` is also summed as is.
    Metrics are counted once per matching row in `assets`, so an asset that two accounts list with
    the same video is double-counted; `export_integrity_checks` detects these cases.
    """
    totals = (
        asset_metrics.withColumn(
            "asset_type_inferred", field_type("asset_type_inferred")
        )
        .groupBy("account_id", *_DETAILS)
        .agg(
            *(F.sum(name).alias(name) for name in _RESULTS),
            sum_micros("cost").alias("cost"),
        )
    )
    listing_counts = assets.groupBy("asset_id", "video_id").agg(
        count("*").alias("listings")
    )
    multiplier = coalesce("listings", lit(1))
    return (
        lookup_join(totals, listing_counts, "asset_id")
        .withColumns({name: col(name) * multiplier for name in (*_RESULTS, "cost")})
        .drop("listings")
    )


def asset_preview_urls(
    totals: DataFrame, thumbnail_url: str = THUMBNAIL_URL
) -> DataFrame:
    """Set `image_url` to the thumbnail URL for video rows; null if the video is unknown."""
    prefix, _, suffix = thumbnail_url.partition("{}")
    thumbnail = concat(lit(prefix), "video_id", lit(suffix))
    is_video = col("asset_type_inferred") == "YOUTUBE_VIDEO"
    return totals.withColumn(
        "image_url", when(is_video, thumbnail).otherwise(col("image_url"))
    )


def label_asset_types(totals: DataFrame) -> DataFrame:
    """Replace the field types in `asset_type_inferred` with their display names."""
    return totals.replace(TYPE_LABELS, subset="asset_type_inferred")


def assets_performance(
    asset_metrics: DataFrame,
    assets: DataFrame,
    links: DataFrame,
    thumbnail_url: str = THUMBNAIL_URL,
) -> DataFrame:
    """Build the asset report for linked accounts. Cost stays in the account's currency."""
    totals = attach_account_links(asset_totals(asset_metrics, assets), links, "inner")
    labelled = label_asset_types(asset_preview_urls(totals, thumbnail_url))
    return micros_to_units(labelled, ["cost"]).select(
        "account_id", "ocid", *_DETAILS, *_RESULTS, "cost"
    )
