"""The creative coverage report: text, image and video asset counts per campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    explode,
    flatten,
    greatest,
)

from adlantern.functions import last_segment, total, yes_no
from adlantern.operators.accounts import attach_account_links
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.videos import VIDEO_COUNT_COLUMNS, video_orientation_counts

# Multi-asset ad array columns counted in the report. Text and logo assets of video ads are excluded.
COUNTED_ARRAY_COLUMNS = (
    "dmaa_descriptions",
    "aga_headlines",
    "dmaa_square_mkt_imgs",
    "dmaa_mkt_imgs",
    "dmaa_logo_imgs",
    "dmaa_portrait_mkt_imgs",
)
ASSET_COUNT_COLUMNS = (
    *(f"{name}_count" for name in COUNTED_ARRAY_COLUMNS),
    *VIDEO_COUNT_COLUMNS,
)

# All image and video arrays in the nested ad schema.
MEDIA_ARRAY_COLUMNS = (
    "multi_asset_ad.portrait_images",
    "multi_asset_ad.square_images",
    "multi_asset_ad.landscape_images",
    "multi_asset_ad.logo_images",
    "video_ad.videos",
    "video_ad.logo_images",
)


def explode_ad_media(nested_ads: DataFrame, *columns: str) -> DataFrame:
    """Explode exported ads into one row per image or video, with `asset_id` as a string."""
    media_arrays = array(*(f"{path}.asset" for path in MEDIA_ARRAY_COLUMNS))
    ad_assets = nested_ads.select(
        *columns, explode(flatten(array_compact(media_arrays))).alias("asset")
    )
    return ad_assets.dropna(subset="asset").select(
        *columns, last_segment("asset").alias("asset_id")
    )


def creative_counts(ads: DataFrame) -> DataFrame:
    """Count text and image assets per campaign, without deduplicating assets shared between ads."""
    return ads.groupBy(*CAMPAIGN_KEY, "campaign_name").agg(
        *(
            total(array_size(name)).alias(f"{name}_count")
            for name in COUNTED_ARRAY_COLUMNS
        )
    )


def uses_product_feed() -> Column:
    """Check that `shopping_disable_product_feed` is explicitly false and a merchant id is set."""
    return (
        ~col("shopping_disable_product_feed") & col("shopping_merchant_id").isNotNull()
    )


def flag_product_feed(campaign_days: DataFrame) -> DataFrame:
    """Return the distinct account name and `has_product_feed` pairs per `campaign_id`, across accounts."""
    return campaign_days.select(
        "campaign_id",
        "account_name",
        yes_no(uses_product_feed()).alias("has_product_feed"),
    ).distinct()


def flag_image_plus_video(counts: DataFrame) -> DataFrame:
    """Set `has_image_plus_video`. Square, logo and portrait images qualify; landscape images don't."""
    max_image_count = greatest(
        "dmaa_square_mkt_imgs_count",
        "dmaa_logo_imgs_count",
        "dmaa_portrait_mkt_imgs_count",
    )
    max_video_count = greatest(*VIDEO_COUNT_COLUMNS)
    return counts.withColumn(
        "has_image_plus_video", yes_no((max_image_count > 0) & (max_video_count > 0))
    )


def attach_campaign_context(
    counts: DataFrame, feed_flags: DataFrame, video_counts: DataFrame
) -> DataFrame:
    """Add feed flags and video counts. A campaign without daily rows is dropped."""
    return (
        counts.join(feed_flags, "campaign_id")
        .join(video_counts, "campaign_id", "left")
        .fillna(0, list(VIDEO_COUNT_COLUMNS))
    )


def campaigns_assets_count(
    ads: DataFrame, links: DataFrame, campaign_days: DataFrame, video_report: DataFrame
) -> DataFrame:
    """Return creative counts per campaign, with one row per historical name and feed setting.

    `video_report` has a placeholder aspect ratio, so every video counts as portrait until enrichment.
    """
    counts = attach_campaign_context(
        creative_counts(ads),
        flag_product_feed(campaign_days),
        video_orientation_counts(video_report, ["campaign_id"]),
    )
    return flag_image_plus_video(attach_account_links(counts, links, "inner")).select(
        "campaign_id",
        "campaign_name",
        "account_name",
        "has_product_feed",
        "account_id",
        "ocid",
        *ASSET_COUNT_COLUMNS,
        "has_image_plus_video",
    )
