"""Enrichment of the coverage and asset reports with actual video aspect ratios.

Both updates are idempotent and preserve the report's rows and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from adlantern.functions import numeric_id
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.creatives import flag_image_plus_video
from adlantern.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from adlantern.operators.videos import (
    VIDEO_COUNT_COLUMNS,
    attach_aspect_ratios,
    classify_video_orientation,
    explode_ad_videos,
    lookup_first_video,
    video_orientation_counts,
)
from adlantern.sources.scratch import materialize


def slot_ratios(
    ads: DataFrame, assets: DataFrame, video_metadata: DataFrame
) -> DataFrame:
    """Return one row per video reference in each ad, with the video's aspect ratio."""
    return attach_aspect_ratios(
        lookup_first_video(explode_ad_videos(ads), assets), video_metadata
    )


def get_asset_aspect_ratios(
    ads: DataFrame, assets: DataFrame, video_metadata: DataFrame
) -> DataFrame:
    """Return the aspect ratio of each distinct video asset used by an ad."""
    video_asset_ids = explode_ad_videos(ads).select("asset_id").distinct()
    return attach_aspect_ratios(
        lookup_first_video(video_asset_ids, assets), video_metadata
    )


def apply_video_counts(
    coverage_report: DataFrame, orientation_counts: DataFrame
) -> DataFrame:
    """Replace the coverage report's video counts, defaulting to 0 for campaigns without videos."""
    video_counts = orientation_counts.select(*CAMPAIGN_KEY, *VIDEO_COUNT_COLUMNS)
    updated_df = coverage_report.drop(*VIDEO_COUNT_COLUMNS).join(
        video_counts, list(CAMPAIGN_KEY), "left"
    )
    return flag_image_plus_video(
        updated_df.fillna(0, list(VIDEO_COUNT_COLUMNS))
    ).select(*coverage_report.columns)


def relabel_video_assets(asset_report: DataFrame, video_ratios: DataFrame) -> DataFrame:
    """Set `asset_type_inferred` to the orientation on every row of an asset that any ad uses as a video."""
    asset_ratios = video_ratios.groupBy(numeric_id("asset_id").alias("asset_id")).agg(
        F.max("aspect_ratio").alias("aspect_ratio")
    )
    return (
        lookup_join(asset_report, classify_video_orientation(asset_ratios), "asset_id")
        .withColumn(
            "asset_type_inferred", coalesce("orientation", "asset_type_inferred")
        )
        .select(*asset_report.columns)
    )


def enrich_videos(
    ads: DataFrame,
    assets: DataFrame,
    video_metadata: DataFrame,
    coverage_report: DataFrame,
    asset_report: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the enriched coverage and asset reports, reading `video_metadata` only once."""
    video_ratios = materialize(slot_ratios(ads, assets, video_metadata))
    asset_ratios = materialize(
        video_ratios.select("asset_id", "aspect_ratio").distinct()
    )
    return (
        apply_video_counts(
            coverage_report, video_orientation_counts(video_ratios, CAMPAIGN_KEY)
        ),
        relabel_video_assets(
            asset_report, broadcast_if_small(asset_ratios, MAX_BROADCAST_ROWS)
        ),
    )
