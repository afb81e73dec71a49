"""Resolve the videos used by ads and compute their aspect ratios.

The ads service doesn't provide video dimensions, so reports are first built with a placeholder
ratio, which `enrichment` then updates from the video service's responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import last_segment, numeric_id
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.joins import lookup_join
from adlantern.operators.versions import get_latest_records

PLACEHOLDER_RATIO = 0.0
VIDEO_COUNT_COLUMNS = (
    "landscape_video_count",
    "square_video_count",
    "portrait_video_count",
)


def distinct_video_lists(ads: DataFrame) -> DataFrame:
    """Return each campaign's distinct arrays of video `asset_ids`. Element order is significant."""
    asset_ids = transform(array_compact("dvra_videos"), last_segment)
    return (
        ads.select(*CAMPAIGN_KEY, asset_ids.alias("asset_ids"))
        .filter("size(asset_ids) > 0")
        .distinct()
    )


def explode_ad_videos(ads: DataFrame) -> DataFrame:
    """Return one row per non-null video slot, including duplicates, with `asset_id` as a string."""
    slots = ads.select(*CAMPAIGN_KEY, explode("dvra_videos").alias("asset")).dropna(
        subset="asset"
    )
    return slots.select(*CAMPAIGN_KEY, last_segment("asset").alias("asset_id"))


def _lookup_by_asset_id_string(slots: DataFrame, asset_lookup: DataFrame) -> DataFrame:
    keyed_slots = slots.withColumn("asset_key", numeric_id("asset_id"))
    keyed_lookup = asset_lookup.withColumnRenamed("asset_id", "asset_key")
    return lookup_join(keyed_slots, keyed_lookup, "asset_key").drop("asset_key")


def attach_video_ids(slots: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `video_id` from every matching asset record. Duplicate assets fan out to multiple rows."""
    return _lookup_by_asset_id_string(slots, assets.select("asset_id", "video_id"))


def get_video_id_per_asset(assets: DataFrame) -> DataFrame:
    """Return the minimum non-empty `video_id` for each asset, or null if there is none."""
    video_id = nullif(col("video_id"), lit(""))
    return assets.groupBy("asset_id").agg(F.min(video_id).alias("video_id"))


def lookup_first_video(slots: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the `video_id` of each slot's asset without changing the row count."""
    return _lookup_by_asset_id_string(slots, get_video_id_per_asset(assets))


def video_aspect_ratio(ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Build the video report by exploding each campaign's distinct video lists."""
    slots = distinct_video_lists(ads).select(
        *CAMPAIGN_KEY, explode("asset_ids").alias("asset_id")
    )
    return attach_video_ids(slots, assets).withColumn(
        "aspect_ratio", lit(PLACEHOLDER_RATIO)
    )


def compute_aspect_ratios(video_dimensions: DataFrame) -> DataFrame:
    """Add `aspect_ratio`, width divided by height and rounded to two decimals.

    The ratio is 0 if the video wasn't found, infinite if only the height is 0, and null if the
    dimensions are unknown. It is never NaN, which Spark would treat as greater than 1.
    """
    width, height = col("width"), col("height")
    return video_dimensions.withColumn(
        "aspect_ratio",
        when(~col("found"), 0.0)
        .when((height == 0) & (width > 0), float("inf"))
        .otherwise(_round_two_decimals(try_divide(width, height))),
    )


def _round_two_decimals(value: Column) -> Column:
    """Round a double's exact value half-up: 201/200 is just below 1.005, so it rounds to 1.00 (square).

    `F.round` uses the shortest decimal representation, while `format_number` uses the exact value but
    rounds half-even. Only multiples of 1/8 can be true ties, and their shortest representation is exact.
    """
    half_even = call_function("format_number", value, lit("0.00")).cast("double")
    return when((value * 8) % 1 == 0, F.round(value, 2)).otherwise(half_even)


def orientation() -> Column:
    """Return the orientation label for `aspect_ratio`. Unknown ratios default to vertical."""
    ratio = col("aspect_ratio")
    return (
        when(ratio == 1, "SQUARE VIDEO")
        .when(ratio > 1, "HORIZONTAL VIDEO")
        .otherwise("VERTICAL VIDEO")
    )


def classify_video_orientation(df: DataFrame) -> DataFrame:
    """Add an `orientation` column derived from `aspect_ratio`."""
    return df.withColumn("orientation", orientation())


def filter_valid_video_responses(metadata: DataFrame) -> DataFrame:
    """Return the parsed fields of valid responses, without the response bodies."""
    return metadata.filter("usable").select(
        "video_id", "fetched_at", "found", "width", "height"
    )


def get_latest_video_dimensions(metadata: DataFrame) -> DataFrame:
    """Return each video's dimensions and aspect ratio from its latest valid response."""
    return compute_aspect_ratios(
        get_latest_records(filter_valid_video_responses(metadata), ["video_id"])
    )


def attach_aspect_ratios(df: DataFrame, video_dimensions: DataFrame) -> DataFrame:
    """Add the `aspect_ratio` of each row's `video_id`; null if it is unknown."""
    return lookup_join(
        df, video_dimensions.select("video_id", "aspect_ratio"), "video_id"
    )


def video_orientation_counts(videos: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count landscape, square, portrait and unknown-ratio videos per group."""
    ratio = col("aspect_ratio")
    return videos.groupBy(*group_cols).agg(
        count_if(ratio > 1).alias("landscape_video_count"),
        count_if(ratio == 1).alias("square_video_count"),
        count_if(ratio < 1).alias("portrait_video_count"),
        count_if(ratio.isNull()).alias("unknown_count"),
    )


def broken_video_slots(
    ads: DataFrame, assets: DataFrame, video_dimensions: DataFrame
) -> DataFrame:
    """Find ad video slots whose dimensions can't be resolved, with the first failed check in `problem`."""
    ad_key = (*CAMPAIGN_KEY, "ag_id", "aga_id")
    slots = ads.select(*ad_key, posexplode("dvra_videos").alias("slot_index", "asset"))
    slots_with_assets = _lookup_by_asset_id_string(
        slots.withColumn("asset_id", last_segment("asset")),
        get_video_id_per_asset(assets).withColumn("listed", lit(True)),
    )
    failure_reason = (
        when(col("asset_id").isNull(), "NO_REFERENCE")
        .when(col("listed").isNull(), "NO_ASSET")
        .when(col("video_id").isNull(), "NO_VIDEO_ID")
        .when(col("found").isNull(), "NO_RESPONSE")
        .when(~col("found"), "NOT_FOUND")
        .when((zeroifnull("width") == 0) | (zeroifnull("height") == 0), "NO_SIZE")
    )
    return (
        lookup_join(slots_with_assets, video_dimensions, "video_id")
        .select(
            *ad_key,
            "slot_index",
            "asset_id",
            "video_id",
            failure_reason.alias("problem"),
        )
        .dropna(subset="problem")
    )
