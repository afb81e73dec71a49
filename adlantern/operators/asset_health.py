"""Asset health reports: performance, creative fatigue and unused assets.

`asset_metrics` is the asset extract; `daily_assets` holds the current rows of the full export.
CTR is always computed as total clicks over total impressions, never taken from the source `ctr`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    desc,
    least,
    try_divide,
    when,
)

from adlantern.functions import (
    field_type,
    numeric_id,
    sum_micros,
    total,
    total_units,
    units,
    usd,
    week_of,
)
from adlantern.operators.accounts import attach_rates
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.creatives import explode_ad_media
from adlantern.operators.joins import lookup_join, with_group_aggregates
from adlantern.operators.ranking import top_n_per_group
from adlantern.operators.videos import (
    get_video_id_per_asset,
    attach_aspect_ratios,
    orientation,
)

# Below this many impressions, CTR is mostly noise.
MIN_IMPRESSIONS = 1_000
VIDEO_FIELD_TYPES = ("YOUTUBE_VIDEO", "VIDEO")
LIBRARY_MEDIA_TYPES = ("IMAGE", "YOUTUBE_VIDEO")


def _with_field_type(asset_metrics: DataFrame) -> DataFrame:
    return asset_metrics.withColumn("field_type", field_type("asset_type_inferred"))


def assets_to_refresh(
    asset_metrics: DataFrame,
    min_ctr_ratio: float = 0.5,
    min_impressions: int = MIN_IMPRESSIONS,
) -> DataFrame:
    """Return assets whose CTR is below `min_ctr_ratio` times the CTR of their peers.

    Peers are the other assets with the same campaign and field type.
    """
    peer_keys = (*CAMPAIGN_KEY, "field_type")
    assets = (
        _with_field_type(asset_metrics.dropna(subset=["impressions", "clicks"]))
        .groupBy(*peer_keys, "asset_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            units(sum_micros("cost")).alias("cost"),
        )
    )
    peer_impressions = col("all_impressions") - col("impressions")
    peer_clicks = col("all_clicks") - col("clicks")
    with_group_totals = with_group_aggregates(
        assets,
        peer_keys,
        all_impressions=F.sum("impressions"),
        all_clicks=F.sum("clicks"),
    )
    return (
        with_group_totals.filter(
            least(col("impressions"), peer_impressions) >= min_impressions
        )
        .select(
            *assets.columns,
            try_divide("clicks", "impressions").alias("ctr"),
            try_divide(peer_clicks, peer_impressions).alias("peer_ctr"),
        )
        .filter(col("ctr") < min_ctr_ratio * col("peer_ctr"))
    )


def top_assets_per_account(asset_metrics: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top assets by conversions per account and field type; ties break on clicks, then id."""
    group_keys = ("account_id", "field_type")
    assets = (
        _with_field_type(asset_metrics)
        .groupBy(*group_keys, "asset_id", "campaign_id", "image_url")
        .agg(
            F.sum("conversions").alias("conversions"),
            F.sum("clicks").alias("clicks"),
            sum_micros("cost").alias("cost"),
        )
        .groupBy(*group_keys, "asset_id")
        .agg(
            total("conversions").alias("conversions"),
            total("clicks").alias("clicks"),
            total_units("cost").alias("cost"),
            count_distinct("campaign_id").alias("campaigns"),
            F.min("image_url").alias("image_url"),
        )
    )
    sort_order = [F.round("conversions", 6).desc(), desc("clicks"), "asset_id"]
    return top_n_per_group(assets, group_keys, sort_order, top_n).select(
        *group_keys, "place", *assets.columns[len(group_keys) :]
    )


def asset_fatigue(
    daily_assets: DataFrame,
    period_days: int = 14,
    min_retention: float = 0.7,
    min_impressions: int = MIN_IMPRESSIONS,
) -> DataFrame:
    """Compare each asset's CTR between its first and last `period_days` days in a campaign.

    Assets whose two periods overlap are excluded.
    """
    asset_key = (*CAMPAIGN_KEY, "asset_id")
    daily_totals = (
        daily_assets.filter((col("impressions") > 0) & col("clicks").isNotNull())
        .groupBy(*asset_key, "date")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    asset_window = Window.partitionBy(*asset_key)
    periods = {
        "early": datediff("date", "first_date") < period_days,
        "late": datediff("last_date", "date") < period_days,
    }
    impressions = {
        name: F.sum(when(cond, col("impressions"))) for name, cond in periods.items()
    }
    clicks = {name: F.sum(when(cond, col("clicks"))) for name, cond in periods.items()}
    is_fatigued = (
        least("early_impressions", "late_impressions") >= min_impressions
    ) & (F.round("retention", 9) < min_retention)
    return (
        daily_totals.withColumn("first_date", F.min("date").over(asset_window))
        .withColumn("last_date", F.max("date").over(asset_window))
        .filter(datediff("last_date", "first_date") >= 2 * period_days - 1)
        .groupBy(*asset_key, "first_date", "last_date")
        .agg(
            *(impressions[name].alias(f"{name}_impressions") for name in periods),
            *(
                (clicks[name] / impressions[name]).alias(f"{name}_ctr")
                for name in periods
            ),
        )
        .withColumn("retention", try_divide("late_ctr", "early_ctr"))
        .withColumn("fatigued", is_fatigued.eqNullSafe(True))
    )


def creative_format_performance(
    asset_metrics: DataFrame,
    assets: DataFrame,
    aspect_ratios: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Aggregate weekly metrics per format, with videos split by orientation.

    Accounts without an exchange rate are excluded.
    """
    metrics = ("impressions", "clicks", "conversions")
    weekly_totals = (
        _with_field_type(asset_metrics)
        .groupBy("account_id", "asset_id", "field_type", week_of("date").alias("week"))
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            sum_micros("cost").alias("cost"),
        )
    )
    with_rates = attach_rates(weekly_totals, customers, rates).dropna(subset="rate")
    asset_format = (
        when(~col("field_type").isin(*VIDEO_FIELD_TYPES), col("field_type"))
        .when(col("aspect_ratio") > 0, orientation())
        .otherwise("UNKNOWN VIDEO")
    )
    return (
        lookup_join(
            with_rates,
            attach_aspect_ratios(get_video_id_per_asset(assets), aspect_ratios),
            "asset_id",
        )
        .groupBy("week", asset_format.alias("asset_format"))
        .agg(
            count_distinct("account_id").alias("accounts"),
            count_distinct("asset_id").alias("assets"),
            *(total(name).alias(name) for name in metrics),
            total(usd("cost")).alias("cost_usd"),
        )
        .withColumn("ctr", try_divide("clicks", "impressions"))
        .withColumn("cpa_usd", try_divide("cost_usd", "conversions"))
    )


def unused_assets(
    nested_ads: DataFrame, asset_library: DataFrame, daily_assets: DataFrame
) -> DataFrame:
    """Return images and videos not used by any enabled ad in their account, with the last served date."""
    asset_key = ["account_id", "asset_id"]
    is_enabled = (col("ad_status") == "ENABLED") & (col("campaign_status") == "ENABLED")
    asset_usage = (
        explode_ad_media(
            nested_ads.withColumn("running", is_enabled.eqNullSafe(True)),
            "account_id",
            "running",
        )
        .groupBy("account_id", numeric_id("asset_id").alias("asset_id"))
        .agg(bool_or("running").alias("running"))
    )
    last_served = (
        daily_assets.filter(col("impressions") > 0)
        .groupBy(*asset_key)
        .agg(F.max("date").alias("last_served"))
    )
    reason = when(col("running").isNull(), "IN_NO_AD").otherwise("ONLY_INACTIVE_ADS")
    return (
        asset_library.filter(col("asset_type").isin(*LIBRARY_MEDIA_TYPES))
        .dropDuplicates(asset_key)
        .join(asset_usage, asset_key, "left")
        .filter("running IS NOT TRUE")
        .join(last_served, asset_key, "left")
        .select(*asset_key, "asset_type", reason.alias("reason"), "last_served")
    )
