"""Video jobs: look up video dimensions and enrich the reports that were built without them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adlantern.operators import videos
from adlantern.operators.enrichment import (
    apply_video_counts,
    get_asset_aspect_ratios,
    enrich_videos,
    relabel_video_assets,
)
from adlantern.operators.extracts import video_assets
from adlantern.operators.service_calls import CALLS_PER_SECOND, lookup_distinct_keys
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import PATCHED_REPORTS, Catalog
from adlantern.session import run_concurrently
from adlantern.sources.responses import parse_video_metadata
from adlantern.sources.scratch import materialize
from adlantern.sources.tables import StoredTable

# A video service takes a video ID and returns `width` and `height`, or None if the video is not found.
VideoService = Callable[[str], Mapping | None]


def video_orientations(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each video's dimensions, aspect ratio and orientation from stored video service responses.

    Failed and truncated responses are quarantined in `quarantine/video_responses`.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    responses = catalog.export("video_responses")
    # Parse each response body once, and keep the raw text only for invalid responses.
    metadata = materialize(
        parse_video_metadata(responses).withColumn(
            "body", when(~col("usable"), col("body"))
        )
    )
    catalog.store(
        "quarantine/video_responses",
        metadata.filter("NOT usable").select(*responses.columns),
    )
    return videos.classify_video_orientation(
        videos.get_latest_video_dimensions(metadata)
    ).drop("fetched_at")


def _call_video_service(
    df: DataFrame, client: VideoService, cache: StoredTable, max_per_sec: float
) -> DataFrame:
    def fetch_size(video_id: str) -> dict:
        size = client(video_id)
        return {"found": size is not None, **(size or {})}

    response_schema = "found boolean, width bigint, height bigint"
    return lookup_distinct_keys(
        df, "video_id", fetch_size, response_schema, cache, max_per_sec
    )


def lookup_video_sizes(
    spark: SparkSession,
    exports_dir: str,
    client: VideoService,
    out_dir: str | None = None,
    max_per_sec: float = CALLS_PER_SECOND,
) -> DataFrame:
    """Return every video asset with its dimensions from the given video service client.

    Each distinct video is requested once; responses are cached in `lookup/video_sizes`. If a call
    fails, that table is left unchanged and the next run requests only the remaining videos.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    assets = video_assets(catalog.export("ad_assets"))
    return _call_video_service(
        assets, client, catalog.stored("lookup/video_sizes"), max_per_sec
    ).drop("found")


def patch_reports(
    catalog: Catalog, aspect_ratios: DataFrame, names: Sequence[str] = PATCHED_REPORTS
) -> None:
    """Republish the named `PATCHED_REPORTS`, enriched with the given video aspect ratios."""
    reports = (getattr(catalog, name) for name in PATCHED_REPORTS)
    enriched = dict(
        zip(
            PATCHED_REPORTS,
            enrich_videos(catalog.ads, catalog.video_assets, aspect_ratios, *reports),
        )
    )
    run_concurrently(
        catalog.spark,
        lambda name: catalog.publish(name, enriched[name], patched=True),
        names,
    )


def enrich_from_video_service(
    spark: SparkSession,
    exports_dir: str,
    client: VideoService,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    max_per_sec: float = CALLS_PER_SECOND,
) -> DataFrame:
    """Enrich both reports using the given video service client, and return the coverage report.

    Video availability changes over time, so videos in serving ads are requested once per run date.
    If a call fails, no report is modified and the next run requests only the remaining videos.
    """
    catalog = (
        Catalog(spark, exports_dir, out_dir, period)
        .resume()
        .share("ads", "video_assets")
    )
    ad_videos = videos.lookup_first_video(
        videos.explode_ad_videos(catalog.ads), catalog.video_assets
    )
    cache = catalog.stored(f"lookup/shown_video_sizes/{period.run_date}")
    sizes = _call_video_service(
        materialize(ad_videos.select("video_id").distinct()), client, cache, max_per_sec
    )
    run_concurrently(spark, catalog.publish_once, PATCHED_REPORTS)
    patch_reports(catalog, videos.compute_aspect_ratios(sizes))
    return catalog.campaigns_assets_count


def enrich_video_counts(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Enrich the period's published coverage report with actual video counts, building it first if needed."""
    catalog = (
        Catalog(spark, exports_dir, out_dir, period)
        .resume()
        .share("ads", "video_assets")
    )
    enriched = apply_video_counts(
        catalog.publish_once("campaigns_assets_count"), catalog.video_counts
    )
    return catalog.publish("campaigns_assets_count", enriched, patched=True)


def enrich_asset_labels(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Enrich the period's published asset report with video labels, building it first if needed."""
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    aspect_ratios = get_asset_aspect_ratios(
        catalog.ads, catalog.video_assets, catalog.video_shapes
    )
    enriched = relabel_video_assets(
        catalog.publish_once("assets_performance"), aspect_ratios
    )
    return catalog.publish("assets_performance", enriched, patched=True)


def broken_video_slots(spark: SparkSession, exports_dir: str) -> DataFrame:
    """List videos in enabled ads whose dimensions are unknown, and why. Reports default them to vertical."""
    catalog = Catalog(spark, exports_dir)
    return videos.broken_video_slots(
        catalog.ads, catalog.video_assets, catalog.video_shapes
    )
