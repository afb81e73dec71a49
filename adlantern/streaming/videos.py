"""Streaming job for video API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adlantern.operators import videos
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.joins import lookup_join
from adlantern.operators.versions import distinct_partitions, upsert
from adlantern.plans.catalog import Catalog
from adlantern.sources.responses import parse_video_metadata
from adlantern.sources.scratch import materialize
from adlantern.sources.streams import process_available_batches, stream_table
from adlantern.streaming.buckets import with_bucket


def stream_video_count_updates(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each campaign's video slot counts by orientation as video API responses arrive.

    Each call first computes counts for the current ads from the stored aspect ratios. Each batch
    then recomputes only the campaigns using a video whose aspect ratio changed. Both steps rewrite
    only the buckets of the affected campaigns.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    ad_videos = videos.lookup_first_video(
        videos.explode_ad_videos(catalog.ads), catalog.video_assets
    )
    slots = materialize(with_bucket(ad_videos.drop("asset_id"), "campaign_id"))
    ratios_table = catalog.stored("streams/video_counts/ratios", "bucket")
    ratios_table.create(
        "video_id string, fetched_at timestamp_ntz, aspect_ratio double, bucket int"
    )

    def count_by_orientation(df: DataFrame) -> DataFrame:
        slots_with_ratios = videos.attach_aspect_ratios(df, ratios_table.read())
        return videos.video_orientation_counts(
            slots_with_ratios, ["bucket", *CAMPAIGN_KEY]
        )

    current_counts = materialize(count_by_orientation(slots))
    counts_table = catalog.stored("streams/video_counts/result", "bucket").create(
        current_counts.schema
    )
    symmetric_diff = (
        current_counts.unionByName(counts_table.read())
        .groupBy(current_counts.columns)
        .count()
        .filter("count = 1")
    )
    if stale_buckets := distinct_partitions(symmetric_diff, "bucket"):
        counts_table.replace_partitions(
            current_counts.filter(col("bucket").isin(stale_buckets)), stale_buckets
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        previous_ratios = ratios_table.read()
        updates = with_bucket(
            videos.get_latest_video_dimensions(batch_df), "video_id"
        ).select(previous_ratios.columns)
        upserted_buckets = upsert(ratios_table, materialize(updates), ["video_id"])
        previous_ratios = previous_ratios.filter(col("bucket").isin(upserted_buckets))
        changed_ratios = (
            ratios_table.read(upserted_buckets)
            .drop("fetched_at")
            .subtract(previous_ratios.drop("fetched_at"))
        )
        affected_slots = lookup_join(slots, changed_ratios, "video_id", "left_semi")
        affected_campaigns = materialize(
            affected_slots.select("bucket", *CAMPAIGN_KEY).distinct()
        )
        if affected_buckets := distinct_partitions(affected_campaigns, "bucket"):
            unchanged = counts_table.read(affected_buckets).join(
                affected_campaigns, affected_campaigns.columns, "left_anti"
            )
            recomputed = count_by_orientation(
                lookup_join(
                    slots, affected_campaigns, affected_campaigns.columns, "left_semi"
                )
            )
            counts_table.replace_partitions(
                unchanged.unionByName(recomputed), affected_buckets
            )

    responses = stream_table(spark, exports_dir, "video_responses", files_per_batch)
    metadata = parse_video_metadata(responses).drop("body")
    process_available_batches(
        metadata, process_batch, f"{catalog.out_dir}/streams/video_counts/progress"
    )
    return counts_table.read().drop("bucket")
