"""Find campaigns that share audiences or creatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.creatives import explode_ad_media
from adlantern.operators.graphs import connected_components
from adlantern.operators.joins import lookup_join, with_group_aggregates
from adlantern.operators.ranking import with_running_totals
from adlantern.operators.videos import explode_ad_videos, lookup_first_video
from adlantern.session import shuffle_partitions
from adlantern.sources.scratch import materialize

CAMPAIGN_PAIR_KEY = ("account_id", "campaign_a", "campaign_b")

# Approximate number of campaigns per salt bucket (band) of an item's join key.
BAND_SIZE = 100
# Floating-point tolerance, so that values exactly at a threshold are not lost to rounding.
_EPSILON = 1e-9


def _join_campaigns_on_item(
    left: DataFrame, right: DataFrame, item_col: str, band_size: int
) -> DataFrame:
    """Join each left row to every `campaign_b` with the same account and item, using a salted key.

    On both sides, the `holders` column is the number of such campaigns. The right side is hashed into
    salt buckets and the left is replicated to each one, so a frequent item's pairs span many tasks.
    """
    n_bands = ceil(col("holders") / band_size)
    join_key = ["account_id", item_col, "band"]
    replicated = left.withColumn("band", explode(sequence(lit(0), n_bands - 1)))
    salted = right.withColumn("band", pmod(xxhash64("campaign_b"), n_bands)).drop(
        "holders"
    )
    # The join has small inputs but a large output. Repartition both sides explicitly, so that
    # Spark neither coalesces partitions by input size nor streams one side from a single file.
    n_partitions = shuffle_partitions(left.sparkSession)
    return replicated.repartition(n_partitions, *join_key).join(
        salted.repartition(n_partitions, *join_key), join_key
    )


def _find_pairs_sharing_item(
    df: DataFrame, item_col: str, extra_cols: Sequence[str], band_size: int
) -> DataFrame:
    """Return one row per item and pair of same-account campaigns sharing it, with `extra_cols` from both."""

    def add_suffix(suffix: str) -> DataFrame:
        renames = {"campaign_id": f"campaign_{suffix}"} | {
            name: f"{name}_{suffix}" for name in extra_cols
        }
        return df.withColumnsRenamed(renames)

    return _join_campaigns_on_item(
        add_suffix("a"), add_suffix("b"), item_col, band_size
    ).filter("campaign_a < campaign_b")


def _jaccard() -> Column:
    return expr("shared / (size_a + size_b - shared)")


def audience_overlap(criteria: DataFrame, band_size: int = BAND_SIZE) -> DataFrame:
    """Return pairs of same-account campaigns that target at least one common enabled user list.

    Campaigns with identical lists are grouped, and only one representative per group is self-joined on
    list ID. Every generated pair is therefore in the result, and duplicates cost only their output rows.
    """
    enabled_lists = criteria.filter(
        (col("criterion_type") == "USER_LIST") & (col("criterion_status") == "ENABLED")
    )
    campaign_lists = materialize(
        enabled_lists.select(*CAMPAIGN_KEY, "criterion_id").distinct()
    )
    groups = materialize(_group_identical_sets(campaign_lists, "criterion_id"))
    representative_lists = _filter_to_representatives(campaign_lists, groups)
    with_counts = with_group_aggregates(
        representative_lists, ["account_id", "criterion_id"], holders=count("*")
    )
    group_pairs = (
        _find_pairs_sharing_item(
            with_counts.filter("holders > 1"), "criterion_id", [], band_size
        )
        .groupBy(*CAMPAIGN_PAIR_KEY)
        .count()
    )
    return _expand_group_pairs(group_pairs, groups, band_size).withColumnsRenamed(
        {"size_a": "lists_a", "size_b": "lists_b", "shared": "shared_lists"}
    )


def find_near_duplicate_campaigns(
    nested_ads: DataFrame,
    min_similarity: float = 0.5,
    min_assets: int = 3,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Return same-account campaign pairs whose images and videos have Jaccard similarity >= `min_similarity`.

    The result is exact. Campaigns with identical assets are grouped, and only one representative per
    group is compared, so even many exact duplicates cost only their output rows.
    """
    campaign_assets = materialize(
        explode_ad_media(nested_ads, *CAMPAIGN_KEY).distinct()
    )
    groups = materialize(
        _group_identical_sets(campaign_assets, "asset_id").filter(
            col("size") >= min_assets
        )
    )
    group_pairs = _find_similar_pairs(
        _filter_to_representatives(campaign_assets, groups), min_similarity, band_size
    )
    pairs = _expand_group_pairs(group_pairs, groups, band_size)
    return pairs.selectExpr(*CAMPAIGN_PAIR_KEY, "shared AS shared_assets", "jaccard")


def _filter_to_representatives(df: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup_join(
        df, groups.filter("campaign_id = family"), CAMPAIGN_KEY, "left_semi"
    )


def _expand_group_pairs(
    group_pairs: DataFrame, groups: DataFrame, band_size: int
) -> DataFrame:
    """Return all campaign pairs within a group or across paired groups, with set sizes, `shared` and `jaccard`.

    `group_pairs` must have the `CAMPAIGN_PAIR_KEY` of two representatives, followed by their shared item count.
    """
    representatives = groups.filter("campaign_id = family")
    self_pairs = representatives.filter("holders > 1").select(
        "account_id", "family", "family", "size"
    )
    group_pairs = group_pairs.union(self_pairs).toDF(
        "account_id", "other_family", "family", "shared"
    )
    with_counts = lookup_join(
        group_pairs,
        representatives.select("account_id", "family", "holders"),
        ["account_id", "family"],
    )

    member_expr = "struct(campaign_id, size)"
    left_members = groups.selectExpr(
        "account_id", "family AS other_family", f"{member_expr} AS one"
    )
    right_members = groups.selectExpr(
        "account_id",
        "family",
        "holders",
        f"{member_expr} AS other",
        "campaign_id AS campaign_b",
    )
    left_expanded = lookup_join(
        left_members, with_counts, ["account_id", "other_family"], "inner"
    )
    ordered_pair = {"a": least("one", "other"), "b": greatest("one", "other")}
    return (
        _join_campaigns_on_item(left_expanded, right_members, "family", band_size)
        .filter("other_family != family OR one < other")
        .select(
            "account_id",
            *(
                member["campaign_id"].alias(f"campaign_{side}")
                for side, member in ordered_pair.items()
            ),
            *(
                member["size"].alias(f"size_{side}")
                for side, member in ordered_pair.items()
            ),
            "shared",
        )
        .withColumn("jaccard", _jaccard())
    )


def _group_identical_sets(campaign_items: DataFrame, item_col: str) -> DataFrame:
    """Group an account's campaigns that have identical item sets.

    Each campaign gets its set `size`, its group's smallest campaign ID (`family`) and its group's
    campaign count (`holders`). Sets are compared by size and an order-independent 128-bit hash.
    """
    set_hash = array(*(bit_xor(xxhash64(lit(seed), item_col)) for seed in (1, 2)))
    fingerprints = campaign_items.groupBy(*CAMPAIGN_KEY).agg(
        count("*").alias("size"), set_hash.alias("digest")
    )
    return with_group_aggregates(
        fingerprints,
        ["account_id", "size", "digest"],
        family=F.min("campaign_id"),
        holders=count("*"),
    ).drop("digest")


def _find_similar_pairs(
    campaign_assets: DataFrame, min_similarity: float, band_size: int
) -> DataFrame:
    """Run an exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With each campaign's assets sorted by ascending frequency, similar campaigns must share an asset in
    their prefixes, early enough to still reach the required overlap. Only prefix assets generate candidate
    pairs, so a logo used by every campaign generates none. Candidates are then verified on their full sets.
    """
    with_counts = with_group_aggregates(
        campaign_assets, ["account_id", "asset_id"], holders=count("*")
    )
    shared_assets = materialize(
        with_running_totals(
            with_counts, CAMPAIGN_KEY, ["holders", "asset_id"], assets=lit(1)
        )
        .filter("holders > 1")
        .withColumn("remaining", expr("total_assets - running_assets + 1"))
        .select(*with_counts.columns, col("total_assets").alias("size"), "remaining")
    )
    prefix_assets = shared_assets.filter(
        col("remaining") >= min_similarity * col("size") - _EPSILON
    )
    min_overlap = (
        min_similarity / (1 + min_similarity) * (col("size_a") + col("size_b"))
    )
    candidates = (
        _find_pairs_sharing_item(
            prefix_assets, "asset_id", ["size", "remaining"], band_size
        )
        .filter(least("remaining_a", "remaining_b") >= min_overlap - _EPSILON)
        .select(*CAMPAIGN_PAIR_KEY, "size_a", "size_b")
        .distinct()
    )
    asset_sets = shared_assets.groupBy(*CAMPAIGN_KEY).agg(collect_list("asset_id"))
    for side in "ab":
        join_key = ["account_id", f"campaign_{side}"]
        candidates = lookup_join(
            candidates, asset_sets.toDF(*join_key, f"assets_{side}"), join_key, "inner"
        )
    with_overlap = candidates.withColumn(
        "shared", size(array_intersect("assets_a", "assets_b"))
    )
    return with_overlap.filter(_jaccard() >= min_similarity).select(
        *CAMPAIGN_PAIR_KEY, "shared"
    )


def shared_video_clusters(ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Cluster campaigns across accounts into connected components linked by shared videos.

    Each campaign using a video is linked only to that video's anchor (its smallest campaign ID), so
    the graph has one edge per campaign and video, however common the video is.
    """
    ad_videos = lookup_first_video(explode_ad_videos(ads), assets)
    campaign_videos = materialize(
        ad_videos.select("campaign_id", "video_id").dropna().distinct()
    )
    anchors = campaign_videos.groupBy("video_id").agg(
        F.min("campaign_id").alias("anchor")
    )
    with_anchors = lookup_join(campaign_videos, anchors, "video_id")
    edges = materialize(
        with_anchors.selectExpr("campaign_id AS source", "anchor AS target")
    )
    # Count each video at its anchor only, so the cluster total includes it exactly once.
    campaigns = edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("videos"),
        count_if(col("source") == col("target")).alias("anchored"),
    )
    return with_group_aggregates(
        campaigns.join(connected_components(edges), "node"),
        ["component"],
        cluster_id=F.min("node"),
        cluster_campaigns=count("*"),
        cluster_videos=F.sum("anchored"),
    ).selectExpr(
        "node AS campaign_id",
        "videos",
        "cluster_id",
        "cluster_campaigns",
        "cluster_videos",
    )
